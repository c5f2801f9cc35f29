"""Session settings for running the jobs at scale.

The jobs leave physical choices to Spark; these settings give it room to make good ones on a
large cluster: adaptive execution (runtime re-planning, coalescing small shuffle partitions
and splitting skewed join partitions), shuffle partitions sized from the input, input splits
that keep each task's share of a scan within memory, and UTC as the session time zone the
time arithmetic assumes.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes of shuffle data per reduce task, and of input per scan task.
SHUFFLE_BYTES_PER_TASK = 256 * 1024 * 1024
SCAN_BYTES_PER_TASK = 256 * 1024 * 1024


def recommended_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Spark settings for a job reading about ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at enough tasks for the input to move in ~256 MB pieces (at
    least two waves of the cluster's cores); adaptive execution merges them when a stage
    shuffles less.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / SHUFFLE_BYTES_PER_TASK))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_BYTES_PER_TASK // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES_PER_TASK),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_conf(spark: SparkSession, input_bytes: int, cores: int | None = None) -> SparkSession:
    """Set :func:`recommended_conf` on a running session (runtime SQL settings only)."""
    cores = cores or spark.sparkContext.defaultParallelism
    for key, value in recommended_conf(input_bytes, cores).items():
        spark.conf.set(key, value)
    return spark
