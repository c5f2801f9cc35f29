"""Typed reads of the raw leg table and the five lookup tables.

Each table is read under its declared schema, so a file whose columns drift fails at the scan
instead of deep inside a job. Parquet is the default; JDBC reads split the fact table into
parallel range scans on a numeric column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import nan_to_null


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` under the declared schema of ``name``."""
    schema = schemas.SOURCE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name == "raw_flight_log":
        # Aggregates must skip NaN as they skip NULL.
        df = nan_to_null(df)
    return df


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a table over JDBC.

    With ``partition_column`` and bounds (or explicit ``predicates``, e.g. one per month of
    ``date``) the scan is split into parallel range queries; filters written on the result are
    pushed into each query's WHERE clause by Spark.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


@dataclass(frozen=True)
class LogbookSources:
    """The raw legs and the lookup tables of one load."""

    legs: DataFrame
    aircraft: DataFrame
    pilot: DataFrame
    airport: DataFrame
    flight_customer: DataFrame
    airport_site: DataFrame


def read_sources(spark: SparkSession, tables_dir: str) -> LogbookSources:
    """All six source tables of a folder of Parquet tables."""
    return LogbookSources(
        legs=read_table(spark, tables_dir, "raw_flight_log"),
        aircraft=read_table(spark, tables_dir, "aircraft"),
        pilot=read_table(spark, tables_dir, "pilot"),
        airport=read_table(spark, tables_dir, "airport"),
        flight_customer=read_table(spark, tables_dir, "flight_customer"),
        airport_site=read_table(spark, tables_dir, "airport_site"),
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared schema of a target table."""
    return spark.createDataFrame([], schemas.TARGET_SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a frame to the declared column list of a target table."""
    schema = schemas.TARGET_SCHEMAS[name]
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write a target table over JDBC: ``append`` for new rows, ``overwrite`` (with
    ``truncate`` so the table definition stays) to replace it, as the roster is replaced.

    Each partition writes its rows in batches of ``batch_size``; ``num_partitions`` caps the
    number of concurrent connections to the database.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode=mode, properties=props)
