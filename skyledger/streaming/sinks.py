"""Running results of a stream as an ordinary partitioned Parquet table.

Each micro-batch brings the new rows of the keys it changed. They replace the stored rows of those
keys, and only the partitions that hold one are written anew. A batch replayed after a failure
leaves the same rows. Should the driver be lost in the moment in which partition folders are being
replaced, start the stream again with a new table and checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.workspace import shared_dir


class KeyedTable:
    """A table with one row per key, for ``foreachBatch``. ``part``, an SQL expression, makes
    a partition's name from the keys."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, part: str):
        shared_dir(spark)  # makes sure the session has a checkpoint folder
        self.spark, self.path, self.keys, self.schema, self.part = spark, path, keys, schema, part

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("part", T.StringType())])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        return self._stored().drop("part")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        new = updates.select(*self.schema.fieldNames(), F.expr(self.part).cast("string").alias("part")).checkpoint()
        touched = [r["part"] for r in new.select("part").distinct().collect()]
        if not touched:
            return
        stored = self._stored()
        kept = stored.where(stored["part"].isin(touched)).join(new.select(*self.keys), self.keys, "left_anti")
        # Stored before the folders it was read from are replaced.
        merged = kept.select(new.columns).unionByName(new).hint("rebalance", "part").checkpoint()
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(self.path)
