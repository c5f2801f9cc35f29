"""Lasting ids for keyed-in legs.

No column of the log identifies a leg, so a leg is known by its content: rows equal in every column
are one leg. The registry stores a digest of each leg's content with the id it was given. A run
reads the log as it is by then, gives new ids only to legs it has not seen, and adds them in a folder
of their own; ids given by earlier runs never change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.functions import sheet_key
from skyledger.operators.incremental import assign_dense_ids, max_id

KEY = "formatted_serial_number"
DETAILS = [KEY, "date", "take_off_utc", "recorded_at"]
REGISTERED = schemas.struct(
    f"leg_id bigint, {KEY} string, date date, take_off_utc bigint, recorded_at timestamp_ntz"
).add("digest", T.BinaryType())


def leg_digest() -> Column:
    """SHA-256 of all columns of a leg; equal exactly when the rows are (NULL equals NULL)."""
    fields = []
    for f in schemas.RAW_LEG.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DoubleType):
            c = c + F.lit(0.0)  # -0.0 equals 0.0
        fields.append(c.cast("string").alias(f.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def count_legs(legs: DataFrame) -> DataFrame:
    """One row per leg with its digest and the number of rows (``copies``) that are it."""
    rows = legs.select(leg_digest().alias("digest"), sheet_key().alias(KEY), *DETAILS[1:])
    return rows.groupBy("digest", *DETAILS).agg(F.count(F.lit(1)).alias("copies"))


def registered_legs(spark: SparkSession, folder: str, before_run: int | None = None) -> DataFrame:
    """Legs with an id, and the run that gave it (``first_run``)."""
    columns = T.StructType([*REGISTERED.fields, T.StructField("first_run", T.IntegerType())])
    try:
        stored = spark.read.schema(columns).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
    return stored if before_run is None else stored.where(F.col("first_run") < before_run)


def register_legs(spark: SparkSession, folder: str, legs: DataFrame, run: int) -> None:
    """Give every leg without an id the next one, in order of recording.

    A run that was stopped can be started again under its number: it replaces only its own ids.
    """
    known = registered_legs(spark, folder, before_run=run)
    new = count_legs(legs).join(known.select("digest"), "digest", "left_anti").drop("copies")
    numbered = assign_dense_ids(new, ["recorded_at", KEY, "digest"], max_id(known, "leg_id"), "leg_id")
    numbered.select(REGISTERED.fieldNames()).write.mode("overwrite").parquet(f"{folder}/first_run={run}")


def leg_registry(spark: SparkSession, folder: str, legs: DataFrame) -> DataFrame:
    """Every registered leg of ``legs`` with its id and how often it was keyed in."""
    counts = count_legs(legs).select("digest", "copies")
    return registered_legs(spark, folder).join(counts, "digest").select("leg_id", *DETAILS, "copies", "first_run")
