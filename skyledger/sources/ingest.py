"""Ingesting raw leg files into a typed leg table, and reading key files.

Ingest runs as a file stream with an ``availableNow`` trigger: Spark's checkpoint records
which files were read, so a rerun over the same folder adds nothing, and new files that
land later are picked up by the next run. Each micro-batch writes its rows to a folder named
by its batch id, so a replayed batch rewrites the same files.

Text formats are parsed leniently: a line that does not fit the declared schema is kept,
raw, in a quarantine table with the reason instead of failing the load. Parquet files carry
their own types, so only a file whose columns cannot be read as declared fails, as a whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.functions import sheet_key
from skyledger.sources.workspace import shared_dir

CORRUPT = "_corrupt_record"
INGESTED = T.StructType(schemas.RAW_LEG.fields + [T.StructField("formatted_serial_number", T.StringType(), True)])
QUARANTINE = schemas.struct("raw_line string, reason string, source_file string")


def _reader(spark: SparkSession, fmt: str, schema: T.StructType, file_glob: str | None, options: dict):
    r = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    for k, v in options.items():
        r = r.option(k, v)
    return r


def ingest_legs(
    spark: SparkSession,
    source_folder: str,
    target: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    options: dict | None = None,
) -> None:
    """Read leg files under the declared schema and append them, keyed, to ``target``.

    ``target/legs`` receives the typed rows with ``formatted_serial_number``;
    ``target/quarantine`` the lines that could not be read, with the reason.
    """
    text = fmt in ("csv", "json")
    schema = T.StructType(schemas.RAW_LEG.fields + [T.StructField(CORRUPT, T.StringType(), True)]) if text else schemas.RAW_LEG
    opts = dict(options or {})
    if text:
        opts.setdefault("mode", "PERMISSIVE")
        opts.setdefault("columnNameOfCorruptRecord", CORRUPT)
    stream = _reader(spark, fmt, schema, file_glob, opts).load(source_folder)
    stream = stream.withColumn("_source_file", F.col("_metadata.file_path"))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id:010d}"
        good = batch.where(F.col(CORRUPT).isNull()) if text else batch
        typed = good.select(*[F.col(f"`{c}`") for c in schemas.RAW_LEG_COLUMNS]).withColumn(
            "formatted_serial_number", sheet_key()
        )
        typed.write.mode("overwrite").parquet(f"{target}/legs/{part}")
        if text:
            bad = batch.where(F.col(CORRUPT).isNotNull()).select(
                F.col(CORRUPT).alias("raw_line"),
                F.lit("does not match the declared leg schema").alias("reason"),
                F.col("_source_file").alias("source_file"),
            )
            bad.write.mode("overwrite").parquet(f"{target}/quarantine/{part}")

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The typed leg table and the quarantine written by :func:`ingest_legs`."""

    def read(path: str, schema: T.StructType) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    return read(f"{target}/legs/batch=*", INGESTED), read(f"{target}/quarantine/batch=*", QUARANTINE)


LOADED_KEYS = schemas.struct("id bigint, formatted_serial_number string")


def read_loaded_keys(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A ``;``-separated file with header ``id;formatted_serial_number`` as loaded sheets.

    Values are read exactly as written (no trimming). Returns the good rows and the bad
    lines: a wrong number of fields or an id that is not an integer.
    """
    schema = T.StructType(LOADED_KEYS.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    # The corrupt column is only filled when it is requested together with the data, so the
    # parsed lines are stored once and both results read from there.
    shared_dir(spark)
    df = df.checkpoint()
    good = df.where(F.col(CORRUPT).isNull()).select("id", "formatted_serial_number")
    bad = df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    return good, bad
