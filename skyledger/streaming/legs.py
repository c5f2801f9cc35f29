"""Streaming jobs over legs as they are keyed in.

The leg stream is any streaming DataFrame with the leg schema; :func:`leg_stream` reads
leg files as they land in a folder. Each job starts a query with its own checkpoint, so a
restart resumes from the last finished micro-batch without losing or repeating legs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions import sheet_key
from skyledger.streaming.sinks import KeyedTable

KEY = "formatted_serial_number"
# Partitions of stored running totals: sheets by logbook year, days by month.
SHEET_PART = f"split_part({KEY}, '_', 1)"
MONTH = "date_format(date, 'yyyy-MM')"


def leg_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Leg files in ``folder`` (optionally matching ``file_glob``) as a stream, under the
    declared leg schema."""
    reader = spark.readStream.schema(schemas.RAW_LEG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


SHEET_TOTALS = schemas.struct(
    "formatted_serial_number string, legs bigint, first_date date, hobbs_start double, "
    "hobbs_end double, hours double, landings bigint, last_recorded_at timestamp_ntz"
)


def sheet_totals(legs: DataFrame) -> DataFrame:
    """Running totals per sheet key over every leg seen, repeats counted, no date cutoff."""
    return (
        legs.withColumn(KEY, sheet_key())
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.min("date").alias("first_date"),
            F.min("start").alias("hobbs_start"),
            F.max("end").alias("hobbs_end"),
            F.coalesce(F.sum(F.col("hours").cast("decimal(18,6)")).cast("double"), F.lit(0.0)).alias("hours"),
            F.coalesce(F.sum("landings"), F.lit(0)).cast("bigint").alias("landings"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )


def start_sheet_totals(legs: DataFrame, out: str, once: bool = True) -> tuple[StreamingQuery, KeyedTable]:
    table = KeyedTable(legs.sparkSession, f"{out}/totals", [KEY], SHEET_TOTALS, SHEET_PART)
    w = sheet_totals(legs).writeStream.outputMode("update").foreachBatch(table)
    return _start(w, f"{out}/_checkpoint", once), table


DEPARTURES = schemas.struct("from string, date date, legs bigint, hours double")


def daily_departures(legs: DataFrame) -> DataFrame:
    """Departures per raw code and flight date; late legs update their old date's row."""
    return (
        legs.where(F.col("from").isNotNull() & F.col("date").isNotNull())
        .groupBy("from", "date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.coalesce(F.sum(F.col("hours").cast("decimal(18,6)")).cast("double"), F.lit(0.0)).alias("hours"),
        )
    )


def start_daily_departures(legs: DataFrame, out: str, once: bool = True):
    table = KeyedTable(legs.sparkSession, f"{out}/departures", ["from", "date"], DEPARTURES, MONTH)
    w = daily_departures(legs).writeStream.outputMode("update").foreachBatch(table)
    return _start(w, f"{out}/_checkpoint", once), table


PILOT_DAY = schemas.struct("name string, date date, legs bigint, hours double")


def pilot_daily_hours(legs: DataFrame) -> DataFrame:
    """Legs and hours per pilot name and day; a leg counts for pic and a different sic."""
    names = F.array_distinct(F.array("pic", "sic"))
    return (
        legs.where(F.col("date").isNotNull())
        .select("date", "hours", F.explode(names).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name", "date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.coalesce(F.sum(F.col("hours").cast("decimal(18,6)")).cast("double"), F.lit(0.0)).alias("hours"),
        )
    )


def start_pilot_daily_hours(legs: DataFrame, out: str, once: bool = True):
    table = KeyedTable(legs.sparkSession, f"{out}/pilot_days", ["name", "date"], PILOT_DAY, MONTH)
    w = pilot_daily_hours(legs).writeStream.outputMode("update").foreachBatch(table)
    return _start(w, f"{out}/_checkpoint", once), table


def dedup_legs(legs: DataFrame, delay: str = "1 day") -> DataFrame:
    """Each distinct leg once. Copies carry the same ``recorded_at``, so the remembered keys
    are dropped once the watermark on ``recorded_at`` passes them.

    A watermark needs a zoned timestamp; ``recorded_at`` is read as UTC for it. The zoned
    copy is part of the key, which is what lets the state expire.
    """
    keyed = legs.withColumn("_recorded_utc", F.to_utc_timestamp(F.col("recorded_at").cast("timestamp"), "UTC"))
    return (
        keyed.withWatermark("_recorded_utc", delay)
        .dropDuplicates([*schemas.RAW_LEG_COLUMNS, "_recorded_utc"])
        .drop("_recorded_utc")
    )


def start_dedup_legs(legs: DataFrame, out: str, delay: str = "1 day", once: bool = True):
    w = dedup_legs(legs, delay).writeStream.outputMode("append").format("parquet").option("path", f"{out}/legs")
    return _start(w, f"{out}/_checkpoint", once)


def late_leg_alerts(legs: DataFrame, lag_days: int = schemas.SETTLE_DAYS) -> DataFrame:
    """One alert per leg keyed in on or after 00:00 of its date + ``lag_days`` + 1 days."""
    due = F.to_timestamp_ntz(F.date_add(F.col("date"), lag_days + 1).cast("string"))
    return legs.where(F.col("date").isNotNull() & (F.col("recorded_at") >= due)).select(
        "year",
        "ac",
        "fl_serial",
        "date",
        "recorded_at",
        F.datediff(F.to_date("recorded_at"), F.col("date")).alias("days_late"),
    )


def start_late_leg_alerts(legs: DataFrame, out: str, once: bool = True):
    w = late_leg_alerts(legs).writeStream.outputMode("append").format("parquet").option("path", f"{out}/alerts")
    return _start(w, f"{out}/_checkpoint", once)


def start_incremental_refresh(legs: DataFrame, sources, out: str, once: bool = True):
    """Load sheets, entries, schedules and the roster from the leg stream, batch by batch.

    A sheet key is loaded once, so legs of loaded keys are never needed again. Each micro-batch
    stores its legs together with earlier ones whose key has no entries yet (in a folder named
    by batch id, so a replay rewrites it), then runs the load over them as of the day after the
    latest ``recorded_at`` seen, stamped with that time. The load skips what is already stored,
    so a replayed batch changes nothing.
    """
    from dataclasses import replace

    from skyledger.plans.refresh import refresh
    from skyledger.sources.store import LogbookStore

    spark = legs.sparkSession
    store = LogbookStore(spark, f"{out}/store")

    def folder(batch_id: int) -> str:
        return f"{out}/waiting/{batch_id:010d}"

    def load(batch: DataFrame, batch_id: int) -> None:
        head = store.head()
        rows = batch.select(schemas.RAW_LEG_COLUMNS)
        if batch_id > 0:
            earlier = spark.read.schema(schemas.RAW_LEG).parquet(folder(batch_id - 1))
            earlier = earlier.where(F.col("date").isNotNull()).withColumn(KEY, sheet_key()).where(F.col(KEY).isNotNull())
            waiting = earlier.join(store.loaded_keys(head), KEY, "left_anti")
            rows = rows.unionByName(waiting.select(schemas.RAW_LEG_COLUMNS))
        rows.write.mode("overwrite").parquet(folder(batch_id))
        landed = spark.read.schema(schemas.RAW_LEG).parquet(folder(batch_id))
        times = [t for t in (head.run_ts, landed.agg(F.max("recorded_at")).first()[0]) if t is not None]
        if not times:
            return
        clock = max(times).replace(microsecond=0)
        refresh(spark, replace(sources, legs=landed), store, clock.date() + dt.timedelta(days=1), clock)

    w = legs.writeStream.foreachBatch(load)
    return _start(w, f"{out}/_checkpoint", once), store
