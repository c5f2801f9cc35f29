"""A dated history of the airport sites, kept from successive copies of the site table.

The site table holds only today's UTC offsets, bases and areas. Each copy taken in closes the
periods of sites that changed or went missing and opens new ones, so that a past flight can
use the values of its own day. After every copy the whole dated table is written to a folder
of its own (``through=<day>``); sites are few, whatever the number of flights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import local_seconds
from skyledger.operators.lookups import fits_broadcast
from skyledger.plans.schedule import set_flight_status

VALUES = ["tz_offset", "base", "area"]
SITE_PERIOD = schemas.struct(
    "site_id bigint, valid_from date, valid_to date, tz_offset double, base bigint, area bigint"
)
COPY_DAY = schemas.struct("through date")


def advance_history(history: DataFrame, sites: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after a copy of the site table taken on ``day``.

    An open period goes on while the copy holds the site with the same offset, base and area
    (NULL equals NULL); otherwise it ends the day before. A new or changed site opens a period.
    Of repeated rows for one site the smallest counts; rows without an id are left out.
    """
    copy = sites.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("site_id"))
    copy = copy.agg(F.min(F.struct(*VALUES)).alias("now"))
    going = history.where(F.col("valid_to").isNull()).select("site_id", "valid_from", F.struct(*VALUES).alias("was"))
    same = F.col("was").eqNullSafe(F.col("now"))

    def period(start: Column, end: Column, values: str) -> Column:
        return F.struct(start.alias("valid_from"), end.alias("valid_to"), *[F.col(f"{values}.{c}").alias(c) for c in VALUES])

    old = period(F.col("valid_from"), F.when(~same, F.lit(day - dt.timedelta(days=1))), "was")
    new = period(F.lit(day), F.lit(None).cast("date"), "now")
    periods = F.array(F.when(F.col("was").isNotNull(), old), F.when(F.col("now").isNotNull() & ~same, new))
    latest = going.join(copy, "site_id", "full").select("site_id", F.inline(F.array_compact(periods)))
    return history.where(F.col("valid_to").isNotNull()).unionByName(latest)


def _copies(spark: SparkSession, folder: str) -> list[dt.date]:
    """Days of the copies taken in so far."""
    try:
        stored = spark.read.schema(COPY_DAY).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r["through"] for r in stored.distinct().collect())


def _after(spark: SparkSession, folder: str, day: dt.date | None) -> DataFrame:
    if day is None:
        return spark.createDataFrame([], SITE_PERIOD)
    return spark.read.schema(SITE_PERIOD).parquet(f"{folder}/through={day}")


def site_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dated site table after the latest copy taken in; empty before the first."""
    return _after(spark, folder, max(_copies(spark, folder), default=None))


def take_in_sites(spark: SparkSession, folder: str, sites: DataFrame, day: dt.date) -> DataFrame:
    """Take in the copy of the site table made on ``day`` and return the dated table after it.

    Taking in the same copy again changes nothing. The latest copy can be replaced by taking in
    another of the same day; an earlier one can't be changed any more.
    """
    copies = _copies(spark, folder)
    after = advance_history(_after(spark, folder, max((d for d in copies if d < day), default=None)), sites, day)
    if day in copies:
        stored = _after(spark, folder, day)
        if after.exceptAll(stored).isEmpty() and stored.exceptAll(after).isEmpty():
            return stored
    if copies and copies[-1] > day:
        raise ValueError(f"a copy of {copies[-1]} was taken in already; {day} comes too late")
    after.coalesce(1).write.mode("overwrite").parquet(f"{folder}/through={day}")
    return _after(spark, folder, day)


def count_departures(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Each period with the number of entries that departed from its site during it.

    Entries are counted per site and day first, so only those counts meet the periods.
    """
    daily = entries.groupBy(F.col("departure_id").alias("site_id"), "flight_date").agg(F.count(F.lit(1)).alias("_n"))
    during = F.col("flight_date").between(F.col("valid_from"), F.coalesce("valid_to", "flight_date"))
    period = ["site_id", "valid_from"]
    counts = history.select(*period, "valid_to").join(daily, "site_id").where(during)
    counts = counts.groupBy(*period).agg(F.sum("_n").alias("departures"))
    return history.join(counts, period, "left").withColumn("departures", F.coalesce("departures", F.lit(0).cast("long")))


def finish_schedule_by_day(schedule: DataFrame, history: DataFrame) -> DataFrame:
    """Local times, base and area of schedules from the sites as they were on the flight's day.

    A flight before a site's first period, or on a day it was missing, gets NULL for them.
    """
    small = fits_broadcast(history)

    def join_sites(df: DataFrame, airport: str, prefix: str) -> DataFrame:
        site = history.select(*[F.col(c).alias(f"{prefix}{c}") for c in history.columns])
        day = F.col("flight_date_lt")
        on_day = day.between(F.col(f"{prefix}valid_from"), F.coalesce(F.col(f"{prefix}valid_to"), day))
        site = F.broadcast(site) if small else site
        return df.join(site, (F.col(airport) == F.col(f"{prefix}site_id")) & on_day, "left")

    joined = join_sites(join_sites(schedule, "departure_id", "_dep_"), "arrival_id", "_arr_")
    values = {
        "etd_lt": local_seconds("etd_utc", "_dep_tz_offset"),
        "eta_lt": local_seconds("eta_utc", "_arr_tz_offset"),
        "base_id": F.col("_dep_base"),
        "area_id": F.col("_dep_area"),
    }
    return set_flight_status(joined.withColumns(values).select(schedule.columns))
