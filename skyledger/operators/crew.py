"""Pilot reports: hours by role and month, rolling flight-time limits, rankings, pairings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_start
from skyledger.operators.legs import distinct_legs
from skyledger.operators.lookups import Lookups
from skyledger.plans.sheets import exact_sum

# Flight-time limits in hours over trailing windows of days.
LIMITS = {"7d": (7, 30.0), "28d": (28, 100.0), "365d": (365, 900.0)}


def pilot_roles(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """One row per distinct leg and resolved pilot: ``pilot_id``, ``as_pic``, ``as_sic``.

    A pilot who is both pilot and copilot of a leg gets one row with both flags.
    """
    d = distinct_legs(legs).where(F.col("date").isNotNull())
    d = lookups.lookup(d, "pilot", "pic", "_pic_id")
    d = lookups.lookup(d, "pilot", "sic", "_sic_id")
    same = F.col("_pic_id") == F.col("_sic_id")
    roles = F.when(
        F.coalesce(same, F.lit(False)),
        F.array(F.struct(F.col("_pic_id").alias("pilot_id"), F.lit(1).alias("as_pic"), F.lit(1).alias("as_sic"))),
    ).otherwise(
        F.array(
            F.struct(F.col("_pic_id").alias("pilot_id"), F.lit(1).alias("as_pic"), F.lit(0).alias("as_sic")),
            F.struct(F.col("_sic_id").alias("pilot_id"), F.lit(0).alias("as_pic"), F.lit(1).alias("as_sic")),
        )
    )
    return (
        d.select("date", "hours", F.explode(roles).alias("r"))
        .select("date", "hours", "r.pilot_id", "r.as_pic", "r.as_sic")
        .where(F.col("pilot_id").isNotNull())
    )


def _hours_when(flag: str):
    return F.coalesce(
        F.sum(F.when(F.col(flag) == 1, F.col("hours").cast("decimal(18,6)"))).cast("double"),
        F.lit(0.0),
    )


def pilot_monthly_hours(roles: DataFrame) -> DataFrame:
    """Per pilot and month: hours in command, hours as second pilot, legs in either role."""
    return roles.groupBy("pilot_id", month_start("date").alias("month")).agg(
        _hours_when("as_pic").alias("pic_hours"),
        _hours_when("as_sic").alias("sic_hours"),
        F.count(F.lit(1)).alias("legs"),
    )


def pilot_first_last_flight(roles: DataFrame) -> DataFrame:
    """Per pilot over the whole log: first and last date, legs, hours, legs in command."""
    return roles.groupBy("pilot_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("legs"),
        exact_sum("hours").alias("hours"),
        F.sum("as_pic").cast("bigint").alias("pic_legs"),
    )


def pilot_daily_hours(roles: DataFrame) -> DataFrame:
    return roles.groupBy("pilot_id", F.col("date").alias("day")).agg(exact_sum("hours").alias("day_hours"))


def pilot_rolling_hours(roles: DataFrame) -> DataFrame:
    """Hours per pilot and day flown, and over the trailing 7, 28 and 365 days.

    Legs are summed per pilot and day first, so each window sorts at most one row per day of
    a pilot's career however many legs they fly.
    """
    daily = pilot_daily_hours(roles).withColumn("_d", F.datediff("day", F.lit("1970-01-01")))
    out = daily
    for name, (days, _) in LIMITS.items():
        w = Window.partitionBy("pilot_id").orderBy("_d").rangeBetween(-(days - 1), 0)
        # Sum the day totals as exact decimals, so the result does not depend on order.
        out = out.withColumn(
            f"hours_{name}", F.sum(F.col("day_hours").cast("decimal(18,6)")).over(w).cast("double")
        )
    return out.drop("_d")


def pilot_limit_breaches(rolling: DataFrame) -> DataFrame:
    """One row per pilot, day and window where trailing hours exceed the limit strictly."""
    parts = [
        F.struct(
            F.lit(name).alias("window"),
            F.col(f"hours_{name}").alias("hours"),
            F.lit(limit).alias("limit"),
        )
        for name, (_, limit) in LIMITS.items()
    ]
    return (
        rolling.select("pilot_id", "day", F.explode(F.array(*parts)).alias("b"))
        .where(F.col("b.hours") > F.col("b.limit"))
        .select(
            "pilot_id",
            "day",
            F.col("b.window").alias("window"),
            F.col("b.hours").alias("hours"),
            F.col("b.limit").alias("limit"),
            (F.col("b.hours") - F.col("b.limit")).alias("excess"),
        )
    )


def pilot_hours_rank(roles: DataFrame) -> DataFrame:
    """Rank pilots by hours within each calendar year; ``pct`` = share with fewer hours."""
    yearly = roles.groupBy(F.year("date").cast("int").alias("cal_year"), "pilot_id").agg(
        exact_sum("hours").alias("hours")
    )
    by_year = Window.partitionBy("cal_year")
    return yearly.select(
        "cal_year",
        "pilot_id",
        "hours",
        F.rank().over(by_year.orderBy(F.col("hours").desc())).cast("int").alias("rank"),
        (
            (F.rank().over(by_year.orderBy(F.col("hours").asc())) - 1)
            / F.count(F.lit(1)).over(by_year)
        ).alias("pct"),
    )


def crew_pairings(entries: DataFrame) -> DataFrame:
    """How often each (pilot, copilot) pair of distinct resolved pilots flew together."""
    return (
        entries.where(
            F.col("pilot_id").isNotNull()
            & F.col("copilot_id").isNotNull()
            & (F.col("pilot_id") != F.col("copilot_id"))
        )
        .groupBy("pilot_id", "copilot_id")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            exact_sum("flight_hours_decimal").alias("hours"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )


def pilot_name_collisions(pilot: DataFrame, legs: DataFrame) -> DataFrame:
    """Names held by two or more pilot rows, the row lookups use, and legs naming them."""
    groups = (
        pilot.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.min(F.struct("id", "dev_id")).alias("c"),
        )
        .where(F.col("rows") >= 2)
    )
    names = legs.select(F.explode(F.array_distinct(F.array("pic", "sic"))).alias("name")).where(
        F.col("name").isNotNull()
    )
    leg_counts = names.join(groups.select("name"), "name").groupBy("name").agg(
        F.count(F.lit(1)).alias("legs")
    )
    return groups.join(leg_counts, "name", "left").select(
        "name",
        "rows",
        F.col("ids").cast("array<bigint>").alias("ids"),
        F.col("c.id").alias("chosen_id"),
        F.col("c.dev_id").alias("chosen_dev_id"),
        F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"),
    )
