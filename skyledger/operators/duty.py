"""Reports over the duty roster: streaks, base changes and monthly summaries.

A roster holds at most one row per pilot and day, so a window per pilot sorts no more rows
than the days of one career.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_start


def duty_streaks(roster: DataFrame) -> DataFrame:
    """Maximal runs of calendar-consecutive duty days per pilot."""
    w = Window.partitionBy("pilot").orderBy("duty_date")
    # Consecutive days share the same (date - position) anchor.
    anchored = roster.select("pilot", "duty_date").withColumn(
        "_anchor", F.date_sub("duty_date", F.row_number().over(w))
    )
    return (
        anchored.groupBy("pilot", "_anchor")
        .agg(F.min("duty_date").alias("start_date"), F.max("duty_date").alias("end_date"))
        .select(
            "pilot",
            "start_date",
            "end_date",
            (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        )
    )


def roster_base_changes(roster: DataFrame) -> DataFrame:
    """Duty days whose base differs from the base of the pilot's previous duty day."""
    w = Window.partitionBy("pilot").orderBy("duty_date")
    return (
        roster.select(
            "pilot",
            "duty_date",
            F.lag("duty_date").over(w).alias("prev_date"),
            F.lag("base").over(w).alias("prev_base"),
            "base",
        )
        .where(
            F.col("base").isNotNull()
            & F.col("prev_base").isNotNull()
            & (F.col("base") != F.col("prev_base"))
        )
    )


def roster_monthly_summary(roster: DataFrame) -> DataFrame:
    """Per pilot and month: duty days, distinct bases and the base worked most."""
    r = roster.withColumn("month", month_start("duty_date"))
    per_base = (
        r.where(F.col("base").isNotNull())
        .groupBy("pilot", "month", "base")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most days first, then the lowest base id.
    main = per_base.groupBy("pilot", "month").agg(
        F.max(F.struct(F.col("n"), F.negative("base").alias("neg"), F.col("base"))).alias("m"),
        F.count(F.lit(1)).alias("bases"),
    )
    days = r.groupBy("pilot", "month").agg(F.count(F.lit(1)).alias("duty_days"))
    return days.join(main, ["pilot", "month"], "left").select(
        "pilot",
        "month",
        "duty_days",
        F.coalesce("bases", F.lit(0)).cast("bigint").alias("bases"),
        F.col("m.base").alias("main_base"),
    )
