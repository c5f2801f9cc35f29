"""Approximate aggregates: distinct counts, quantiles and heavy routes with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import month_start, sheet_key


def approx_distinct_pilots_per_airport(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Legs and an estimate of distinct pilot names (pic or sic) per raw departure code.

    One pass: each leg is exploded into its two names; the first element counts the leg, and
    a HyperLogLog++ sketch of the names is merged map-side before the shuffle.
    """
    d = legs.where(F.col("from").isNotNull()).select(
        "from", F.posexplode(F.array("pic", "sic")).alias("pos", "name")
    )
    return d.groupBy("from").agg(
        F.count_if(F.col("pos") == 0).alias("legs"),
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_pilots"),
    )


def approx_distinct_sheets_per_month(legs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Legs and an estimate of distinct sheet keys per flight month."""
    d = legs.select(month_start("date").alias("month"), sheet_key().alias("k")).where(
        F.col("month").isNotNull() & F.col("k").isNotNull()
    )
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("legs"),
        F.approx_count_distinct("k", rsd).cast("double").alias("sheets"),
    )


def approx_heavy_routes(legs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Raw routes carrying at least ``min_share`` of all legs, with their leg counts.

    The route space is bounded by the airport codes, so the per-route counts are an exact
    map-side-combined aggregate costing no more than a sketch; the total is read from the
    same aggregate as one number.
    """
    d = legs.where(F.col("from").isNotNull() & F.col("to").isNotNull())
    per = d.groupBy("from", "to").agg(F.count(F.lit(1)).alias("legs"))
    n = per.agg(F.sum("legs")).first()[0] or 0
    return per.where(F.col("legs") >= F.lit(n * min_share)).select(
        "from", "to", "legs", (F.col("legs") / F.lit(n)).alias("share")
    )


def approx_hours_quantiles_by_route(legs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Legs and approximate median and 90th percentile of hours per raw route.

    ``percentile_approx`` keeps a mergeable quantile summary per route; its rank error is
    at most n / ``accuracy``.
    """
    d = legs.where(F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("hours").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return d.groupBy("from", "to").agg(F.count(F.lit(1)).alias("legs"), q.alias("q")).select(
        "from", "to", "legs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
