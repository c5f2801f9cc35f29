"""Aircraft reports: maintenance totals, utilisation, idle time, position and chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_start
from skyledger.operators.legs import distinct_legs
from skyledger.operators.lookups import Lookups
from skyledger.operators.sequence import date_hour_segment, with_previous
from skyledger.plans.sheets import exact_sum


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def passengers():
    """Adults, children and infants on a leg, a missing count read as 0."""
    return (
        F.coalesce(F.col("adult"), F.lit(0))
        + F.coalesce(F.col("child"), F.lit(0))
        + F.coalesce(F.col("infant"), F.lit(0))
    )


def aircraft_cycle_totals(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """Per resolved aircraft: legs, landings, engine cycles, hours, highest meter, last date."""
    d = distinct_legs(legs)
    resolved = lookups.lookup(d, "aircraft", "ac", "aircraft_id").where(
        F.col("aircraft_id").isNotNull()
    )
    return resolved.groupBy("aircraft_id").agg(
        F.count(F.lit(1)).alias("legs"),
        _sum0("landings").alias("landings"),
        _sum0("eng1_cycle").alias("eng1_cycles"),
        _sum0("eng2_cycle").alias("eng2_cycles"),
        exact_sum("hours").alias("hours"),
        F.max("end").alias("max_meter"),
        F.max("date").alias("last_date"),
    )


def aircraft_monthly_utilization(legs: DataFrame) -> DataFrame:
    """Per registration and month: legs, days flown, hours, landings, passengers, cargo."""
    d = distinct_legs(legs).where(F.col("ac").isNotNull() & F.col("date").isNotNull())
    return d.groupBy("ac", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("date").alias("days_flown"),
        exact_sum("hours").alias("hours"),
        _sum0("landings").alias("landings"),
        F.sum(passengers()).cast("bigint").alias("passengers"),
        exact_sum("kg").alias("cargo_kg"),
    )


def aircraft_idle_gaps(legs: DataFrame) -> DataFrame:
    """Per registration, the longest run of days without a flight between two flying days.

    Legs are first reduced to distinct (registration, date), at most one row per day.
    """
    days = legs.where(F.col("ac").isNotNull() & F.col("date").isNotNull()).select("ac", "date").distinct()
    w = Window.partitionBy("ac").orderBy("date")
    gaps = days.withColumn("prev", F.lag("date").over(w)).where(F.col("prev").isNotNull())
    gaps = gaps.withColumn("gap", F.datediff("date", "prev") - 1)
    # Longest gap; on a tie the earliest one.
    best = gaps.groupBy("ac").agg(
        F.max(F.struct(F.col("gap"), F.negative(F.datediff("prev", F.lit("1970-01-01"))).alias("neg"), "prev", "date")).alias("b")
    )
    flying = days.groupBy("ac").agg(F.count(F.lit(1)).alias("flying_days"))
    return best.join(flying, "ac").select(
        "ac",
        F.col("b.gap").cast("int").alias("longest_gap"),
        F.col("b.prev").alias("gap_start"),
        F.col("b.date").alias("gap_end"),
        "flying_days",
    )


def aircraft_last_position(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """Per registration, the last recorded leg and where it landed.

    A ``max`` over a struct in the order (date, take-off, landing, recorded_at, to), NULLs
    lowest, is a plain aggregate combined map-side, so a busy aircraft costs no more.
    """
    d = legs.where(F.col("ac").isNotNull() & F.col("date").isNotNull())
    last = F.max(
        F.struct("date", "take_off_utc", "land_utc", "recorded_at", "to", "end")
    )
    per_ac = d.groupBy("ac").agg(last.alias("l"))
    out = per_ac.select(
        "ac",
        F.col("l.date").alias("last_date"),
        F.col("l.take_off_utc").alias("last_take_off_utc"),
        F.col("l.to").alias("last_to"),
        F.col("l.end").alias("last_meter"),
    )
    return lookups.lookup(out, "aircraft", "ac", "aircraft_id").select(
        "ac", "aircraft_id", "last_date", "last_take_off_utc", "last_to", "last_meter"
    )


def year_over_year_hours(legs: DataFrame) -> DataFrame:
    """Yearly hours per registration and the change from the calendar year before."""
    d = distinct_legs(legs).where(F.col("ac").isNotNull() & F.col("date").isNotNull())
    yearly = d.groupBy("ac", F.year("date").cast("int").alias("cal_year")).agg(
        exact_sum("hours").alias("hours")
    )
    prev = yearly.select(
        "ac", (F.col("cal_year") + 1).alias("cal_year"), F.col("hours").alias("prev_hours")
    )
    return yearly.join(prev, ["ac", "cal_year"], "left").select(
        "ac", "cal_year", "hours", "prev_hours", (F.col("hours") - F.col("prev_hours")).alias("change")
    )


def aircraft_leg_chains(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """Each aircraft's continuous chains of legs across sheets.

    Legs of a registration are taken in time order (date, take-off, landing); a leg continues
    the chain of the previous leg when it departs from the airport where that leg landed,
    airports compared by resolved id (so an ICAO and an IATA code of one airport match) and
    by the raw code when either does not resolve. One row per chain: where and when it
    starts and ends, its legs and hours.
    """
    d = distinct_legs(legs).where(F.col("ac").isNotNull() & F.col("date").isNotNull())
    d = lookups.lookup_airport(d, "from", "dep_id")
    d = lookups.lookup_airport(d, "to", "arr_id")
    d = d.withColumns(
        {
            "dep_place": F.coalesce(F.col("dep_id").cast("string"), F.concat(F.lit("code:"), F.col("from"))),
            "arr_place": F.coalesce(F.col("arr_id").cast("string"), F.concat(F.lit("code:"), F.col("to"))),
        }
    )
    order = ["date", "take_off_utc", "land_utc", "recorded_at", "fl_serial", "from", "to"]
    seq = with_previous(d, ["ac"], date_hour_segment(), order, ["arr_place"])
    # A leg starts a new chain unless it departs from where the previous leg landed; an
    # unknown departure or arrival never continues a chain.
    continues = F.col("prev_arr_place").isNotNull() & F.col("prev_arr_place").eqNullSafe(F.col("dep_place"))
    breaks = F.when(continues, 0).otherwise(1)
    seq = seq.withColumns({"_break": breaks, "_seg": date_hour_segment()})
    # Chain number = running count of breaks: a running sum over per-segment counts (one
    # row per aircraft and hour flown), plus a running sum inside the segment.
    per_seg = seq.groupBy("ac", "_seg").agg(F.sum("_break").alias("_seg_breaks"))
    ws = Window.partitionBy("ac").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    per_seg = per_seg.withColumn("_before", F.coalesce(F.sum("_seg_breaks").over(ws), F.lit(0)))
    wi = Window.partitionBy("ac", "_seg").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    seq = seq.join(per_seg.select("ac", "_seg", "_before"), ["ac", "_seg"]).withColumn(
        "chain", F.col("_before") + F.sum("_break").over(wi)
    )
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("from").alias("start_code")))
    last = F.max(F.struct(*[F.col(c) for c in order], F.col("to").alias("end_code")))
    return seq.groupBy("ac", "chain").agg(
        first.alias("f"),
        last.alias("l"),
        F.count(F.lit(1)).alias("legs"),
        exact_sum("hours").alias("hours"),
    ).select(
        "ac",
        F.col("chain").cast("bigint").alias("chain"),
        F.col("f.date").alias("first_date"),
        F.col("f.start_code").alias("start_code"),
        F.col("l.date").alias("last_date"),
        F.col("l.end_code").alias("end_code"),
        "legs",
        "hours",
    )
