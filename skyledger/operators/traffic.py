"""Traffic and billing reports over loaded entries and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_start
from skyledger.operators.legs import distinct_legs
from skyledger.operators.lookups import fits_broadcast
from skyledger.plans.sheets import exact_sum


def entry_passengers():
    return (
        F.coalesce(F.col("pax_adult"), F.lit(0))
        + F.coalesce(F.col("pax_child"), F.lit(0))
        + F.coalesce(F.col("pax_infant"), F.lit(0))
    )


def route_frequency(entries: DataFrame) -> DataFrame:
    """Per directed pair of resolved airports: legs, hours, passengers and cargo."""
    return (
        entries.where(F.col("departure_id").isNotNull() & F.col("arrival_id").isNotNull())
        .groupBy("departure_id", "arrival_id")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            exact_sum("flight_hours_decimal").alias("hours"),
            F.sum(entry_passengers()).cast("bigint").alias("passengers"),
            exact_sum("cargo_kg").alias("cargo_kg"),
        )
    )


def airport_daily_movements(entries: DataFrame) -> DataFrame:
    """Departures and arrivals per resolved airport and flight date."""
    moves = F.array(
        F.struct(F.col("departure_id").alias("airport_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("arrival_id").alias("airport_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    return (
        entries.select("flight_date", F.explode(moves).alias("m"))
        .where(F.col("m.airport_id").isNotNull())
        .groupBy(F.col("m.airport_id").alias("airport_id"), "flight_date")
        .agg(F.sum("m.dep").cast("bigint").alias("departures"), F.sum("m.arr").cast("bigint").alias("arrivals"))
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )


def customer_monthly_billing(entries: DataFrame) -> DataFrame:
    """Per flight type and month: legs, hours, passengers, cargo and fuel added."""
    return entries.groupBy("flight_type_id", month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"),
        exact_sum("flight_hours_decimal").alias("hours"),
        F.sum(entry_passengers()).cast("bigint").alias("passengers"),
        exact_sum("cargo_kg").alias("cargo_kg"),
        exact_sum("fuel_uplift").alias("fuel_uplift"),
    )


def fuel_uplift_by_airport(entries: DataFrame) -> DataFrame:
    """Refuelling events per arrival airport and month, including those recorded as zero."""
    return (
        entries.where(F.col("is_refueled") == 1)
        .groupBy("arrival_id", month_start("flight_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("refuel_events"),
            F.count_if(F.col("fuel_uplift") == 0).alias("zero_events"),
            exact_sum("fuel_uplift").alias("fuel_uplift"),
        )
    )


def customer_share_by_month(legs: DataFrame) -> DataFrame:
    """Each raw customer name's share of a month's hours, and its rank in the month."""
    d = distinct_legs(legs).where(F.col("date").isNotNull())
    per = d.groupBy(month_start("date").alias("month"), "customer").agg(exact_sum("hours").alias("hours"))
    w = Window.partitionBy("month")
    total = F.sum(F.col("hours").cast("decimal(28,6)")).over(w).cast("double")
    return per.select(
        "month",
        "customer",
        "hours",
        F.when(total != 0, F.col("hours") / total).alias("share"),
        F.dense_rank().over(w.orderBy(F.col("hours").desc())).cast("int").alias("rank"),
    )


def customer_month_pivot(entries: DataFrame, year: int) -> DataFrame:
    """Hours per flight type with one column per month of ``year`` and the year's total.

    The twelve month values are given to ``pivot``, so no extra pass finds them.
    """
    in_year = entries.where(F.year("flight_date") == F.lit(year)).select(
        "flight_type_id",
        F.month("flight_date").alias("m"),
        F.coalesce(F.col("flight_hours_decimal"), F.lit(0.0)).cast("decimal(18,6)").alias("h"),
    )
    months = range(1, 13)
    p = in_year.groupBy("flight_type_id").pivot("m", list(months)).agg(F.sum("h"))
    hours = {m: F.coalesce(F.col(str(m)), F.lit(0)) for m in months}
    return p.select(
        "flight_type_id",
        *[h.cast("double").alias(f"m{m:02d}") for m, h in hours.items()],
        sum(hours.values(), F.lit(0)).cast("double").alias("total"),
    )


def top_routes_per_base(schedule: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest routes flown out of each base (ties by airport ids)."""
    routes = (
        schedule.where(
            F.col("base_id").isNotNull() & F.col("departure_id").isNotNull() & F.col("arrival_id").isNotNull()
        )
        .groupBy("base_id", "departure_id", "arrival_id")
        .agg(F.count(F.lit(1)).alias("legs"))
    )
    w = Window.partitionBy("base_id").orderBy(F.col("legs").desc(), "departure_id", "arrival_id")
    return (
        routes.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("base_id", "rank", "departure_id", "arrival_id", "legs")
    )


def flight_type_mix_by_base(schedule: DataFrame) -> DataFrame:
    """Share of each flight type in every base's monthly schedule."""
    per = schedule.groupBy("base_id", month_start("flight_date_lt").alias("month"), "flight_type_id").agg(
        F.count(F.lit(1)).alias("legs")
    )
    w = Window.partitionBy("base_id", "month")
    return per.withColumn("share", F.col("legs") / F.sum("legs").over(w))


def local_time_wraps(schedule: DataFrame, airport_site: DataFrame) -> DataFrame:
    """Per departure airport: schedules whose local departure falls before local midnight
    or past the next one."""
    sites = airport_site.where(F.col("tz_offset").isNotNull()).select(
        F.col("id").alias("departure_id"), "tz_offset"
    )
    sites = F.broadcast(sites) if fits_broadcast(sites) else sites
    t = F.coalesce(F.col("etd_utc"), F.lit(0)) + F.col("tz_offset") * F.lit(3600.0)
    return (
        schedule.join(sites, "departure_id")
        .groupBy("departure_id")
        .agg(
            F.first("tz_offset").alias("tz_offset"),
            F.count(F.lit(1)).alias("schedules"),
            F.count_if(t < 0).alias("before_midnight"),
            F.count_if(t >= 86400).alias("after_midnight"),
        )
    )
