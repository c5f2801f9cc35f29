"""Load accounting and data-quality audits over the legs, lookups and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import sheet_key
from skyledger.operators.incremental import distinct_keys, filter_settled
from skyledger.operators.lookups import Lookups, fits_broadcast
from skyledger.schemas import SETTLE_DAYS

KEY = "formatted_serial_number"


def loaded_sheet_keys(sheets: DataFrame, entries: DataFrame) -> DataFrame:
    """Sheet keys with at least one entry (through ``logsheet_id``) and their entry counts."""
    per_sheet = (
        entries.where(F.col("logsheet_id").isNotNull())
        .groupBy("logsheet_id")
        .agg(F.count(F.lit(1)).alias("entry_count"))
    )
    return (
        sheets.select("id", KEY)
        .join(per_sheet, F.col("id") == F.col("logsheet_id"), "inner")
        .groupBy(KEY)
        .agg(F.sum("entry_count").cast("bigint").alias("entry_count"))
    )


def load_counts(
    spark: SparkSession, legs: DataFrame, sheets: DataFrame, entries: DataFrame, as_of
) -> DataFrame:
    """Incoming, existing and new sheets and legs a load at ``as_of`` finds.

    Legs are counted per sheet key first, so each key meets the stored sheet and entry keys once.
    """
    keyed = filter_settled(legs, as_of).select(sheet_key().alias(KEY))
    per_key = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_legs"))
    stored_sheet = distinct_keys(sheets).withColumn("_in_sheet", F.lit(True))
    stored_entry = distinct_keys(entries).withColumn("_in_entry", F.lit(True))
    j = per_key.join(stored_sheet, KEY, "left").join(stored_entry, KEY, "left")
    has_key, in_sheet, in_entry = (F.col(c).isNotNull() for c in (KEY, "_in_sheet", "_in_entry"))

    def legs_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_legs"))), F.lit(0))

    r = j.agg(
        legs_where(F.lit(True)).alias("incoming_legs"),
        F.count_if(has_key).alias("incoming_sheets"),
        F.count_if(in_sheet).alias("existing_sheets"),
        F.count_if(has_key & ~in_sheet).alias("new_sheets"),
        legs_where(in_entry).alias("skipped_legs"),
        legs_where(has_key & ~in_entry).alias("new_legs"),
    ).first()
    names = ["incoming_legs", "incoming_sheets", "existing_sheets", "new_sheets", "skipped_legs", "new_legs"]
    return spark.createDataFrame([(n, int(r[n])) for n in names], "metric string, value bigint")


def audit_unresolved_airports(enriched: DataFrame, year: int) -> DataFrame:
    """Distinct notes of one logbook year's enriched legs lacking a departure or arrival id."""
    return (
        enriched.where(
            (F.col("year") == F.lit(year))
            & (F.col("departure_id").isNull() | F.col("arrival_id").isNull())
        )
        .groupBy("notes")
        .agg(F.count(F.lit(1)).alias("leg_count"))
    )


def audit_orphan_arrivals(entries: DataFrame, airport_site: DataFrame) -> DataFrame:
    """Arrival ids set on entries that have no row in the airport site table."""
    sites = airport_site.select(F.col("id").alias("arrival_id"))
    return (
        entries.where(F.col("arrival_id").isNotNull())
        .join(sites, "arrival_id", "left_anti")
        .groupBy("arrival_id")
        .agg(
            F.count(F.lit(1)).alias("entry_count"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )


def known_values(lookups: Lookups) -> DataFrame:
    """Every raw value that resolves to a non-NULL id: (kind, value, resolved_id).

    Airport codes resolve as ICAO first, then IATA.
    """
    codes = lookups.codes.where(F.col("dev_id").isNotNull())
    simple = codes.where(F.col("kind").isin("aircraft", "customer", "pilot")).select(
        "kind", F.col("code").alias("value"), F.col("dev_id").alias("resolved_id")
    )
    icao = codes.where(F.col("kind") == "icao").select(F.col("code").alias("value"), F.col("dev_id").alias("i"))
    iata = codes.where(F.col("kind") == "iata").select(F.col("code").alias("value"), F.col("dev_id").alias("a"))
    airport = icao.join(iata, "value", "full").select(
        F.lit("airport").alias("kind"), "value", F.coalesce("i", "a").alias("resolved_id")
    )
    return simple.unionByName(airport)


def leg_values(legs: DataFrame) -> DataFrame:
    """(kind, value, date) once per leg for each raw reference it carries."""
    kinds = F.array_distinct(
        F.array(
            F.struct(F.lit("aircraft").alias("kind"), F.col("ac").alias("value")),
            F.struct(F.lit("customer").alias("kind"), F.col("customer").alias("value")),
            F.struct(F.lit("pilot").alias("kind"), F.col("pic").alias("value")),
            F.struct(F.lit("pilot").alias("kind"), F.col("sic").alias("value")),
            F.struct(F.lit("airport").alias("kind"), F.col("from").alias("value")),
            F.struct(F.lit("airport").alias("kind"), F.col("to").alias("value")),
        )
    )
    return (
        legs.select("date", F.explode(kinds).alias("v"))
        .select("v.kind", "v.value", "date")
        .where(F.col("value").isNotNull())
    )


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def unknown_reference_values(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """Raw values that resolve to no id, by kind: legs carrying them and first/last date.

    Values are counted per (kind, value) with a map-side partial aggregate before the
    unresolved ones are picked out, so a very common value costs one row per task.
    """
    per_value = leg_values(legs).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known = _small(known_values(lookups).select("kind", "value"))
    return per_value.join(known, ["kind", "value"], "left_anti")


def normal_form(kind_col: str = "kind", value_col: str = "value"):
    """Trimmed, upper-cased value; for aircraft ``_`` is read as ``-``."""
    v = F.upper(F.trim(F.col(value_col)))
    return F.when(F.col(kind_col) == "aircraft", F.translate(v, "_", "-")).otherwise(v)


def suggest_reference_fixes(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """For unresolved raw values, the known value with the same normal form."""
    unknown = unknown_reference_values(legs, lookups).withColumn("_norm", normal_form())
    known = known_values(lookups).withColumn("_norm", normal_form())
    best = known.groupBy("kind", "_norm").agg(
        F.min(F.struct(F.col("value"), F.col("resolved_id"))).alias("s")
    )
    return unknown.join(_small(best), ["kind", "_norm"]).select(
        "kind",
        "value",
        F.col("s.value").alias("suggestion"),
        F.col("s.resolved_id").alias("suggested_id"),
        "legs",
    )


def airport_code_ambiguity(airport: DataFrame) -> DataFrame:
    """Codes mapping to more than one airport id, or used both as ICAO and as IATA code."""
    a = airport.select("dev_id", "icao_code", "iata_code").distinct()
    uses = a.select(
        F.explode(
            F.array(
                F.struct(F.col("icao_code").alias("code"), F.lit("icao").alias("col"), "dev_id"),
                F.struct(F.col("iata_code").alias("code"), F.lit("iata").alias("col"), "dev_id"),
            )
        ).alias("u")
    ).select("u.*").where(F.col("code").isNotNull())
    per = uses.groupBy("code").agg(
        F.array_sort(F.collect_set(F.when(F.col("col") == "icao", F.col("dev_id")))).alias("icao_ids"),
        F.array_sort(F.collect_set(F.when(F.col("col") == "iata", F.col("dev_id")))).alias("iata_ids"),
        F.count_distinct("dev_id").alias("_ids"),
        F.count_distinct("col").alias("_cols"),
        F.max(F.col("col") == "icao").alias("_as_icao"),
    )
    return per.where((F.col("_ids") > 1) | (F.col("_cols") > 1)).select(
        "code",
        F.col("icao_ids").cast("array<bigint>").alias("icao_ids"),
        F.col("iata_ids").cast("array<bigint>").alias("iata_ids"),
        F.coalesce(F.array_min("icao_ids"), F.array_min("iata_ids")).cast("bigint").alias("resolved_id"),
    )


class UnresolvedRegistrations(ValueError):
    """Settled legs name registrations that resolve to no aircraft id; ``table`` lists them all."""

    def __init__(self, count: int, table: str, first: list[str]):
        named = ", ".join(first) + (", ..." if count > len(first) else "")
        super().__init__(f"{count} unresolved registrations ({named}), listed in {table}")
        self.count, self.table = count, table


def unresolved_registrations(legs: DataFrame, lookups: Lookups, as_of, lag_days: int = SETTLE_DAYS) -> DataFrame:
    """Registrations on settled legs without an aircraft id, with leg counts and dates."""
    settled = filter_settled(legs, as_of, lag_days).where(F.col("ac").isNotNull())
    per = settled.groupBy("ac").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    resolved = lookups.lookup(per, "aircraft", "ac", "_aircraft_id")
    return resolved.where(F.col("_aircraft_id").isNull()).drop("_aircraft_id")


def require_registrations_resolve(report: DataFrame, table: str, named: int = 20) -> None:
    """Store every unresolved registration in the new folder ``table``; fail the run if there is one.

    The error names the first few and says where the rest are.
    """
    report.write.parquet(table)
    stored = report.sparkSession.read.schema(report.schema).parquet(table)
    count = stored.count()
    if count:
        raise UnresolvedRegistrations(count, table, [r["ac"] for r in stored.orderBy("ac").limit(named).collect()])


def sheet_entry_reconciliation(
    sheets: DataFrame, entries: DataFrame, legs: DataFrame, as_of, tolerance: float = 0.0015
) -> DataFrame:
    """Loaded sheets whose leg count or hours disagree with the entries loaded for them."""
    from skyledger.functions import round3

    settled = filter_settled(legs, as_of).select(sheet_key().alias(KEY)).where(F.col(KEY).isNotNull())
    leg_counts = settled.groupBy(KEY).agg(F.count(F.lit(1)).alias("sheet_legs"))
    per_sheet = entries.where(F.col("logsheet_id").isNotNull()).groupBy("logsheet_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("flight_hours_decimal").cast("decimal(18,6)")).cast("double").alias("_h"),
    )
    j = (
        sheets.select("id", KEY, F.col("total_flight_hours_decimal").alias("sheet_hours"))
        .join(leg_counts, KEY, "left")
        .join(per_sheet, F.col("id") == F.col("logsheet_id"), "left")
    )
    out = j.select(
        KEY,
        F.coalesce("sheet_legs", F.lit(0)).cast("bigint").alias("sheet_legs"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        "sheet_hours",
        round3(F.coalesce(F.col("_h"), F.lit(0.0))).alias("entry_hours"),
    )
    return out.where(
        (F.col("entries") != F.col("sheet_legs"))
        | (F.abs(F.col("sheet_hours") - F.col("entry_hours")) > tolerance)
    )


def audit_sample(legs: DataFrame, per_group: int = 5, seed: int | None = None) -> DataFrame:
    """Up to ``per_group`` distinct legs per (registration, month), each equally likely.

    Each leg gets a pseudo-random rank from a hash of its content and the seed, so the same
    seed gives the same pick. ``row_number() <= k`` is planned with a per-task group limit
    before the shuffle, so a large group never travels whole.
    """
    import random

    from skyledger import schemas
    from skyledger.functions import month_start
    from skyledger.operators.legs import distinct_legs
    from pyspark.sql import Window

    s = random.randrange(1 << 30) if seed is None else seed
    d = distinct_legs(legs).where(F.col("ac").isNotNull() & F.col("date").isNotNull())
    d = d.withColumn("month", month_start("date")).withColumn(
        "_r", F.xxhash64(F.lit(s), *[F.col(f"`{c}`") for c in schemas.RAW_LEG_COLUMNS])
    )
    sizes = d.groupBy("ac", "month").agg(F.count(F.lit(1)).alias("group_size"))
    w = Window.partitionBy("ac", "month").orderBy("_r", *schemas.RAW_LEG_COLUMNS)
    picked = d.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_group)
    return picked.join(sizes, ["ac", "month"]).select(
        "ac", "month", "fl_serial", "date", "take_off_utc", "hours", "group_size"
    )
