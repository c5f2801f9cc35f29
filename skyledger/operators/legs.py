"""Reports on the raw leg table itself: repeats, sequences, lateness and plausibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import (
    format_days_text,
    format_duration,
    format_duration_wrapped,
    key_token,
    month_start,
    parse_duration,
    sheet_key,
)
from skyledger.operators.sequence import date_hour_segment, with_previous
from skyledger.schemas import SETTLE_DAYS

KEY = "formatted_serial_number"


def distinct_legs(legs: DataFrame) -> DataFrame:
    """Exact repeats counted once: rows equal in all 36 columns (NULL equal to NULL)."""
    return legs.select(schemas.RAW_LEG_COLUMNS).distinct()


def dedupe_legs(legs: DataFrame) -> DataFrame:
    """One row per leg (equal in all columns but ``recorded_at``), keeping the earliest
    recording, with the number of raw rows merged as ``copies``."""
    content = [F.col(f"`{c}`") for c in schemas.LEG_CONTENT_COLUMNS]
    return legs.groupBy(*content).agg(
        F.min("recorded_at").alias("recorded_at"), F.count(F.lit(1)).alias("copies")
    ).select(*schemas.RAW_LEG_COLUMNS, "copies")


def duplicate_legs(legs: DataFrame) -> DataFrame:
    """Groups of rows identical in every column that occur more than once."""
    return (
        legs.groupBy(*[F.col(f"`{c}`") for c in schemas.RAW_LEG_COLUMNS])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("year", "ac", "fl_serial", "date", "take_off_utc", "recorded_at", "copies")
    )


def hours_hobbs_mismatch(legs: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Legs whose written hours differ from the hour-meter difference by more than the tolerance."""
    meter = F.col("end") - F.col("start")
    return (
        legs.where(
            F.col("hours").isNotNull()
            & F.col("start").isNotNull()
            & F.col("end").isNotNull()
            & (F.abs(F.col("hours") - meter) > tolerance)
        )
        .select(
            "ac",
            "fl_serial",
            "date",
            "take_off_utc",
            "hours",
            meter.alias("meter"),
            (F.col("hours") - meter).alias("diff"),
        )
    )


def multi_day_sheets(legs: DataFrame) -> DataFrame:
    """Sheets whose legs fall on two or more dates."""
    return (
        legs.select(sheet_key().alias(KEY), "date")
        .where(F.col(KEY).isNotNull() & F.col("date").isNotNull())
        .groupBy(KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("dates"),
            F.count(F.lit(1)).alias("legs"),
        )
        .where(F.col("dates") >= 2)
    )


def rotation_breaks(legs: DataFrame) -> DataFrame:
    """Legs of a sheet that do not depart from where the sheet's previous leg arrived.

    Legs are taken by date, take-off and landing; legs tied on all three are ordered by
    ``recorded_at``, ``from`` and ``to`` (NULLs first) so the result is repeatable. Each
    sheet is ordered in (date, hour) segments, so even a sheet key holding a large share of
    the legs is spread over many tasks.
    """
    d = distinct_legs(legs).withColumn(KEY, sheet_key())
    d = d.where(F.col(KEY).isNotNull() & F.col("date").isNotNull() & F.col("take_off_utc").isNotNull())
    order = ["date", "take_off_utc", "land_utc", "recorded_at", "from", "to"]
    seq = with_previous(d, [KEY], date_hour_segment(), order, ["to"])
    return seq.where(
        F.col("from").isNotNull() & F.col("prev_to").isNotNull() & (F.col("from") != F.col("prev_to"))
    ).select(KEY, "date", "take_off_utc", "prev_to", "from")


def hobbs_continuity_breaks(legs: DataFrame, tolerance: float = 0.001, bucket_hours: float = 100.0):
    """Legs whose hour-meter start does not continue from the aircraft's previous leg end.

    Per aircraft the legs are ordered by meter reading; the order is cut into segments of
    ``bucket_hours`` of meter so a busy aircraft is spread over many tasks.
    """
    d = distinct_legs(legs).where(
        F.col("ac").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull()
    )
    order = ["start", "end", "date", "take_off_utc", "fl_serial"]
    seq = with_previous(
        d, ["ac"], F.floor(F.col("start") / F.lit(bucket_hours)), order, ["end"]
    )
    gap = F.col("start") - F.col("prev_end")
    return (
        seq.where(F.col("prev_end").isNotNull() & (F.abs(gap) > tolerance))
        .select("ac", "fl_serial", "date", "start", "prev_end", gap.alias("gap"))
    )


def visible_day(lag_days: int = SETTLE_DAYS):
    """First daily load (at 00:00) that sees a leg: after its date settles and it is keyed in."""
    return F.greatest(
        F.date_add(F.col("date"), lag_days + 1), F.date_add(F.to_date("recorded_at"), 1)
    )


def late_legs_missed(legs: DataFrame, lag_days: int = SETTLE_DAYS) -> DataFrame:
    """Legs first visible after their sheet was already loaded by a daily insert-only load."""
    keyed = legs.where(F.col("date").isNotNull()).select(
        sheet_key().alias(KEY), "date", "recorded_at", visible_day(lag_days).alias("visible_day")
    ).where(F.col(KEY).isNotNull())
    load_day = keyed.groupBy(KEY).agg(F.min("visible_day").alias("load_day"))
    return (
        keyed.join(load_day, KEY)
        .where(F.col("visible_day") > F.col("load_day"))
        .select(
            KEY,
            "date",
            "recorded_at",
            "load_day",
            "visible_day",
            F.datediff("visible_day", "load_day").alias("days_late"),
        )
    )


def entry_lag_profile(legs: DataFrame, lag_days: int = SETTLE_DAYS) -> DataFrame:
    """Per flight month: how many days after the flight legs were keyed in."""
    lag = F.datediff(F.to_date("recorded_at"), F.col("date"))
    d = legs.where(F.col("date").isNotNull()).select(month_start("date").alias("month"), lag.alias("lag"))
    return (
        d.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count_if(F.col("lag") <= lag_days).alias("within_8"),
            F.max("lag").alias("max_lag"),
            # percentile_disc(0.5) is the value at position ceil(n/2) of the sorted lags.
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").alias("median_lag"),
        )
        .select(
            "month",
            "legs",
            "within_8",
            (F.col("within_8") / F.col("legs")).alias("share_within_8"),
            F.col("max_lag").cast("int"),
            F.col("median_lag").cast("int"),
        )
    )


def hourly_departure_profile(legs: DataFrame) -> DataFrame:
    """Departures per raw departure code and UTC hour of day (times past 24 h wrap)."""
    d = distinct_legs(legs).where(F.col("from").isNotNull() & F.col("take_off_utc").isNotNull())
    hour = F.pmod(F.floor(F.col("take_off_utc") / F.lit(3600)), F.lit(24)).cast("int")
    counts = d.groupBy("from", hour.alias("hour")).agg(F.count(F.lit(1)).alias("legs"))
    w = Window.partitionBy("from")
    return counts.withColumn("share", F.col("legs") / F.sum("legs").over(w))


def sheet_key_separator_conflicts(legs: DataFrame) -> DataFrame:
    """Sheet keys whose registration or serial contain the ``_`` separator, one row for each.

    Where several pairs give one key, the smallest pair is named and all their legs count.
    """
    d = legs.where(
        F.col("year").isNotNull()
        & F.col("ac").isNotNull()
        & F.col("fl_serial").isNotNull()
        & (F.col("ac").contains("_") | F.col("fl_serial").contains("_"))
    ).select(sheet_key().alias(KEY), "ac", "fl_serial")
    per_key = d.groupBy(KEY).agg(F.min(F.struct("ac", "fl_serial")).alias("_pair"), F.count(F.lit(1)).alias("legs"))
    return per_key.select(
        KEY, "_pair.ac", "_pair.fl_serial", key_token(KEY, 2).alias("token2"), key_token(KEY, 3).alias("token3"), "legs"
    )


def preview_newest_legs(legs: DataFrame, year: int, n: int = 5) -> DataFrame:
    """The ``n`` newest legs of one logbook year (a top-k, planned without a full sort)."""
    order = [
        F.col("date").desc_nulls_last(),
        F.col("recorded_at").desc_nulls_last(),
        F.col("ac").asc_nulls_last(),
        F.col("fl_serial").asc_nulls_last(),
        F.col("take_off_utc").asc_nulls_last(),
    ]
    top = legs.where(F.col("year") == F.lit(year)).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "year",
        "ac",
        "fl_serial",
        "date",
        "recorded_at",
        "take_off_utc",
        "pic",
        "from",
        "to",
        "hours",
    )


def _trim_differs(c: str):
    col = F.col(f"`{c}`")
    return col.isNotNull() & (col != F.trim(col))


# Plausibility rules a leg must pass before loading: name -> condition that breaks it.
def validation_rules() -> dict:
    people = ["adult", "child", "infant", "crew"]
    return {
        "null_key": F.col("year").isNull() | F.col("ac").isNull() | F.col("fl_serial").isNull(),
        "null_date": F.col("date").isNull(),
        "year_mismatch": F.coalesce(F.col("year") != F.year("date"), F.lit(False)),
        "meter_reversed": F.coalesce(F.col("end") < F.col("start"), F.lit(False)),
        "negative_hours": F.coalesce(F.col("hours") < 0, F.lit(False)),
        "hours_off_meter": F.coalesce(
            F.abs(F.col("hours") - (F.col("end") - F.col("start"))) > 0.05, F.lit(False)
        ),
        "landing_before_takeoff": F.coalesce(F.col("land_utc") < F.col("take_off_utc"), F.lit(False)),
        "negative_people": F.greatest(*[F.coalesce(F.col(p) < 0, F.lit(False)) for p in people]),
        "code_not_trimmed": F.greatest(
            *[_trim_differs(c) for c in ["ac", "from", "to", "customer", "pic", "sic"]]
        ),
    }


def quarantine_violations(legs: DataFrame) -> DataFrame:
    """Every leg breaking a rule, once per rule broken, with the rule's name."""
    rules = validation_rules()
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return (
        legs.withColumn("_broken", broken)
        .where(F.size("_broken") > 0)
        .select(*[F.col(f"`{c}`") for c in schemas.RAW_LEG_COLUMNS], F.explode("_broken").alias("rule"))
    )


def leg_validation_report(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """Violations and distinct sheet keys per rule, with a row for every rule."""
    per_rule = quarantine.groupBy("rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct(sheet_key()).alias("sheets")
    )
    all_rules = spark.createDataFrame([(r,) for r in validation_rules()], "rule string")
    return all_rules.join(per_rule, "rule", "left").select(
        "rule",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
    )


def duration_text_roundtrip(legs: DataFrame) -> DataFrame:
    """Every distinct take-off or landing second count, and always NULL, in each text form, and the
    seconds parsed back from the ``D days HH:MM:SS`` form."""
    values = legs.select(F.explode(F.array("take_off_utc", "land_utc")).alias("s"))
    values = values.unionByName(legs.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("s"))).distinct()
    return values.select(
        "s",
        format_duration("s").alias("hhmmss"),
        format_duration_wrapped("s").alias("wrapped"),
        format_days_text("s").alias("days_text"),
        parse_duration(format_days_text("s")).alias("parsed"),
    )
