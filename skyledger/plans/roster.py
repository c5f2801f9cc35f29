"""The daily pilot duty roster: each crew member's base of their first departure of a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import conform

ROSTER_STATUS = 2


def crew_legs(schedule: DataFrame) -> DataFrame:
    """One row per schedule and crew member (pilot, and copilot when set), in one scan.

    Rows without a local flight date or local departure time cannot be rostered.
    """
    crew = F.explode(F.array_distinct(F.array("pilot_id", "copilot_id")))
    return (
        schedule.where(F.col("flight_date_lt").isNotNull() & F.col("etd_lt").isNotNull())
        .select(crew.alias("pilot"), "flight_date_lt", "etd_lt", "id", "base_id")
        .where(F.col("pilot").isNotNull())
    )


def first_departures(candidates: DataFrame) -> DataFrame:
    """Per (pilot, duty_date): the (etd_lt, id, base) of the first departure among the rows.

    ``candidates`` has pilot, duty_date, etd_lt, id and base. Taking the minimum is
    associative, so the first departures of old schedules merged with new candidates equal
    those of all schedules.
    """
    first = F.min(F.struct("etd_lt", "id", "base"))
    return candidates.groupBy("pilot", "duty_date").agg(first.alias("f")).select(
        "pilot", "duty_date", "f.etd_lt", "f.id", "f.base"
    )


def duty_candidates(schedule: DataFrame) -> DataFrame:
    """Crew rows of schedules as first-departure candidates."""
    return crew_legs(schedule).select(
        "pilot", F.col("flight_date_lt").alias("duty_date"), "etd_lt", "id", F.col("base_id").alias("base")
    )


def roster_from_first_departures(first: DataFrame, created) -> DataFrame:
    """The roster rows (status 2, no notes, stamped ``created``) of first departures."""
    created_ts = created if isinstance(created, dt.datetime) else dt.datetime.fromisoformat(str(created))
    return conform(
        first.select("pilot", "duty_date", "base").withColumns(
            {
                "status": F.lit(ROSTER_STATUS),
                "notes": F.lit(None).cast("string"),
                "created": F.lit(str(created_ts)).cast("timestamp_ntz"),
            }
        ),
        "pilot_duty",
    )


def first_duty_per_day(crew: DataFrame) -> DataFrame:
    """Per (pilot, local date): the base of the row with the lowest signed local departure.

    Ties go to the lowest schedule id. A ``min`` over a struct is a plain aggregate, so it is
    combined map-side before the shuffle and a busy pilot never lands whole in one task.
    """
    first = F.min(F.struct("etd_lt", "id", "base_id"))
    return (
        crew.groupBy("pilot", F.col("flight_date_lt").alias("duty_date"))
        .agg(first.alias("f"))
        .select("pilot", "duty_date", F.col("f.base_id").alias("base"))
    )


def build_roster(schedule: DataFrame, created) -> DataFrame:
    """The whole roster, rebuilt from every schedule row."""
    created_ts = created if isinstance(created, dt.datetime) else dt.datetime.fromisoformat(str(created))
    duties = first_duty_per_day(crew_legs(schedule))
    return conform(
        duties.withColumns(
            {
                "status": F.lit(ROSTER_STATUS),
                "notes": F.lit(None).cast("string"),
                "created": F.lit(str(created_ts)).cast("timestamp_ntz"),
            }
        ),
        "pilot_duty",
    )


def append_missing_duties(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Existing roster rows unchanged, plus candidates for (pilot, day) pairs not present."""
    missing = candidates.join(
        existing.select("pilot", "duty_date"), ["pilot", "duty_date"], "left_anti"
    )
    return existing.unionByName(missing.select(existing.columns))


def _roster_sql() -> str:
    from skyledger.plans.schedule import schedule_ctes

    return f"WITH {schedule_ctes('2025-06-23', '2025-07-01 06:00:00')} SELECT * FROM roster"


BUILD_ROSTER_SQL = _roster_sql()
