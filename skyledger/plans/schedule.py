"""Schedules derived from entries, and the set-based updates applied to whole tables.

The target tables are Parquet snapshots, so each update returns the table's next version
instead of changing rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import format_duration, format_signed_clock, local_seconds, raise_flag
from skyledger.operators.lookups import fits_broadcast
from skyledger.sources.tables import conform


def project_schedule(entries: DataFrame) -> DataFrame:
    """One schedule row per entry with the entry's id; a missing UTC time is stored as 0."""
    return conform(
        entries.select(
            "id",
            F.col("flight_date").alias("flight_date_lt"),
            F.coalesce(F.col("take_off_utc"), F.lit(0)).alias("etd_utc"),
            F.coalesce(F.col("land_utc"), F.lit(0)).alias("eta_utc"),
            F.col("flight_hours_decimal").alias("flight_time_decimal"),
            "flight_type_id",
            "departure_id",
            "arrival_id",
            "aircraft_id",
            "pilot_id",
            "copilot_id",
            "notes",
            F.lit(None).cast("bigint").alias("etd_lt"),
            F.lit(None).cast("bigint").alias("eta_lt"),
            F.lit(None).cast("bigint").alias("base_id"),
            F.lit(None).cast("bigint").alias("area_id"),
            F.lit(None).cast("int").alias("flight_status_id"),
        ),
        "schedule",
    )


def link_schedules(schedule: DataFrame) -> DataFrame:
    """One (log_entry_id, schedule_id) link per schedule; both are the entry id."""
    return schedule.select(
        F.col("id").alias("log_entry_id"), F.col("id").alias("schedule_id")
    )


def _sites(sites: DataFrame, small: bool | None) -> DataFrame:
    """The site table as a join side: broadcast when it is known (or checked) to be small."""
    small = fits_broadcast(sites) if small is None else small
    return F.broadcast(sites) if small else sites


def needs_local_time() -> F.Column:
    """Some UTC time set, some local time missing and some airport id set."""
    return (
        (F.col("etd_utc").isNotNull() | F.col("eta_utc").isNotNull())
        & (F.col("etd_lt").isNull() | F.col("eta_lt").isNull())
        & (F.col("departure_id").isNotNull() | F.col("arrival_id").isNotNull())
    )


def update_local_times(schedule: DataFrame, airport_site: DataFrame, small: bool | None = None) -> DataFrame:
    """Recompute both local times on rows that need one, from the airports' UTC offsets.

    Only sites with an offset take part, so a missing offset writes NULL even over an
    earlier value. Other rows keep their local times.
    """
    with_offset = airport_site.where(F.col("tz_offset").isNotNull()).select("id", "tz_offset")
    small = fits_broadcast(airport_site) if small is None else small
    dep = _sites(with_offset.select(F.col("id").alias("_dep_site"), F.col("tz_offset").alias("_dep_off")), small)
    arr = _sites(with_offset.select(F.col("id").alias("_arr_site"), F.col("tz_offset").alias("_arr_off")), small)
    joined = schedule.join(dep, F.col("departure_id") == F.col("_dep_site"), "left").join(
        arr, F.col("arrival_id") == F.col("_arr_site"), "left"
    )
    due = needs_local_time()
    out = joined.withColumns(
        {
            "etd_lt": F.when(due, local_seconds("etd_utc", "_dep_off")).otherwise(F.col("etd_lt")),
            "eta_lt": F.when(due, local_seconds("eta_utc", "_arr_off")).otherwise(F.col("eta_lt")),
        }
    )
    return out.select(schedule.columns)


def update_base_area(schedule: DataFrame, airport_site: DataFrame, small: bool | None = None) -> DataFrame:
    """Base and area of the departure site; a matching site overwrites, even with NULL."""
    site = _sites(
        airport_site.select(
            F.col("id").alias("_site"), F.col("base").alias("_base"), F.col("area").alias("_area")
        ),
        small,
    )
    joined = schedule.join(site, F.col("departure_id") == F.col("_site"), "left")
    matched = F.col("_site").isNotNull()
    out = joined.withColumns(
        {
            "base_id": F.when(matched, F.col("_base")).otherwise(F.col("base_id")),
            "area_id": F.when(matched, F.col("_area")).otherwise(F.col("area_id")),
        }
    )
    return out.select(schedule.columns)


def set_flight_status(schedule: DataFrame, status: int = 1) -> DataFrame:
    return schedule.withColumn("flight_status_id", F.lit(status).cast("int"))


def lock_entries(entry: DataFrame) -> DataFrame:
    """``is_locked`` becomes 1 wherever it is not 1; NULL stays NULL."""
    return entry.withColumn("is_locked", raise_flag("is_locked"))


def verify_rows(table: DataFrame) -> DataFrame:
    """``is_verified`` becomes 1 wherever it is not 1; NULL stays NULL."""
    return table.withColumn("is_verified", raise_flag("is_verified"))


def finish_schedule(schedule: DataFrame, airport_site: DataFrame) -> DataFrame:
    """Local times, then base and area, then flight status, as one load applies them."""
    small = fits_broadcast(airport_site)
    return set_flight_status(
        update_base_area(update_local_times(schedule, airport_site, small), airport_site, small)
    )


def show_schedule(schedule: DataFrame) -> DataFrame:
    """The stored schedule with its four times written as text."""
    return schedule.withColumns(
        {
            "etd_utc": format_duration("etd_utc"),
            "eta_utc": format_duration("eta_utc"),
            "etd_lt": format_signed_clock("etd_lt"),
            "eta_lt": format_signed_clock("eta_lt"),
        }
    )


def reapply_local_times(schedule: DataFrame, airport_site: DataFrame) -> DataFrame:
    """Run the local-time update again over a stored schedule; report which rows it touched.

    Rows still missing a local time (with an airport id set) get both local times
    recomputed from the given sites; the others keep theirs.
    """
    marked = schedule.withColumn("updated", needs_local_time().cast("int"))
    updated = update_local_times(marked, airport_site)
    return updated.select(
        "id",
        format_signed_clock("etd_lt").alias("etd_lt"),
        format_signed_clock("eta_lt").alias("eta_lt"),
        "updated",
    )


def _sql_hms(s: str) -> str:
    return (
        f"printf('%02d:%02d:%02d', CAST(floor(({s}) / 3600.0) AS BIGINT), "
        f"CAST(floor(((({s}) % 3600) + 3600) % 3600 / 60.0) AS BIGINT), ((({s}) % 60) + 60) % 60)"
    )


def _sql_signed(s: str) -> str:
    return f"CASE WHEN ({s}) IS NOT NULL THEN (CASE WHEN ({s}) < 0 THEN '-' ELSE '' END) || {_sql_hms(f'abs({s})')} END"


def schedule_ctes(cutoff: str, created: str) -> str:
    """DuckDB CTEs through ``sched``: one load's schedules with times in seconds, and
    ``roster``, the duty roster rebuilt from them."""
    from skyledger.plans.entries import entry_ctes

    return f"""{entry_ctes(cutoff, created)},
offsets AS (SELECT id, tz_offset FROM airport_site WHERE tz_offset IS NOT NULL),
sched AS (
  SELECT e.id, e.flight_date AS flight_date_lt, coalesce(e.take_off_utc, 0) AS etd_s,
         coalesce(e.land_utc, 0) AS eta_s, e.flight_hours_decimal AS flight_time_decimal,
         e.flight_type_id, e.departure_id, e.arrival_id, e.aircraft_id, e.pilot_id, e.copilot_id, e.notes,
         CASE WHEN e.departure_id IS NOT NULL OR e.arrival_id IS NOT NULL
              THEN (coalesce(e.take_off_utc, 0) + CAST(round(d.tz_offset * 3600) AS BIGINT)) % 86400 END AS etd_lt_s,
         CASE WHEN e.departure_id IS NOT NULL OR e.arrival_id IS NOT NULL
              THEN (coalesce(e.land_utc, 0) + CAST(round(a.tz_offset * 3600) AS BIGINT)) % 86400 END AS eta_lt_s,
         b.base AS base_id, b.area AS area_id, 1 AS flight_status_id
  FROM entries e
  LEFT JOIN offsets d ON d.id = e.departure_id
  LEFT JOIN offsets a ON a.id = e.arrival_id
  LEFT JOIN airport_site b ON b.id = e.departure_id),
crew AS (
  SELECT pilot_id AS pilot, id, flight_date_lt, etd_lt_s, base_id FROM sched WHERE pilot_id IS NOT NULL
  UNION
  SELECT copilot_id AS pilot, id, flight_date_lt, etd_lt_s, base_id FROM sched WHERE copilot_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pilot, flight_date_lt ORDER BY etd_lt_s, id) AS rn
  FROM crew WHERE flight_date_lt IS NOT NULL AND etd_lt_s IS NOT NULL),
roster AS (
  SELECT pilot, flight_date_lt AS duty_date, base_id AS base, 2 AS status, CAST(NULL AS VARCHAR) AS notes,
         TIMESTAMP '{created}' AS created
  FROM ranked WHERE rn = 1)"""


BUILD_SCHEDULE_SQL = f"""WITH {schedule_ctes('2025-06-23', '2025-07-01 06:00:00')}
SELECT id, flight_date_lt, {_sql_hms('etd_s')} AS etd_utc, {_sql_hms('eta_s')} AS eta_utc,
       flight_time_decimal, flight_type_id, departure_id, arrival_id, aircraft_id, pilot_id, copilot_id,
       notes, {_sql_signed('etd_lt_s')} AS etd_lt, {_sql_signed('eta_lt_s')} AS eta_lt, base_id, area_id,
       flight_status_id
FROM sched"""
