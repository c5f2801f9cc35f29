"""Runnable reports, audits, graph, model and streaming jobs over a folder of source tables.

Each ``run_*`` function takes a session and the folder holding the leg and lookup tables,
and returns the report as a DataFrame. Reports over schedules, the roster or numbered entries
first run the load into a fresh store (see :mod:`skyledger.plans.logbook`) and read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import approx, audits, connections, crew, duty, fleet, graph, intervals, legs, models, traffic
from skyledger.operators.lookups import resolve_dimensions
from skyledger.plans import leg_registry, logbook
from skyledger.plans.entries import plan_entries, unnumbered_entries
from skyledger.plans.refresh import lookups_for
from skyledger.sources.ingest import ingest_legs, read_ingested
from skyledger.sources.tables import read_sources, read_table
from skyledger.sources.workspace import new_run_dir
from skyledger.streaming import legs as stream

AS_OF = logbook.AS_OF


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_flight_log")


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries for reports that need neither entry ids nor sheet ids."""
    s = read_sources(spark, tables_dir)
    return unnumbered_entries(s.legs, lookups_for(s), AS_OF)


# -- lookups and load checks -------------------------------------------------------------------


def run_resolve_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return resolve_dimensions(s.aircraft, s.flight_customer, s.pilot, s.airport)


def run_validate_aircraft_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved registrations on settled legs; a strict ``refresh`` fails while there is one."""
    s = read_sources(spark, tables_dir)
    return audits.unresolved_registrations(s.legs, lookups_for(s), AS_OF)


def run_audit_unresolved_airports(spark: SparkSession, tables_dir: str, year: int = 2024):
    s = read_sources(spark, tables_dir)
    store = logbook.new_store(spark, "audit_airports")
    batch = plan_entries(s.legs, lookups_for(s), store.table("sheet"), store.table("entry"), AS_OF)
    return audits.audit_unresolved_airports(batch.enriched, year)


def run_audit_orphan_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_orphan_arrivals(
        logbook.run_build_entries(spark, tables_dir), read_table(spark, tables_dir, "airport_site")
    )


def run_unknown_reference_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return audits.unknown_reference_values(s.legs, lookups_for(s))


def run_suggest_reference_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return audits.suggest_reference_fixes(s.legs, lookups_for(s))


def run_airport_code_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.airport_code_ambiguity(read_table(spark, tables_dir, "airport"))


def run_pilot_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew.pilot_name_collisions(read_table(spark, tables_dir, "pilot"), _legs(spark, tables_dir))


def run_sheet_entry_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheets, entries = logbook.entries_as_loaded(spark, tables_dir)
    return audits.sheet_entry_reconciliation(sheets, entries, _legs(spark, tables_dir), AS_OF)


def run_audit_sample(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    return audits.audit_sample(_legs(spark, tables_dir), seed=seed)


def run_leg_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, computed from a quarantine table of violating legs written first."""
    quarantine_path = f"{new_run_dir(spark, 'leg_validation')}/quarantine"
    legs.quarantine_violations(_legs(spark, tables_dir)).write.parquet(quarantine_path)
    return legs.leg_validation_report(spark, spark.read.parquet(quarantine_path))


# -- legs ------------------------------------------------------------------------------------


def run_dedupe_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated leg table, written and read back."""
    path = f"{new_run_dir(spark, 'dedupe_legs')}/legs"
    legs.dedupe_legs(_legs(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_duplicate_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.duplicate_legs(_legs(spark, tables_dir))


def run_hours_hobbs_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.hours_hobbs_mismatch(_legs(spark, tables_dir))


def run_multi_day_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.multi_day_sheets(_legs(spark, tables_dir))


def run_rotation_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.rotation_breaks(_legs(spark, tables_dir))


def run_hobbs_continuity_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.hobbs_continuity_breaks(_legs(spark, tables_dir))


def run_late_legs_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.late_legs_missed(_legs(spark, tables_dir))


def run_entry_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.entry_lag_profile(_legs(spark, tables_dir))


def run_hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.hourly_departure_profile(_legs(spark, tables_dir))


def run_sheet_key_separator_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.sheet_key_separator_conflicts(_legs(spark, tables_dir))


def run_preview_newest_legs(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    return legs.preview_newest_legs(_legs(spark, tables_dir), year)


def run_duration_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.duration_text_roundtrip(_legs(spark, tables_dir))


def _leg_files(tables_dir: str) -> str:
    """The leg table for a stream, be it one file or a folder: as a pattern, since Spark's
    file streams take a plain path for a folder only."""
    return f"{tables_dir}/raw_flight_log.{{parquet}}"


def run_ingest_raw_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the leg file into a typed table (once, however often it runs) and return it."""
    target = new_run_dir(spark, "ingest")
    ingest_legs(spark, _leg_files(tables_dir), target, "parquet")
    ingest_legs(spark, _leg_files(tables_dir), target, "parquet")
    return read_ingested(spark, target)[0]


def run_airborne_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.airborne_overlaps(_legs(spark, tables_dir))


def run_leg_registry(spark: SparkSession, tables_dir: str, first_until: str = "2024-01-01") -> DataFrame:
    """Lasting leg ids after two runs: over the log as it was at ``first_until``, then all of it."""
    rows, folder = _legs(spark, tables_dir), new_run_dir(spark, "leg_registry")
    earlier = rows.where(F.col("recorded_at") < F.lit(first_until).cast("timestamp_ntz"))
    leg_registry.register_legs(spark, folder, earlier, run=1)
    leg_registry.register_legs(spark, folder, rows, run=2)
    return leg_registry.leg_registry(spark, folder, rows)


# -- fleet -----------------------------------------------------------------------------------


def run_aircraft_cycle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return fleet.aircraft_cycle_totals(s.legs, lookups_for(s))


def run_aircraft_monthly_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.aircraft_monthly_utilization(_legs(spark, tables_dir))


def run_aircraft_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.aircraft_idle_gaps(_legs(spark, tables_dir))


def run_aircraft_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return fleet.aircraft_last_position(s.legs, lookups_for(s))


def run_year_over_year_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.year_over_year_hours(_legs(spark, tables_dir))


def run_aircraft_leg_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return fleet.aircraft_leg_chains(s.legs, lookups_for(s))


# -- crew ------------------------------------------------------------------------------------


def _roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return crew.pilot_roles(s.legs, lookups_for(s))


def run_pilot_monthly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew.pilot_monthly_hours(_roles(spark, tables_dir))


def run_pilot_first_last_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew.pilot_first_last_flight(_roles(spark, tables_dir))


def run_pilot_rolling_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew.pilot_rolling_hours(_roles(spark, tables_dir))


def run_pilot_limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew.pilot_limit_breaches(crew.pilot_rolling_hours(_roles(spark, tables_dir)))


def run_pilot_hours_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew.pilot_hours_rank(_roles(spark, tables_dir))


def run_crew_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew.crew_pairings(_entries(spark, tables_dir))


def run_aircraft_parking_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return intervals.aircraft_parking_stays(s.legs, lookups_for(s))


def run_crew_duty_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return intervals.crew_duty_periods(s.legs, lookups_for(s))


# -- traffic ---------------------------------------------------------------------------------


def run_route_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.route_frequency(_entries(spark, tables_dir))


def run_airport_daily_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.airport_daily_movements(_entries(spark, tables_dir))


def run_customer_monthly_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.customer_monthly_billing(_entries(spark, tables_dir))


def run_fuel_uplift_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.fuel_uplift_by_airport(_entries(spark, tables_dir))


def run_customer_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.customer_share_by_month(_legs(spark, tables_dir))


def run_customer_month_pivot(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    return traffic.customer_month_pivot(_entries(spark, tables_dir), year)


def run_top_routes_per_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_routes_per_base(logbook.schedules_after_load(spark, tables_dir))


def run_flight_type_mix_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flight_type_mix_by_base(logbook.schedules_after_load(spark, tables_dir))


def run_local_time_wraps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.local_time_wraps(
        logbook.schedules_after_load(spark, tables_dir), read_table(spark, tables_dir, "airport_site")
    )


# -- roster ----------------------------------------------------------------------------------


def run_duty_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duty.duty_streaks(logbook.roster_after_load(spark, tables_dir))


def run_roster_base_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duty.roster_base_changes(logbook.roster_after_load(spark, tables_dir))


def run_roster_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duty.roster_monthly_summary(logbook.roster_after_load(spark, tables_dir))


# -- approximate -----------------------------------------------------------------------------


def run_approx_distinct_pilots_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_pilots_per_airport(_legs(spark, tables_dir))


def run_approx_distinct_sheets_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_sheets_per_month(_legs(spark, tables_dir))


def run_approx_heavy_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_routes(_legs(spark, tables_dir))


def run_approx_hours_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_hours_quantiles_by_route(_legs(spark, tables_dir))


# -- graph -----------------------------------------------------------------------------------


def run_route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.route_network_components(_entries(spark, tables_dir))


def run_crew_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.crew_network_components(_entries(spark, tables_dir))


def run_airports_reachable_from_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.airports_reachable_from_base(
        logbook.schedules_after_load(spark, tables_dir), read_table(spark, tables_dir, "airport_site")
    )


def run_earliest_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return connections.earliest_connections(s.legs, lookups_for(s), s.airport_site)


# -- models ----------------------------------------------------------------------------------


def run_predict_flight_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.predict_flight_hours(_legs(spark, tables_dir))


def run_fuel_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fuel_anomaly_scores(_legs(spark, tables_dir))


def run_forecast_monthly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.forecast_monthly_hours(_legs(spark, tables_dir))


# -- streaming -------------------------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream.leg_stream(spark, _leg_files(tables_dir))


def run_stream_sheet_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    q, table = stream.start_sheet_totals(_stream(spark, tables_dir), new_run_dir(spark, "stream_sheets"))
    q.awaitTermination()
    return table.read()


def run_stream_daily_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    q, table = stream.start_daily_departures(_stream(spark, tables_dir), new_run_dir(spark, "stream_departures"))
    q.awaitTermination()
    return table.read()


def run_stream_pilot_daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    q, table = stream.start_pilot_daily_hours(_stream(spark, tables_dir), new_run_dir(spark, "stream_pilots"))
    q.awaitTermination()
    return table.read()


def run_stream_dedup_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_dedup")
    stream.start_dedup_legs(_stream(spark, tables_dir), out).awaitTermination()
    return spark.read.schema(_legs(spark, tables_dir).schema).parquet(f"{out}/legs")


def run_stream_late_leg_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_alerts")
    stream.start_late_leg_alerts(_stream(spark, tables_dir), out).awaitTermination()
    return spark.read.parquet(f"{out}/alerts")


def run_stream_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    q, store = stream.start_incremental_refresh(_stream(spark, tables_dir), s, new_run_dir(spark, "stream_refresh"))
    q.awaitTermination()
    return store.counts()
