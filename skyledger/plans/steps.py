"""Single steps of the load, each runnable on its own over a folder of source tables.

Each ``run_*`` function shows what one operator of the load produces on the given tables,
with the load's default clock (as of 2025-07-01), so a step can be inspected, timed or
checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import default_fuel, flag_refueled, key_token, round3, sheet_key
from skyledger.operators.incremental import filter_settled, latest_load_day, new_keys
from skyledger.operators.lookups import dedupe_pilots, distinct_airports
from skyledger.plans import logbook
from skyledger.plans.entries import plan_entries, to_entry_columns
from skyledger.plans.refresh import lookups_for
from skyledger.plans.roster import append_missing_duties, build_roster, crew_legs
from skyledger.plans.schedule import needs_local_time, project_schedule, show_schedule
from skyledger.plans.sheets import KEY, build_sheets, rollup_sheets, shape_sheets, with_sheet_key
from skyledger.schemas import DEFAULT_CREATED_BY_USER_ID
from skyledger.sources.tables import read_sources, read_table

AS_OF = logbook.AS_OF
YEAR = 2024


def _legs(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_flight_log")


def run_scan_raw_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leg table as a load reads it: typed, NaN read as NULL, settled legs only."""
    return filter_settled(_legs(spark, tables_dir), AS_OF)


def run_scan_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup columns of the four lookup tables, as read: (table, code, dev_id)."""
    s = read_sources(spark, tables_dir)
    return (
        s.aircraft.select(F.lit("aircraft").alias("table_name"), F.col("aircraft_registration").alias("code"), "dev_id")
        .unionByName(s.flight_customer.select(F.lit("flight_customer"), F.col("customer"), "dev_id").toDF("table_name", "code", "dev_id"))
        .unionByName(s.pilot.select(F.lit("pilot"), F.col("name"), "dev_id").toDF("table_name", "code", "dev_id"))
        .unionByName(s.airport.select(F.lit("airport_icao"), F.col("icao_code"), "dev_id").toDF("table_name", "code", "dev_id"))
        .unionByName(s.airport.select(F.lit("airport_iata"), F.col("iata_code"), "dev_id").toDF("table_name", "code", "dev_id"))
    )


def run_scan_target_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After one load, the stored sheet ids (as ``logsheet_id``) by key, with whether the
    key has entries, as the next load reads them."""
    store = logbook.refreshed_store(spark, tables_dir, "state", [(logbook.FIRST_AS_OF, logbook.FIRST_CREATED)])
    loaded = store.loaded_keys(store.head()).withColumn("has_entries", F.lit(True))
    return (
        store.table("sheet")
        .select(KEY, F.col("id").alias("logsheet_id"))
        .join(loaded, KEY, "left")
        .withColumn("has_entries", F.coalesce("has_entries", F.lit(False)))
    )


def run_filter_year(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Legs whose logbook year equals ``year`` (a NULL year never matches)."""
    return _legs(spark, tables_dir).where(F.col("year") == F.lit(year))


def sort_legs_newest(legs: DataFrame, year: int) -> DataFrame:
    """One year's legs, newest first (NULL dates last)."""
    return legs.where(F.col("year") == F.lit(year)).orderBy(
        F.col("date").desc_nulls_last(), F.col("recorded_at").desc_nulls_last()
    )


def run_sort_legs_newest(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return sort_legs_newest(_legs(spark, tables_dir), year)


def run_rollup_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled legs rolled up per sheet key, before rounding and numbering."""
    return rollup_sheets(with_sheet_key(filter_settled(_legs(spark, tables_dir), AS_OF)))


def run_align_sheet_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolled-up sheets shaped to the stored sheet columns (rounded, key read back, aircraft id)."""
    s = read_sources(spark, tables_dir)
    return shape_sheets(run_rollup_sheets(spark, tables_dir), lookups_for(s))


def run_split_sheet_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sheet key with the registration and serial read back from it."""
    keys = _legs(spark, tables_dir).select(sheet_key().alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    return keys.select(KEY, key_token(KEY, 2).alias("aircraft_registration"), key_token(KEY, 3).alias("raw_serial_number"))


def run_round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-meter and hours of every leg rounded to 3 decimals, half to even."""
    legs = _legs(spark, tables_dir)
    return legs.select(sheet_key().alias(KEY), "date", round3("start").alias("hobbs_before"),
                       round3("end").alias("hobbs_after"), round3("hours").alias("flight_hours_decimal"))


def run_flag_refueled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leg: refuelled flag (fuel recorded, even as 0) and fuel added with NULL as 0."""
    legs = _legs(spark, tables_dir)
    return legs.select(sheet_key().alias(KEY), "date", "refuelling",
                       flag_refueled("refuelling").alias("is_refueled"), default_fuel("refuelling").alias("fuel_uplift"))


def _resolved(spark, tables_dir):
    s = read_sources(spark, tables_dir)
    return s, lookups_for(s)


def run_lookup_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, lk = _resolved(spark, tables_dir)
    return lk.lookup(s.legs.select(sheet_key().alias(KEY), "date", "ac"), "aircraft", "ac", "aircraft_id")


def run_lookup_flight_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, lk = _resolved(spark, tables_dir)
    return lk.lookup(s.legs.select(sheet_key().alias(KEY), "date", "customer"), "customer", "customer", "flight_type_id")


def run_lookup_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, lk = _resolved(spark, tables_dir)
    out = lk.lookup(s.legs.select(sheet_key().alias(KEY), "date", "pic", "sic"), "pilot", "pic", "pilot_id")
    return lk.lookup(out, "pilot", "sic", "copilot_id")


def run_lookup_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, lk = _resolved(spark, tables_dir)
    out = lk.lookup_airport(s.legs.select(sheet_key().alias(KEY), "date", "from", "to"), "from", "departure_id")
    return lk.lookup_airport(out, "to", "arrival_id")


def run_dedupe_pilots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_pilots(read_table(spark, tables_dir, "pilot"))


def run_distinct_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_airports(read_table(spark, tables_dir, "airport"))


def _batch(spark, tables_dir):
    """One load's entry batch into empty targets, enriched against the sheets it builds."""
    s, lk = _resolved(spark, tables_dir)
    store = logbook.new_store(spark, "steps")
    sheets = build_sheets(s.legs, lk, store.table("sheet"), AS_OF)
    return plan_entries(s.legs, lk, sheets, store.table("entry"), AS_OF)


def run_unresolved_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled keyed legs whose lookups failed, with the note a load writes for them."""
    e = _batch(spark, tables_dir).enriched
    return e.where(F.col("notes").isNotNull()).select(KEY, "date", "from", "to", "pic", "sic", "notes")


def run_rename_entry_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched legs renamed and projected to the entry columns, before the customer filter."""
    return to_entry_columns(_batch(spark, tables_dir).enriched, DEFAULT_CREATED_BY_USER_ID)


def run_filter_known_flight_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry rows whose flight type resolved, before numbering."""
    return _batch(spark, tables_dir).accepted


def run_anti_join_new_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the second load's settled legs with no stored sheet after the first load."""
    s = read_sources(spark, tables_dir)
    store = logbook.refreshed_store(spark, tables_dir, "new_sheets", [(logbook.FIRST_AS_OF, logbook.FIRST_CREATED)])
    keyed = with_sheet_key(filter_settled(s.legs, AS_OF))
    return new_keys(keyed, store.table("sheet"))


def run_anti_join_new_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second load's settled legs whose sheet key has no entry after the first load."""
    s = read_sources(spark, tables_dir)
    store = logbook.refreshed_store(spark, tables_dir, "new_legs", [(logbook.FIRST_AS_OF, logbook.FIRST_CREATED)])
    lk = lookups_for(s)
    return plan_entries(s.legs, lk, store.table("sheet"), store.loaded_keys(store.head()), AS_OF).new_legs


def run_distinct_loaded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sheet keys of the entry table after one load."""
    entries = logbook.run_build_entries(spark, tables_dir)
    return entries.select(KEY).distinct()


def run_max_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent load date of the entry table after two loads."""
    store = logbook.refreshed_store(spark, tables_dir, "load_day", logbook.TWO_RUNS)
    return spark.createDataFrame([(latest_load_day(store.table("entry")),)], "max_load_day date")


def run_filter_latest_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries created on the most recent load date, after two loads."""
    from skyledger.operators.incremental import filter_latest_load_day

    store = logbook.refreshed_store(spark, tables_dir, "latest", logbook.TWO_RUNS)
    return filter_latest_load_day(store.table("entry"))


def run_project_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules as first projected from one load's entries, before any update."""
    return show_schedule(project_schedule(logbook.run_build_entries(spark, tables_dir)))


def run_filter_needs_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected schedules that the local-time update will touch."""
    return project_schedule(logbook.run_build_entries(spark, tables_dir)).where(needs_local_time())


def run_lookup_utc_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schedule with the UTC offsets of its departure and arrival sites (known offsets only)."""
    sched = logbook.schedules_after_load(spark, tables_dir)
    sites = read_table(spark, tables_dir, "airport_site").where(F.col("tz_offset").isNotNull())
    dep = sites.select(F.col("id").alias("departure_id"), F.col("tz_offset").alias("departure_offset"))
    arr = sites.select(F.col("id").alias("arrival_id"), F.col("tz_offset").alias("arrival_offset"))
    return sched.select("id", "departure_id", "arrival_id").join(dep, "departure_id", "left").join(arr, "arrival_id", "left")


def run_union_crew_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per schedule and crew member with a local date and departure time."""
    return crew_legs(logbook.schedules_after_load(spark, tables_dir))


def join_crew_to_schedule(schedule: DataFrame) -> DataFrame:
    """Crew rows with the base and local departure of their schedule, by schedule id."""
    crew = crew_legs(schedule).select("pilot", "id")
    return crew.join(schedule.select("id", "flight_date_lt", "etd_lt", "base_id"), "id")


def run_join_crew_to_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_crew_to_schedule(logbook.schedules_after_load(spark, tables_dir))


def run_anti_join_existing_duty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duties of the second load's schedules whose (pilot, day) the first load's roster lacks."""
    s = read_sources(spark, tables_dir)
    store = logbook.new_store(spark, "duty")
    from skyledger.plans.refresh import refresh

    refresh(spark, s, store, logbook.FIRST_AS_OF, logbook.FIRST_CREATED)
    existing = store.table("pilot_duty")
    refresh(spark, s, store, AS_OF, logbook.CREATED)
    candidates = build_roster(store.table("schedule"), logbook.CREATED)
    merged = append_missing_duties(existing, candidates)
    return merged.join(existing.select("pilot", "duty_date"), ["pilot", "duty_date"], "left_anti")
