"""Runnable logbook jobs: each takes a session and a folder of source tables.

Every job that writes keeps its target tables in a fresh store under the session's shared
folder (``spark.checkpoint.dir``) and returns what it reads back from there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import unresolved_notes
from skyledger.operators.incremental import distinct_keys
from skyledger.plans.entries import keep_entries_with_crew, plan_entries, settled_keyed
from skyledger.plans.refresh import (
    RefreshStopped,
    load_sheets_and_entries,
    lookups_for,
    refresh,
    reset_entry_targets,
    stage_new_sheets,
)
from skyledger.plans.roster import append_missing_duties, build_roster
from skyledger.plans.schedule import show_schedule
from skyledger.plans.sheets import KEY, delete_sheets_by_key, rollup_sheets
from skyledger.sources.store import LogbookStore, Version
from skyledger.sources.tables import read_sources
from skyledger.sources.workspace import new_run_dir

AS_OF = "2025-07-01"
CREATED = "2025-07-01 06:00:00"
FIRST_AS_OF = "2024-01-01"
FIRST_CREATED = "2024-01-01 06:00:00"


def new_store(spark: SparkSession, label: str) -> LogbookStore:
    return LogbookStore(spark, new_run_dir(spark, label))


def run_build_sheets(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """New sheets of one load into an empty sheet table, as stored."""
    src = read_sources(spark, tables_dir)
    store = new_store(spark, "build_sheets")
    head = store.head()
    keyed, attempt = settled_keyed(src.legs, as_of), store.new_attempt(1)
    path = stage_new_sheets(store, attempt, rollup_sheets(keyed), store.table("sheet", head), lookups_for(src), start_after=0)
    tables = dict(head.tables)
    tables["sheet"] = [path]
    store.publish(Version(1, tables, None, None, None, False), "sheets")
    return store.table("sheet")


def entries_as_loaded(spark: SparkSession, tables_dir: str, as_of=AS_OF, created=CREATED):
    """Sheets and entries of one load into empty targets, before the whole-table updates."""
    src = read_sources(spark, tables_dir)
    store = new_store(spark, "entries")
    return load_sheets_and_entries(spark, src, store, as_of, created)


def run_build_entries(spark: SparkSession, tables_dir: str, as_of=AS_OF, created=CREATED):
    """New entries of one load into empty targets."""
    return entries_as_loaded(spark, tables_dir, as_of, created)[1]


def run_entry_rejects(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Settled new legs that cannot become entries: NULL sheet key or unknown customer."""
    src = read_sources(spark, tables_dir)
    store = new_store(spark, "rejects")
    return plan_entries(src.legs, lookups_for(src), store.table("sheet"), store.table("entry"), as_of).rejects


def refreshed_store(spark: SparkSession, tables_dir: str, label: str, runs) -> LogbookStore:
    src = read_sources(spark, tables_dir)
    store = new_store(spark, label)
    for as_of, created in runs:
        refresh(spark, src, store, as_of, created)
    return store


def run_build_schedule(spark: SparkSession, tables_dir: str, as_of=AS_OF, created=CREATED):
    """Schedules after one full load, with their times written as text."""
    store = refreshed_store(spark, tables_dir, "schedule", [(as_of, created)])
    return show_schedule(store.table("schedule"))


def run_build_roster(spark: SparkSession, tables_dir: str, as_of=AS_OF, created=CREATED):
    """The roster after one full load."""
    store = refreshed_store(spark, tables_dir, "roster", [(as_of, created)])
    return store.table("pilot_duty")


TWO_RUNS = [(FIRST_AS_OF, FIRST_CREATED), (AS_OF, CREATED)]


def run_incremental_refresh(spark: SparkSession, tables_dir: str, runs=None) -> DataFrame:
    """Two successive loads; the size of each target table afterwards."""
    store = refreshed_store(spark, tables_dir, "refresh", runs or TWO_RUNS)
    return store.counts()


def run_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads where the second stops after its entries and is started again."""
    src = read_sources(spark, tables_dir)
    store = new_store(spark, "resume")
    refresh(spark, src, store, FIRST_AS_OF, FIRST_CREATED)
    try:
        refresh(spark, src, store, AS_OF, CREATED, stop_after="entries")
    except RefreshStopped:
        pass
    refresh(spark, src, store, AS_OF, CREATED)
    return store.counts()


def dry_run_counts(spark: SparkSession, src, store: LogbookStore, as_of) -> DataFrame:
    """What a load would do, as counts, computed without writing anything."""
    head = store.head()
    sheets, entries, lookups = store.table("sheet", head), store.table("entry", head), lookups_for(src)
    per_key = settled_keyed(src.legs, as_of).groupBy(KEY).agg(F.count(F.lit(1)).alias("_legs"))
    stored = distinct_keys(sheets).withColumn("_stored", F.lit(True))
    legs = per_key.join(stored, KEY, "left").agg(
        F.coalesce(F.sum("_legs"), F.lit(0)).alias("settled"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("_legs"))), F.lit(0)).alias("null_key"),
        F.count_if(F.col(KEY).isNotNull() & F.col("_stored").isNull()).alias("new_sheets"),
    ).first()
    new = lookups.resolve_all(plan_entries(src.legs, lookups, sheets, entries, as_of).new_legs)
    known, noted = F.col("flight_type_id").isNotNull(), unresolved_notes().isNotNull()
    e = new.agg(F.count_if(~known).alias("unknown"), F.count_if(known).alias("new"), F.count_if(known & noted).alias("notes")).first()
    rows = [
        ("settled_legs", legs["settled"]),
        ("null_key_legs", legs["null_key"]),
        ("new_sheets", legs["new_sheets"]),
        ("unknown_customer_legs", e["unknown"]),
        ("new_entries", e["new"]),
        ("entries_with_notes", e["notes"]),
    ]
    return spark.createDataFrame(rows, "metric string, value bigint")


def run_dry_run_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Counts of what a load at ``as_of`` would write into empty targets; writes nothing."""
    src = read_sources(spark, tables_dir)
    store = new_store(spark, "dry_run")
    return dry_run_counts(spark, src, store, as_of)


def _id_range(df: DataFrame, name: str, id_col: str) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(id_col).cast("bigint").alias("min_id"),
        F.max(id_col).cast("bigint").alias("max_id"),
    )


def run_reset_entry_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, empty the entry-side tables, reload entries; sizes and id ranges after."""
    src = read_sources(spark, tables_dir)
    store = new_store(spark, "reset")
    load_sheets_and_entries(spark, src, store, AS_OF, CREATED)
    reset_entry_targets(store)
    load_sheets_and_entries(spark, src, store, AS_OF, CREATED)
    t = store.tables()
    return (
        _id_range(t["sheet"], "sheet", "id")
        .unionByName(_id_range(t["entry"], "entry", "id"))
        .unionByName(_id_range(t["schedule"], "schedule", "id"))
        .unionByName(_id_range(t["entry_schedule"], "entry_schedule", "log_entry_id"))
    )


def run_delete_sheets_of_year(spark: SparkSession, tables_dir: str, year: int = 2022):
    """Remove every stored sheet of one logbook year, matched by (flight_date, key) pairs."""
    sheets = run_build_sheets(spark, tables_dir)
    pairs = sheets.where(F.col(KEY).startswith(f"{year}_")).select("flight_date", KEY)
    remaining = delete_sheets_by_key(sheets, pairs)
    store = new_store(spark, "delete_sheets")
    store.replace({"sheet": remaining}, f"delete sheets of {year}")
    return store.table("sheet")


def run_loaded_sheet_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sheet keys with at least one entry, through the entries' sheet ids."""
    sheets, entries = entries_as_loaded(spark, tables_dir, FIRST_AS_OF, FIRST_CREATED)
    from skyledger.operators.audits import loaded_sheet_keys

    return loaded_sheet_keys(sheets, entries)


def run_roster_append_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster after one load, plus the second load's new (pilot, day) pairs only."""
    src = read_sources(spark, tables_dir)
    store = new_store(spark, "roster_append")
    refresh(spark, src, store, FIRST_AS_OF, FIRST_CREATED)
    existing = store.table("pilot_duty")
    refresh(spark, src, store, AS_OF, CREATED)
    candidates = build_roster(store.table("schedule"), CREATED)
    out = append_missing_duties(existing, candidates)
    store.replace({"pilot_duty": out}, "append missing duties")
    return store.table("pilot_duty")


def run_entries_with_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New entries where the pilot or the copilot resolved."""
    entries = run_build_entries(spark, tables_dir)
    return keep_entries_with_crew(entries).select(
        KEY, "flight_date", "take_off_utc", "pilot_id", "copilot_id", "notes"
    )


def run_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming, existing and new legs and sheets of the second of two loads."""
    from skyledger.operators.audits import load_counts

    src = read_sources(spark, tables_dir)
    store = new_store(spark, "load_counts")
    refresh(spark, src, store, FIRST_AS_OF, FIRST_CREATED)
    return load_counts(spark, src.legs, store.table("sheet"), store.table("entry"), AS_OF)


def schedules_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored schedules (times in seconds) after one full load."""
    return refreshed_store(spark, tables_dir, "schedule", [(AS_OF, CREATED)]).table("schedule")


def roster_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refreshed_store(spark, tables_dir, "roster", [(AS_OF, CREATED)]).table("pilot_duty")


def run_sheet_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily loads of the whole log, then the corrections for all legs that came too late for them."""
    from skyledger.plans.corrections import DAY, correct_sheets, legs_by_arrival, visible_legs

    src = read_sources(spark, tables_dir)
    store = new_store(spark, "corrections")
    through = visible_legs(src.legs).agg(F.max(DAY)).first()[0]
    if through is not None:
        run_ts = dt.datetime.combine(through, dt.time())
        in_time, late = legs_by_arrival(src.legs, new_run_dir(spark, "legs_by_arrival"))
        refresh(spark, replace(src, legs=in_time), store, through, run_ts)
        correct_sheets(spark, src, store, through, run_ts, late)
    return store.table("sheet_correction")


def run_undo_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three loads, the second undone, then one more: each target table's size after each step."""
    from skyledger.plans.undo import undo_load

    src = read_sources(spark, tables_dir)
    store = new_store(spark, "undo")
    refresh(spark, src, store, "2023-01-01", "2023-01-01 06:00:00")
    faulty = refresh(spark, src, store, FIRST_AS_OF, FIRST_CREATED).version
    refresh(spark, src, store, AS_OF, CREATED)
    sizes = store.counts().withColumnRenamed("row_count", "loaded")
    undo_load(store, faulty.number)
    sizes = sizes.join(store.counts().withColumnRenamed("row_count", "undone"), "table_name")
    refresh(spark, src, store, AS_OF, "2025-07-02 06:00:00")
    return sizes.join(store.counts().withColumnRenamed("row_count", "reloaded"), "table_name")
