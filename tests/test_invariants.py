"""Laws of the load that hold on any data: repeatability, partitioning, resumption."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.incremental import assign_dense_ids, assign_ids_by_key, rows_of_smaller_keys
from skyledger.plans import logbook
from skyledger.plans.refresh import RefreshStopped, refresh
from skyledger.sources.store import LogbookStore
from skyledger.sources.tables import read_sources
from skyledger.sources.workspace import new_run_dir

RUNS = [("2024-01-01", "2024-01-01 06:00:00"), ("2025-07-01", "2025-07-01 06:00:00")]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _snapshot(store):
    return {t: _rows(store.table(t)) for t in schemas.TARGET_TABLES}


@pytest.fixture(scope="module")
def two_runs(spark, small):
    src = read_sources(spark, small)
    store = LogbookStore(spark, new_run_dir(spark, "laws"))
    for as_of, ts in RUNS:
        refresh(spark, src, store, as_of, ts)
    return src, store


def test_dense_ids_match_a_global_row_number(spark):
    df = spark.range(5000).select(
        F.concat(F.lit("k"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 5, "0")).alias("k"),
        (F.col("id") % 3).alias("v"),
    ).repartition(7)
    ours = assign_dense_ids(df, ["k", "v"], start_after=10, partitions=7)
    expected = df.withColumn("id", F.row_number().over(Window.orderBy("k", "v")) + 10)
    assert _rows(ours.select("k", "v", "id")) == _rows(expected.select("k", "v", "id"))


def test_dense_ids_split_a_hot_key(spark):
    # One key holds most rows, and the second bucket column has NULLs.
    df = spark.range(4000).select(
        F.when(F.col("id") < 3000, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 500).alias("t"),
        F.col("id").alias("u"),
    ).repartition(5)
    ours = assign_dense_ids(df, ["k", "t", "u"], partitions=3000)
    order = [F.col("k").asc_nulls_first(), F.col("t").asc_nulls_first(), F.col("u").asc_nulls_first()]
    expected = df.withColumn("id", F.row_number().over(Window.orderBy(*order)))
    assert _rows(ours.select("k", "t", "u", "id")) == _rows(expected.select("k", "t", "u", "id"))


@pytest.mark.parametrize("max_rows", [2, 1000])
def test_ids_by_key_match_dense_ids(spark, max_rows):
    # Keys of 1 to 40 rows; with a bound of 2 most of them are dealt over several tasks.
    df = spark.range(600).select(
        F.concat(F.lit("k"), F.sqrt("id").cast("int").cast("string")).alias("k"), (F.col("id") * 7919 % 600).alias("v")
    )
    counts = df.groupBy("k").agg(F.count(F.lit(1)).alias("_rows")).unionByName(spark.sql("SELECT 'k10x' k, 0L _rows"))
    keys = rows_of_smaller_keys(counts, "k", "_rows").checkpoint()
    ours = assign_ids_by_key(df, keys, "k", ["v"], start_after=10, max_rows=max_rows)
    assert _rows(ours.select("k", "v", "id")) == _rows(assign_dense_ids(df, ["k", "v"], 10).select("k", "v", "id"))


def test_a_load_stores_each_new_entry_once(two_runs):
    _, store = two_runs
    for version in (1, 2):
        (entry,) = [p for p in store.head().tables["entry"] if f"/v{version:06d}-" in p]
        folder = os.path.dirname(entry)
        stored = [n for n in os.listdir(folder) if "hobbs_before" in store.spark.read.parquet(f"{folder}/{n}").columns]
        assert stored == ["entry"]


def test_ids_do_not_depend_on_partitioning(spark, small):
    src = read_sources(spark, small)
    a = LogbookStore(spark, new_run_dir(spark, "parts-a"))
    b = LogbookStore(spark, new_run_dir(spark, "parts-b"))
    from dataclasses import replace

    refresh(spark, replace(src, legs=src.legs.repartition(1)), a, *RUNS[1])
    refresh(spark, replace(src, legs=src.legs.repartition(13, "pic")), b, *RUNS[1])
    assert _snapshot(a) == _snapshot(b)


def test_laws_after_two_runs(spark, two_runs):
    src, store = two_runs
    t = store.tables()
    n_entry = t["entry"].count()
    assert n_entry == t["schedule"].count() == t["entry_schedule"].count()
    assert t["entry"].select("id").distinct().count() == n_entry
    assert t["entry_schedule"].where(F.col("log_entry_id") != F.col("schedule_id")).count() == 0
    assert t["entry"].join(t["schedule"], "id", "left_anti").count() == 0
    roster = t["pilot_duty"]
    assert roster.count() == roster.select("pilot", "duty_date").distinct().count()
    sheets = t["sheet"]
    assert sheets.count() == sheets.select("formatted_serial_number").distinct().count()
    assert [r[0] for r in sheets.select("id").orderBy("id").collect()] == list(range(1, sheets.count() + 1))
    assert t["entry"].where((F.col("is_locked") != 1) | (F.col("is_verified") != 1)).count() == 0


def test_third_run_changes_nothing(spark, two_runs):
    src, store = two_runs
    before = _snapshot(store)
    refresh(spark, src, store, *RUNS[1])
    assert _snapshot(store) == before


def test_resume_equals_uninterrupted(spark, small, two_runs):
    src, uninterrupted = two_runs
    store = LogbookStore(spark, new_run_dir(spark, "resume"))
    refresh(spark, src, store, *RUNS[0])
    with pytest.raises(RefreshStopped):
        refresh(spark, src, store, *RUNS[1], stop_after="entries")
    assert store.head().number == 1  # nothing of run 2 is published yet
    result = refresh(spark, src, store, *RUNS[1])
    assert "entries" in result.stages_reused
    assert _snapshot(store) == _snapshot(uninterrupted)


def test_settled_legs_are_entries_plus_rejects(spark, small):
    src = read_sources(spark, small)
    settled = src.legs.where(F.col("date") < F.lit("2025-06-23")).count()
    entries = logbook.run_build_entries(spark, small).count()
    rejects = logbook.run_entry_rejects(spark, small).count()
    assert settled == entries + rejects


def test_dry_run_writes_nothing_and_keeps_its_law(spark, small):
    store = LogbookStore(spark, new_run_dir(spark, "dry"))
    m = dict(map(tuple, logbook.dry_run_counts(spark, read_sources(spark, small), store, "2025-07-01").collect()))
    assert m["settled_legs"] == m["null_key_legs"] + m["unknown_customer_legs"] + m["new_entries"]
    assert store.head().number == 0


def test_reset_restarts_entry_ids(spark, small):
    out = {r["table_name"]: r for r in logbook.run_reset_entry_targets(spark, small).collect()}
    first = logbook.run_build_entries(spark, small)
    assert out["entry"]["min_id"] == 1 and out["entry"]["max_id"] == first.count()
    assert out["schedule"]["row_count"] == 0 and out["schedule"]["min_id"] is None


def test_rejects_have_reasons(spark, small):
    rejects = logbook.run_entry_rejects(spark, small)
    reasons = {r[0] for r in rejects.select("reject_reason").distinct().collect()}
    assert reasons <= {"null_key", "unknown_customer"}
    assert rejects.where((F.col("reject_reason") == "null_key") & F.col("formatted_serial_number").isNotNull()).count() == 0


def test_merged_roster_equals_a_full_rebuild(spark, two_runs):
    from skyledger.plans.roster import build_roster

    _, store = two_runs
    full = build_roster(store.table("schedule"), RUNS[1][1])
    assert _rows(store.table("pilot_duty")) == _rows(full)
