"""Streaming jobs fed leg files in order of entry, checked against the same work in batch,
including a restart that picks up files landed after the first run."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.legs import distinct_legs
from skyledger.plans.refresh import refresh
from skyledger.sources.store import LogbookStore
from skyledger.sources.tables import read_sources, read_table
from skyledger.sources.workspace import new_run_dir
from skyledger.streaming import legs as stream
from skyledger.streaming.sinks import KeyedTable


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark, small):
    """The small leg table cut by month of entry into files, first half landed at once."""
    legs = read_table(spark, small, "raw_flight_log")
    root = new_run_dir(spark, "landing")
    months = sorted(r[0] for r in legs.select(F.date_format("recorded_at", "yyyyMM")).distinct().collect())
    return legs, root, months


def _land(legs, root, months):
    """Write each month's legs as one file named after the month into the watched folder;
    landing a month again rewrites the same file."""
    os.makedirs(f"{root}/in", exist_ok=True)
    for m in months:
        target = f"{root}/in/{m}.parquet"
        if os.path.exists(target):
            continue
        part = legs.where(F.date_format("recorded_at", "yyyyMM") == m).coalesce(1)
        part.write.mode("overwrite").parquet(f"{root}/tmp_{m}")
        (written,) = [f for f in os.listdir(f"{root}/tmp_{m}") if f.endswith(".parquet")]
        shutil.copy(f"{root}/tmp_{m}/{written}", target)


def test_sheet_totals_survive_a_restart(spark, landing):
    legs, root, months = landing
    half = len(months) // 2
    _land(legs, root, months[:half])
    out = new_run_dir(spark, "totals")
    q, table = stream.start_sheet_totals(stream.leg_stream(spark, f"{root}/in", max_files_per_trigger=10), out)
    q.awaitTermination()
    _land(legs, root, months[half:])
    q, table = stream.start_sheet_totals(stream.leg_stream(spark, f"{root}/in", max_files_per_trigger=10), out)
    q.awaitTermination()
    assert _rows(table.read().select(stream.SHEET_TOTALS.fieldNames())) == _rows(
        stream.sheet_totals(legs).select(stream.SHEET_TOTALS.fieldNames())
    )


def test_dedup_emits_each_leg_once(spark, landing):
    legs, root, months = landing
    _land(legs, root, months)
    out = new_run_dir(spark, "dedup")
    stream.start_dedup_legs(stream.leg_stream(spark, f"{root}/in", max_files_per_trigger=12), out).awaitTermination()
    stream.start_dedup_legs(stream.leg_stream(spark, f"{root}/in", max_files_per_trigger=12), out).awaitTermination()
    got = spark.read.schema(schemas.RAW_LEG).parquet(f"{out}/legs")
    assert _rows(got) == _rows(distinct_legs(legs))


def test_departures_and_pilot_hours_equal_batch(spark, landing):
    legs, root, months = landing
    _land(legs, root, months)
    q, dep = stream.start_daily_departures(stream.leg_stream(spark, f"{root}/in", max_files_per_trigger=15), new_run_dir(spark, "dep"))
    q.awaitTermination()
    assert _rows(dep.read()) == _rows(stream.daily_departures(legs))
    q, pil = stream.start_pilot_daily_hours(stream.leg_stream(spark, f"{root}/in", max_files_per_trigger=15), new_run_dir(spark, "pil"))
    q.awaitTermination()
    assert _rows(pil.read()) == _rows(stream.pilot_daily_hours(legs))


def test_late_alerts(spark, landing):
    legs, root, months = landing
    _land(legs, root, months)
    out = new_run_dir(spark, "alerts")
    stream.start_late_leg_alerts(stream.leg_stream(spark, f"{root}/in", max_files_per_trigger=20), out).awaitTermination()
    got = spark.read.parquet(f"{out}/alerts")
    assert _rows(got) == _rows(stream.late_leg_alerts(legs))
    assert got.where(F.col("days_late") < 9).count() == 0


def test_batches_replace_only_partitions_they_touch_and_replays_change_nothing(spark):
    path = new_run_dir(spark, "keyed")
    table = KeyedTable(spark, path, ["k"], schemas.struct("k string, n bigint"), "left(k, 1)")
    assert table.read().count() == 0
    batches = [{"a": 1, "b": 1, "b2": 7}, {"a": 5}, {}, {"c": 2}, {"b": None}, {"a": 3}]
    expected: dict = {}
    for i, rows in enumerate(batches):
        expected.update(rows)
        others = {f for f in _files(path) if f.split("part=")[1][0] not in {k[0] for k in rows}}
        for _ in range(2):  # the second time is a replay
            table(spark.createDataFrame(list(rows.items()), "k string, n long"), i)
            assert dict(map(tuple, table.read().collect())) == expected
        assert others <= _files(path)


def _files(path: str) -> set[str]:
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_streamed_load_equals_loads_over_all_legs(spark, landing, small):
    legs, root, months = landing
    half = len(months) // 2
    out, inbox = new_run_dir(spark, "refresh"), new_run_dir(spark, "refresh_in")
    sources = read_sources(spark, small)
    whole = LogbookStore(spark, new_run_dir(spark, "refresh_batch"))
    for part in (months[:half], months[half:]):
        month = F.date_format("recorded_at", "yyyyMM")
        legs.where(month.isin(part)).coalesce(1).write.mode("append").parquet(inbox)
        query, streamed = stream.start_incremental_refresh(stream.leg_stream(spark, inbox), sources, out)
        query.awaitTermination()
        seen = legs.where(month <= part[-1])
        clock = seen.agg(F.max("recorded_at")).first()[0].replace(microsecond=0)
        refresh(spark, replace(sources, legs=seen), whole, clock.date() + dt.timedelta(days=1), clock)
    for name in schemas.TARGET_TABLES:
        assert _rows(streamed.table(name)) == _rows(whole.table(name)), name
    carried = spark.read.parquet(f"{out}/waiting/{1:010d}").count()
    assert carried < legs.count()
