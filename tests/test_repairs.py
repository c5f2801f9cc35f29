"""Strict loads, corrections for late legs and repaired entries. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from skyledger import schemas
from skyledger.operators.audits import UnresolvedRegistrations
from skyledger.plans.corrections import correct_sheets, legs_by_arrival, legs_in_time
from skyledger.plans.refresh import lookups_for, refresh
from skyledger.plans.repairs import reresolve_entries
from skyledger.sources.store import LogbookStore
from tests.test_contract_cases import legs_of
from tests.test_worked_example import AS_OF, RUN_TS, sources

__all__ = ["sources"]
RUN = dt.datetime.fromisoformat(RUN_TS)


def rows(store, *tables):
    return {t: sorted(map(tuple, store.table(t).collect()), key=repr) for t in tables or schemas.TARGET_TABLES}


def test_strict_load_stores_what_is_unknown_and_loads_once_it_is_known(spark, sources, tmp_path):
    store = LogbookStore(spark, str(tmp_path))
    with pytest.raises(UnresolvedRegistrations, match="1 unresolved registrations \\(AC-9\\)") as stop:
        refresh(spark, sources, store, AS_OF, RUN_TS, strict=True)
    assert store.head().number == 0
    day = dt.date(2025, 3, 11)
    assert [tuple(r) for r in spark.read.parquet(stop.value.table).collect()] == [("AC-9", 1, day, day)]
    known = sources.aircraft.unionByName(spark.createDataFrame([("AC-9", 9)], schemas.AIRCRAFT))
    refresh(spark, replace(sources, aircraft=known), store, AS_OF, RUN_TS, strict=True)
    assert store.table("entry").where("aircraft_id is null").isEmpty()


def test_repair_fills_in_ids_and_carries_them_on(spark, sources, tmp_path):
    store = LogbookStore(spark, str(tmp_path))
    refresh(spark, sources, store, AS_OF, RUN_TS)
    before = rows(store)
    fixes = [("aircraft", "AC-9", 9), ("pilot", "Cy", 103), ("airport", "ZZZ", 202)]
    lookups = lookups_for(sources).with_fixes(spark.createDataFrame(fixes, "kind string, value string, dev_id long"))

    def repair():
        return reresolve_entries(store, sources.legs, lookups, sources.airport_site, RUN)

    columns = ["id", "aircraft_id", "pilot_id", "copilot_id", "departure_id", "arrival_id", "notes"]
    assert sorted(tuple(r[c] for c in columns) for r in repair().collect()) == [
        (2, 1, 101, None, 202, 202, None),
        (3, 9, 103, 102, 201, 201, None),
    ]
    schedule = {r["id"]: r for r in store.table("schedule").collect()}
    assert (schedule[2]["arrival_id"], schedule[2]["eta_lt"], schedule[3]["pilot_id"]) == (202, 8 * 3600, 103)
    duties = {(r["pilot"], r["duty_date"]) for r in store.table("pilot_duty").collect()}
    assert duties == {(p, d) for p, d, *_ in before["pilot_duty"]} | {(103, dt.date(2025, 3, 11))}
    after = rows(store)
    assert after["sheet"] == before["sheet"] and after["entry_schedule"] == before["entry_schedule"]
    assert after["entry"][0] == before["entry"][0] and len(after["entry"]) == 3
    assert repair().isEmpty() and rows(store) == after


def test_a_repair_leaves_the_other_rows_of_a_table_in_place(spark, sources, tmp_path, monkeypatch):
    store = LogbookStore(spark, str(tmp_path))
    refresh(spark, sources, store, AS_OF, RUN_TS)
    fix = spark.createDataFrame([("aircraft", "AC-9", 9)], "kind string, value string, dev_id long")
    plans, write = {}, store.write_part

    def write_part(df, attempt, stage, table):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, attempt, stage, table)

    monkeypatch.setattr(store, "write_part", write_part)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        reresolve_entries(store, sources.legs, lookups_for(sources).with_fixes(fix), sources.airport_site, RUN)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plans["entry"] + plans["schedule"]


def test_late_legs_are_stored_apart(spark, tmp_path):
    leg = {"year": 2024, "ac": "AC-1", "fl_serial": "1", "date": dt.date(2024, 1, 2), "recorded_at": dt.datetime(2024, 1, 3)}
    late = {**leg, "recorded_at": dt.datetime(2024, 2, 9)}
    other = {**late, "fl_serial": "2"}  # late, but so is its whole sheet
    in_time, too_late = legs_by_arrival(legs_of(spark, [leg, leg, late, other, {**leg, "ac": None}]), f"{tmp_path}/legs")
    assert sorted((r["fl_serial"], r["recorded_at"].month) for r in in_time.collect()) == [("1", 1), ("1", 1), ("2", 2)]
    assert [(r["fl_serial"], r["recorded_at"].month) for r in too_late.collect()] == [("1", 2)]
    assert all(str(tmp_path) in f for f in in_time.inputFiles())


def test_late_legs_become_corrections_and_entries(spark, sources, tmp_path):
    leg = {"year": 2024, "ac": "AC-1", "fl_serial": "1", "customer": "Charter", "pic": "Ana", "from": "AAA", "to": "BBB"}
    first = {**leg, "date": dt.date(2024, 1, 2), "recorded_at": dt.datetime(2024, 1, 3), "start": 5.0, "end": 6.0, "hours": 1.0, "landings": 1}
    late = {**leg, "date": dt.date(2024, 1, 1), "recorded_at": dt.datetime(2024, 2, 9, 23), "start": 4.0, "hours": 0.1, "landings": 2}
    last = {**leg, "date": dt.date(2024, 1, 5), "recorded_at": dt.datetime(2024, 3, 1), "end": 9.0, "customer": "Nobody"}
    other = {**first, "fl_serial": "2"}
    legs = legs_of(spark, [first, late, late, last, other])
    src, store = replace(sources, legs=legs), LogbookStore(spark, str(tmp_path))
    refresh(spark, replace(src, legs=legs_in_time(legs)), store, "2024-04-01", RUN_TS)
    stored = rows(store)
    assert len(stored["entry"]) == 2

    correct_sheets(spark, src, store, dt.date(2024, 2, 10), RUN)
    key, day = "2024_AC-1_1", dt.date(2024, 1, 1)
    early = (key, dt.date(2024, 2, 10), 1, 2, day, 4.0, 6.0, 1.2, 5, 0.2, 4)
    assert rows(store, "sheet_correction")["sheet_correction"] == [early]
    correct_sheets(spark, src, store, dt.date(2024, 4, 1), RUN)
    all_rows = rows(store, *schemas.TARGET_TABLES, "sheet_correction")
    assert all_rows["sheet_correction"] == [early, (key, dt.date(2024, 3, 2), 2, 1, day, 4.0, 9.0, 1.2, 5, 0.0, 0)]
    assert all_rows["sheet"] == stored["sheet"] and all_rows["entry"][:2] == stored["entry"]
    assert len(all_rows["entry"]) == len(all_rows["schedule"]) == len(all_rows["entry_schedule"]) == 4
    sheet_id = next(s[0] for s in stored["sheet"] if s[1] == key)
    assert {r["logsheet_id"] for r in store.table("entry").where("id > 2").collect()} == {sheet_id}
    assert (101, day) in {(r["pilot"], r["duty_date"]) for r in store.table("pilot_duty").collect()}

    correct_sheets(spark, src, store, dt.date(2024, 4, 1), RUN)
    assert rows(store, *schemas.TARGET_TABLES, "sheet_correction") == all_rows
    assert not refresh(spark, src, store, "2024-04-01", RUN_TS).new_legs
