"""Undoing a load between two others. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from skyledger import schemas
from skyledger.plans.corrections import correct_sheets
from skyledger.plans.refresh import refresh
from skyledger.plans.undo import LoadWasCorrected, undo_load
from skyledger.sources.store import LogbookStore
from tests.test_contract_cases import legs_of
from tests.test_repairs import rows
from tests.test_worked_example import sources

__all__ = ["sources"]

LOADS = [("2025-02-01", "2025-02-01 06:00:00"), ("2025-03-01", "2025-03-01 06:00:00"), ("2025-04-01", "2025-04-01 06:00:00")]


def leg(serial, month, day=1, customer="Charter", pic="Ana"):
    date = dt.date(2025, month, day)
    return {
        "year": 2025, "ac": "AC-1", "fl_serial": serial, "date": date, "customer": customer, "pic": pic,
        "from": "AAA", "to": "BBB", "take_off_utc": 3600, "land_utc": 7200, "recorded_at": dt.datetime(2025, month, day, 9),
    }


@pytest.fixture
def loaded(spark, sources, tmp_path):
    """Sheet 4 is stored by the second load, but its first entry comes with the third."""
    legs = [leg("1", 1), leg("2", 2), leg("3", 2, 2, pic="Bo"), leg("4", 2, 3, customer="Nobody"), leg("4", 3), leg("5", 3, 2)]
    src, store = replace(sources, legs=legs_of(spark, legs)), LogbookStore(spark, str(tmp_path))
    for as_of, run_ts in LOADS:
        refresh(spark, src, store, as_of, run_ts)
    return src, store


def keys(store, name="entry"):
    return {r["formatted_serial_number"][-1]: r["id"] for r in store.table(name).collect()}


def test_only_the_undone_load_goes_and_its_legs_load_again(spark, loaded):
    src, store = loaded
    before, sheets, entries = rows(store), keys(store, "sheet"), keys(store)
    assert set(sheets) == set("12345") and set(entries) == set("12345")

    undo_load(store, 2)
    undone = rows(store)
    assert keys(store, "sheet") == {k: sheets[k] for k in "145"} and keys(store) == {k: entries[k] for k in "145"}
    for table in set(schemas.TARGET_TABLES) - {"pilot_duty"}:
        assert set(undone[table]) < set(before[table])
    left = {entries[k] for k in "145"}
    assert {r["id"] for r in store.table("schedule").collect()} == left
    assert {r["log_entry_id"] for r in store.table("entry_schedule").collect()} == left
    assert {r["pilot"] for r in store.table("pilot_duty").collect()} == {101}

    number = store.head().number
    assert undo_load(store, 2).number == number and rows(store) == undone

    refresh(spark, src, store, LOADS[2][0], "2025-04-02 06:00:00")
    again = keys(store)
    assert {k: again[k] for k in "145"} == {k: entries[k] for k in "145"}
    assert {again["2"], again["3"], again["4"]} - set(entries.values()) == {6, 7}
    assert {t: len(r) for t, r in rows(store).items()} == {t: len(r) for t, r in before.items()}


def test_the_latest_and_the_only_load_can_be_undone(spark, loaded):
    src, store = loaded
    for number, day in ((3, dt.date(2025, 3, 1)), (2, dt.date(2025, 2, 1)), (1, None)):
        assert undo_load(store, number).latest_load_day == day
    assert not any(rows(store).values())
    refresh(spark, src, store, *LOADS[2])
    assert {t: len(r) for t, r in rows(store).items()}["entry"] == 5
    with pytest.raises(ValueError, match="no version 99"):
        undo_load(store, 99)


def test_a_corrected_load_stays(spark, loaded):
    src, store = loaded
    late = {**leg("2", 2), "hours": 1.0, "recorded_at": dt.datetime(2025, 3, 20)}
    legs = src.legs.unionByName(legs_of(spark, [late]))
    correct_sheets(spark, replace(src, legs=legs), store, dt.date(2025, 4, 1), dt.datetime(2025, 4, 1))
    before = rows(store)
    with pytest.raises(LoadWasCorrected):
        undo_load(store, 2)
    assert rows(store) == before
