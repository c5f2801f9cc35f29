"""Six legs through the whole load, checked row by row, then a second run that changes nothing.

Every value here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger import schemas
from skyledger.plans.refresh import refresh
from skyledger.plans.schedule import show_schedule
from skyledger.sources.store import LogbookStore
from skyledger.sources.tables import LogbookSources
from skyledger.sources.workspace import new_run_dir

AS_OF = "2025-03-20"
RUN_TS = "2025-03-20 06:00:00"


def _leg(date, ac, serial, start, end, hours, landings, customer, pic, sic, frm, to, off, land, fuel):
    row = dict.fromkeys(schemas.RAW_LEG_COLUMNS)
    row.update(
        year=2025, ac=ac, fl_serial=serial, date=dt.date.fromisoformat(date), start=start, end=end,
        hours=hours, landings=landings, customer=customer, pic=pic, sic=sic, refuelling=fuel,
        take_off_utc=off, land_utc=land, recorded_at=dt.datetime(2025, 3, 13, 8, 0),
    )
    row["from"], row["to"] = frm, to
    return tuple(row[c] for c in schemas.RAW_LEG_COLUMNS)


H = 3600


@pytest.fixture(scope="module")
def sources(spark):
    legs = [
        _leg("2025-03-01", "AC-1", "001", 100.0, 101.0625, 1.0625, 1, "Charter", "Ana", "Bo", "XAAA", "BBB", 1 * H, 2 * H, 0.0),
        _leg("2025-03-01", "AC-1", "001", 101.0625, 102.0625, 1.0, 2, "Charter", "Ana", None, "BBB", "ZZZ", 12 * H, 13 * H, None),
        _leg("2025-03-02", "AC-1", "001", 102.0625, 102.5625, 0.5, 1, "Unknown", "Ana", None, "XAAA", "BBB", 1 * H, 5400, None),
        _leg("2025-03-11", "AC-9", "002", None, None, None, None, "Charter", "Cy", "Bo", "AAA", "XAAA", None, 20 * H, 50.0),
        _leg("2025-03-12", "AC-1", "003", 103.0, 104.0, 1.0, 1, "Charter", "Ana", None, "AAA", "BBB", 1 * H, 2 * H, None),
        _leg("2025-03-03", "AC-1", None, 104.0, 105.0, 1.0, 1, "Charter", "Ana", None, "AAA", "BBB", 1 * H, 2 * H, None),
    ]
    return LogbookSources(
        legs=spark.createDataFrame(legs, schemas.RAW_LEG),
        aircraft=spark.createDataFrame([("AC-1", 1)], schemas.AIRCRAFT),
        pilot=spark.createDataFrame([(1, "Ana", 101), (2, "Ana", 199), (3, "Bo", 102)], schemas.PILOT),
        airport=spark.createDataFrame(
            [(201, "AAA", "XAAA"), (202, "BBB", "XBBB"), (203, "XAAA", None)], schemas.AIRPORT
        ),
        flight_customer=spark.createDataFrame([("Charter", 10)], schemas.FLIGHT_CUSTOMER),
        airport_site=spark.createDataFrame(
            [(201, "A", "XAAA", 7.0, 1, 11), (202, "B", "XBBB", -5.0, 2, 12), (203, "C", None, None, 3, 13)],
            schemas.AIRPORT_SITE,
        ),
    )


@pytest.fixture(scope="module")
def store(spark, sources):
    s = LogbookStore(spark, new_run_dir(spark, "worked-example"))
    refresh(spark, sources, s, AS_OF, RUN_TS)
    return s


def test_sheets(store):
    got = sorted(
        tuple(r) for r in store.table("sheet").select(
            "id", "formatted_serial_number", "flight_date", "hobbs_start", "hobbs_end",
            "total_flight_hours_decimal", "total_legs", "aircraft_id", "is_verified",
        ).collect()
    )
    assert got == [
        (1, "2025_AC-1_001", dt.date(2025, 3, 1), 100.0, 102.562, 2.562, 4, 1, 1),
        (2, "2025_AC-9_002", dt.date(2025, 3, 11), None, None, 0.0, 0, None, 1),
    ]


def test_entries(store):
    got = sorted(
        tuple(r) for r in store.table("entry").select(
            "id", "logsheet_id", "pilot_id", "copilot_id", "departure_id", "arrival_id",
            "flight_hours_decimal", "is_refueled", "fuel_uplift", "notes", "is_locked", "is_verified",
        ).collect()
    )
    assert got == [
        (1, 1, 101, 102, 201, 202, 1.062, 1, 0.0, None, 1, 1),
        (2, 1, 101, None, 202, None, 1.0, 0, 0.0, "arr_code=ZZZ;arr_name=None", 1, 1),
        (3, 2, None, 102, 201, 201, None, 1, 50.0, "pilot=Cy", 1, 1),
    ]


def test_schedule_and_links(store):
    got = sorted(
        tuple(r) for r in show_schedule(store.table("schedule")).select(
            "id", "etd_utc", "eta_utc", "etd_lt", "eta_lt", "base_id", "area_id", "flight_status_id"
        ).collect()
    )
    assert got == [
        (1, "01:00:00", "02:00:00", "08:00:00", "-03:00:00", 1, 11, 1),
        (2, "12:00:00", "13:00:00", "07:00:00", None, 2, 12, 1),
        (3, "00:00:00", "20:00:00", "07:00:00", "03:00:00", 1, 11, 1),
    ]
    links = sorted(tuple(r) for r in store.table("entry_schedule").collect())
    assert links == [(1, 1), (2, 2), (3, 3)]


def test_roster(store):
    got = sorted(tuple(r) for r in store.table("pilot_duty").select("pilot", "duty_date", "base", "status").collect())
    assert got == [
        (101, dt.date(2025, 3, 1), 2, 2),
        (102, dt.date(2025, 3, 1), 1, 2),
        (102, dt.date(2025, 3, 11), 1, 2),
    ]


def test_second_run_changes_nothing(spark, sources, store):
    def snapshot():
        return {t: sorted(map(tuple, store.table(t).collect()), key=repr) for t in schemas.TARGET_TABLES}

    before = snapshot()
    result = refresh(spark, sources, store, AS_OF, RUN_TS)
    assert result.new_legs is False
    assert snapshot() == before
