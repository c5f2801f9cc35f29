"""Overlaps in the air, duty periods, connections and leg ids, on hand-made legs with hand-written answers."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger import schemas
from skyledger.operators.connections import earliest_connections
from skyledger.operators.intervals import aircraft_parking_stays, airborne_overlaps, crew_duty_periods
from skyledger.operators.lookups import Lookups
from skyledger.plans import reports
from skyledger.plans.leg_registry import leg_registry, register_legs
from skyledger.plans.report_sql import REGISTERED_LEGS
from tests.conftest import compare_with_sql, duck
from tests.test_contract_cases import legs_of

DAY, H = dt.date(2024, 1, 1), 3600


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups.build(
        spark.createDataFrame([], schemas.AIRCRAFT),
        spark.createDataFrame([], schemas.FLIGHT_CUSTOMER),
        spark.createDataFrame([(1, "Ann", 31), (2, "Bob", 32)], schemas.PILOT),
        spark.createDataFrame([(i, None, c) for i, c in enumerate("ABCDE", 1)], schemas.AIRPORT),
    )


def test_overlaps_count_legs_in_the_air_at_take_off(spark):
    def leg(serial, off, on, ac=None, pic=None, sic=None, days=0):
        return {"fl_serial": serial, "date": DAY + dt.timedelta(days), "take_off_utc": off * H, "land_utc": on * H, "ac": ac, "pic": pic, "sic": sic}

    rows = [
        leg("long", 20, 30, "X", "Ann", "Ann"),
        leg("next day", 2, 3, "X", "Bob", "Ann", days=1),
        leg("as it lands", 6, 7, "X", "Ann", days=1),
        leg("same time 1", 10, 11, "Y"), leg("same time 2", 10, 12, "Y"), leg("same time 2", 10, 12, "Y"),
        leg("no time", 10, 10, "Y"), leg("nobody", 10, 11), leg("nobody either", 10, 11),
    ]
    got = {(r["kind"], r["name"], r["fl_serial"], r["others"]) for r in airborne_overlaps(legs_of(spark, rows)).collect()}
    assert got == {
        ("aircraft", "X", "next day", 1), ("pilot", "Ann", "next day", 1),
        ("aircraft", "Y", "same time 1", 1), ("aircraft", "Y", "same time 2", 1),
    }


def test_duty_ends_with_a_full_rest_after_the_latest_arrival(spark, lookups):
    def leg(off, on, pic, sic=None):
        return {"date": DAY, "block_off_utc": off * H, "block_on_utc": on * H, "pic": pic, "sic": sic}

    # Ann's second leg is long over when the third starts, but the first one is not.
    rows = [leg(0, 20, "Ann"), leg(1, 2, "Ann", "Ann"), leg(13, 14, "Ann"), leg(13, 14, "Ann"), leg(29, 30, "Ann"), leg(40, 41, "Ann", "Bob")]
    got = crew_duty_periods(legs_of(spark, [*rows, leg(5, 4, "Bob"), leg(1, 2, "Cy")]), lookups)
    start = dt.datetime(2024, 1, 1)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (31, start, start + dt.timedelta(hours=30), 4, 30.0, None),
        (31, start + dt.timedelta(hours=40), start + dt.timedelta(hours=41), 1, 1.0, 10.0),
        (32, start + dt.timedelta(hours=40), start + dt.timedelta(hours=41), 1, 1.0, None),
    ]


def test_connections_leave_after_they_arrive(spark, lookups):
    def leg(route, off, on):
        return {"date": DAY, "from": route[0], "to": route[1], "take_off_utc": int(off * H), "land_utc": int(on * H)}

    rows = [
        leg("AB", 8, 9), leg("BC", 9, 10), leg("AC", 8.5, 10),  # C at ten, with one leg or two
        leg("CD", 9.5, 11), leg("CD", 26, 27),  # the first leaves too early
        leg("DE", 47, 48),  # lands when the next day is over
        leg("BA", 12, 13), leg("AE", 25, 26),  # home, and on the next day
        leg("BZ", 9, 10),
    ]
    sites = spark.createDataFrame([(1, None, None, None, 7, None), (3, None, None, None, None, None)], schemas.AIRPORT_SITE)
    got = earliest_connections(legs_of(spark, rows), lookups, sites).collect()
    at = {(r["day"].day, r["airport_id"]): ((r["arrival"] - dt.datetime(2024, 1, 1)).total_seconds() / H, r["legs"]) for r in got}
    assert at == {(1, 2): (9, 1), (1, 3): (10, 1), (1, 4): (27, 2), (1, 5): (26, 3), (2, 5): (26, 1)}


def test_leg_ids_last(spark, tmp_path):
    first = {"ac": "A", "year": 2024, "fl_serial": "1", "recorded_at": dt.datetime(2024, 1, 1), "kg": 0.0}
    others = [{**first, "kg": -0.0}, {**first, "pic": ""}, {**first, "recorded_at": dt.datetime(2024, 1, 1, microsecond=1)}]
    early, late = legs_of(spark, [first, others[0], others[1]]), {**first, "recorded_at": dt.datetime(2023, 1, 1)}
    everything = early.unionByName(legs_of(spark, [others[2], late]))
    folder = str(tmp_path / "ids")

    def state():
        return sorted((r["leg_id"], r["recorded_at"], r["copies"], r["first_run"]) for r in leg_registry(spark, folder, everything).collect())

    register_legs(spark, folder, early, 1)
    ids = state()
    assert [(i, n, run) for i, _, n, run in ids] in ([(1, 2, 1), (2, 1, 1)], [(1, 1, 1), (2, 2, 1)])
    register_legs(spark, folder, everything, 2)
    assert state() == [*ids, (3, late["recorded_at"], 1, 2), (4, others[2]["recorded_at"], 1, 2)]
    register_legs(spark, folder, everything, 3)
    assert len(state()) == 4


def test_registry_of_the_log_matches_sql(spark, small):
    got = reports.run_leg_registry(spark, small)
    ids = [r["leg_id"] for r in got.orderBy("leg_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    compare_with_sql(got.drop("leg_id"), duck(small), REGISTERED_LEGS)


def test_parking_stays_end_where_a_night_is_flown(spark, lookups):
    def leg(ac, day, off, on, to):
        return {"ac": ac, "date": DAY + dt.timedelta(day), "take_off_utc": int(off * H), "land_utc": int(on * H), "to": to}

    rows = [
        leg("X", 0, 8, 9, "A"), leg("X", 0, 10, 11, "B"), leg("X", 0, 10, 11, "B"),
        leg("X", 3, 9, 10, "B"),
        leg("X", 4, 20, 30, "B"),  # in the air over the fifth midnight, then back at B
        leg("X", 6, 9, 9, "C"),  # no time in the air
        leg("X", 7, 9, 10, "?"), leg("X", 8, 9, 10, None),
        leg("X", 9, 22, 24, "D"),  # lands at midnight itself: stands there that night, its last
        leg("Y", 0, 8, 12, "A"), leg("Y", 0, 9, 12, "B"), leg("Y", 0, 9, 12, "C"), leg("Y", 0, 9, 12, "?"), leg("Y", 1, 9, 12, "A"),
        leg("Z", 0, 8, 9, "A"), leg(None, 0, 8, 9, "A"), leg(None, 5, 8, 9, "A"),
        leg("W", 0, 8, 9, "A"), leg("W", 1, 8, 80, "C"), leg("W", 2, 8, 9, "B"), leg("W", 6, 8, 9, "B"),
    ]
    got = aircraft_parking_stays(legs_of(spark, rows), lookups).collect()
    assert {(r["ac"], r["airport_id"], (r["first_night"] - DAY).days, (r["last_night"] - DAY).days, r["nights"]) for r in got} == {
        ("X", 2, 0, 3, 4), ("X", 2, 5, 6, 2), ("X", None, 7, 8, 2), ("X", 4, 9, 9, 1),
        ("Y", 3, 0, 0, 1),
        ("W", 1, 0, 0, 1), ("W", 3, 4, 5, 2),
    }
