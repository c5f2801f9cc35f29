"""The dated site table on hand-made copies with hand-written answers."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger import schemas
from skyledger.plans.site_history import count_departures, finish_schedule_by_day, site_history, take_in_sites

D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1)
LAST_1, LAST_2 = dt.date(2021, 12, 31), dt.date(2022, 12, 31)


def sites(spark, *rows):
    return spark.createDataFrame([(i, name, None, tz, base, 5) for i, name, tz, base in rows], schemas.AIRPORT_SITE)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sites") / "history")
    assert site_history(spark, path).isEmpty()
    # Site 1 changes its offset and goes back, 2 only its name, 3 is missing once, 4 is new.
    take_in_sites(spark, path, sites(spark, (1, "a", 1.0, 7), (2, "b", None, None), (3, "c", 3.0, 7)), D1)
    take_in_sites(spark, path, sites(spark, (1, "a", 2.0, 7), (2, "B", None, None)), D2)
    take_in_sites(spark, path, sites(spark, (1, "a", 1.0, 7), (2, "b", None, None), (3, "c", 3.0, 7), (4, "d", 4.0, 8)), D3)
    return path


EXPECTED = [
    (1, D1, LAST_1, 1.0, 7, 5), (1, D2, LAST_2, 2.0, 7, 5), (1, D3, None, 1.0, 7, 5), (2, D1, None, None, None, 5),
    (3, D1, LAST_1, 3.0, 7, 5), (3, D3, None, 3.0, 7, 5), (4, D3, None, 4.0, 8, 5),
]


def periods(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_periods_end_when_a_site_changes_or_goes(spark, folder):
    assert periods(site_history(spark, folder)) == EXPECTED


def test_same_copy_again_changes_nothing_and_the_past_is_closed(spark, folder):
    take_in_sites(spark, folder, sites(spark, (1, "x", 2.0, 7), (2, "x", None, None)), D2)
    assert periods(site_history(spark, folder)) == EXPECTED
    with pytest.raises(ValueError, match="too late"):
        take_in_sites(spark, folder, sites(spark, (1, "a", 9.0, 7)), D2)
    with pytest.raises(ValueError, match="too late"):
        take_in_sites(spark, folder, sites(spark, (1, "a", 9.0, 7)), dt.date(2022, 6, 1))


def test_departures_count_in_the_period_of_their_day(spark, folder):
    days = [(1, LAST_1), (1, D2), (1, LAST_2), (1, dt.date(2020, 1, 1)), (3, D2), (4, dt.date(2030, 1, 1)), (None, D1), (1, None)]
    entries = spark.createDataFrame(days, "departure_id long, flight_date date")
    found = {(r["site_id"], r["valid_from"]): r["departures"] for r in count_departures(site_history(spark, folder), entries).collect()}
    assert found == {(1, D1): 1, (1, D2): 2, (1, D3): 0, (2, D1): 0, (3, D1): 0, (3, D3): 0, (4, D3): 1}


def test_local_times_use_the_offset_of_the_day(spark, folder):
    names = schemas.SCHEDULE.fieldNames()
    flights = [(LAST_1, 1, 3), (D2, 1, 3), (D3, 4, 1)]
    flights = [{"id": i, "flight_date_lt": d, "departure_id": a, "arrival_id": b, "etd_utc": 0, "eta_utc": 3600} for i, (d, a, b) in enumerate(flights)]
    schedule = spark.createDataFrame([tuple(f.get(n) for n in names) for f in flights], schemas.SCHEDULE)
    got = finish_schedule_by_day(schedule, site_history(spark, folder)).orderBy("id").collect()
    assert [(r["etd_lt"], r["eta_lt"], r["base_id"]) for r in got] == [(3600, 14400, 7), (7200, None, 7), (14400, 7200, 8)]
