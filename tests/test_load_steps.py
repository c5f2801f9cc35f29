"""Single steps of a load on hand-made rows with hand-written answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.incremental import anti_join_keys, filter_latest_load_day, latest_load_day, new_keys
from skyledger.operators.lookups import Lookups, lookup_strict
from skyledger.plans import entries
from skyledger.plans.entries import entries_of_keys, place_entries, sum_legs, to_entry_columns, unnumbered_entries
from skyledger.plans.roster import append_missing_duties
from skyledger.plans.schedule import needs_local_time
from skyledger.plans.sheets import KEY, shape_sheets, with_sheet_key
from skyledger.plans.steps import join_crew_to_schedule, sort_legs_newest
from tests.test_contract_cases import legs_of


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups.build(
        spark.createDataFrame([(1, "ZZ-A", 11)], "id bigint, aircraft_registration string, dev_id bigint"),
        spark.createDataFrame([(1, "Acme", 21)], "id bigint, customer string, dev_id bigint"),
        spark.createDataFrame([(1, "Ann", 31)], "id bigint, name string, dev_id bigint"),
        spark.createDataFrame([(1, "ABCD", "ABC", 41)], "id bigint, icao_code string, iata_code string, dev_id bigint"),
    )


def test_latest_load_day(spark):
    created = ["2024-01-01 06:00:00", "2024-01-03 00:00:00", "2024-01-03 23:59:59", None]
    entry = spark.createDataFrame(list(enumerate(created)), "id long, created string")
    entry = entry.selectExpr("id", "CAST(created AS timestamp_ntz) AS created")
    assert latest_load_day(entry) == dt.date(2024, 1, 3)
    assert {r["id"] for r in filter_latest_load_day(entry).collect()} == {1, 2}
    assert filter_latest_load_day(entry.limit(0)).count() == 0


def test_new_keys_are_distinct_and_a_stored_null_hides_none(spark):
    keyed = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], f"{KEY} string")
    stored = spark.createDataFrame([("a",), (None,)], f"{KEY} string")
    assert [r[KEY] for r in new_keys(keyed, stored).collect()] == ["b"]


def test_local_times_are_needed_where_a_utc_time_and_an_airport_are_known(spark):
    rows = [
        (1, 60, None, None, None, 5, None),  # one time, one airport
        (2, 60, 90, 70, None, None, 6),  # one local time missing
        (3, 60, 90, 70, 100, 5, 6),  # nothing missing
        (4, None, None, None, None, 5, 6),  # no time known
        (5, 60, 90, None, None, None, None),  # no airport known
    ]
    names = "id long, etd_utc long, eta_utc long, etd_lt long, eta_lt long, departure_id long, arrival_id long"
    assert {r["id"] for r in spark.createDataFrame(rows, names).where(needs_local_time()).collect()} == {1, 2}


def test_entries_have_their_own_names_and_keep_whether_fuel_was_recorded(spark):
    rows = [{"fl_serial": str(i), "hours": 1.23456, "adult": 3, "refuelling": f} for i, f in enumerate([None, 0.0, 9.0])]
    got = to_entry_columns(legs_of(spark, rows), 7).orderBy("raw_serial_number").collect()
    assert [(r["is_refueled"], r["fuel_uplift"]) for r in got] == [(0, 0.0), (1, 0.0), (1, 9.0)]
    assert {(r["flight_hours_decimal"], r["pax_adult"], r["created_by_user_id"]) for r in got} == {(1.235, 3, 7)}


def test_unnumbered_entries_are_settled_keyed_and_of_known_customers(spark, lookups):
    leg = {"year": 2024, "ac": "ZZ-A", "fl_serial": "1", "date": dt.date(2024, 1, 1), "customer": "Acme", "from": "ABC"}
    others = [{"date": dt.date(2024, 1, 9)}, {"date": None}, {"ac": None}, {"customer": "Nobody"}]
    legs = legs_of(spark, [leg, *({**leg, **other} for other in others)])
    (row,) = unnumbered_entries(legs, lookups, "2024-01-10").collect()
    assert (row["flight_type_id"], row["departure_id"], row["arrival_id"]) == (21, 41, None)


def test_strict_lookup_fails_on_an_unknown_value_only(spark, lookups):
    known = spark.createDataFrame([("ZZ-A",), (None,)], "ac string")
    assert {r["aircraft_id"] for r in lookup_strict(known, lookups, "aircraft", "ac", "aircraft_id").collect()} == {11, None}
    unknown = spark.createDataFrame([("ZZ-X",)], "ac string")
    with pytest.raises(Exception, match="unresolved aircraft: ZZ-X"):
        lookup_strict(unknown, lookups, "aircraft", "ac", "aircraft_id").collect()


def test_crew_rows_carry_the_base_of_their_schedule(spark):
    names = schemas.SCHEDULE.fieldNames()
    day = dt.date(2024, 1, 1)
    flights = [
        {"id": 1, "pilot_id": 7, "copilot_id": 8, "flight_date_lt": day, "etd_lt": 60, "base_id": 3},
        {"id": 2, "pilot_id": 7, "copilot_id": 7, "flight_date_lt": day, "etd_lt": -60, "base_id": None},
        {"id": 3, "pilot_id": 9, "flight_date_lt": day, "etd_lt": None, "base_id": 3},
    ]
    schedule = spark.createDataFrame([tuple(f.get(n) for n in names) for f in flights], schemas.SCHEDULE)
    got = {tuple(r) for r in join_crew_to_schedule(schedule).collect()}
    assert got == {(1, 7, day, 60, 3), (1, 8, day, 60, 3), (2, 7, day, -60, None)}


def test_newest_legs_come_first(spark):
    def leg(day, hour, ac, year=2024):
        return {"year": year, "ac": ac, "date": day and dt.date(2024, 1, day), "recorded_at": dt.datetime(2024, 2, 1, hour)}

    rows = [leg(1, 9, "A"), leg(2, 1, "B"), leg(2, 4, "D"), leg(2, 3, "C"), leg(None, 9, "E"), leg(3, 1, "F", 2023)]
    assert [r["ac"] for r in sort_legs_newest(legs_of(spark, rows), 2024).collect()] == ["D", "C", "B", "A", "E"]


def test_stored_duties_win_over_new_ones(spark):
    day, created = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    old = spark.createDataFrame([(1, day, 5, 1, None, created)], schemas.PILOT_DUTY)
    new = spark.createDataFrame([(1, day, 6, 1, None, created), (2, day, 6, 1, None, created)], schemas.PILOT_DUTY)
    assert {(r["pilot"], r["base"]) for r in append_missing_duties(old, new).collect()} == {(1, 5), (2, 6)}


def test_sheets_read_registration_and_serial_back_from_their_key(spark, lookups):
    rolled = spark.createDataFrame(
        [("2024_ZZ-A_17", dt.date(2024, 1, 1), 1.23456, 2.0, 0.76544, 3)],
        f"{KEY} string, flight_date date, hobbs_start double, hobbs_end double, total_flight_hours_decimal double, total_legs long",
    )
    (row,) = shape_sheets(rolled, lookups).collect()
    assert (row["aircraft_id"], row["raw_serial_number"], row["hobbs_start"]) == (11, "17", 1.235)


def test_stored_keys_are_compared_after_the_legs_are_summed(spark):
    legs = spark.range(1000).selectExpr(f"CAST(id % 3 AS string) AS {KEY}", "1 AS landings")
    stored = spark.createDataFrame([("1",), (None,)], f"{KEY} string")
    new = anti_join_keys(legs.groupBy(KEY).agg(F.sum("landings").alias("n")), stored)
    assert {tuple(r) for r in new.collect()} == {("0", 334), ("2", 333)}
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_a_later_load_moves_only_the_days_of_its_new_sheets(spark, lookups, monkeypatch):
    monkeypatch.setattr(entries, "BROADCAST_MAX_KEYS", 0)  # as with many new sheets
    days = [dt.date(2024, 1, d) for d in (1, 5, 6, 9)]
    legs = legs_of(spark, [{"year": 2024, "ac": "ZZ-A", "fl_serial": str(i), "customer": "Acme", "date": d} for i, d in enumerate(days)])
    keyed = with_sheet_key(legs)
    looked_at = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(ac):
        looked_at.add(1)
        return ac

    new = sum_legs(keyed, lookups).where(F.split_part(KEY, F.lit("_"), F.lit(3)).isin("1", "2"))
    keys = place_entries(new, spark.createDataFrame([], f"{KEY} string, id long")).localCheckpoint()
    got = entries_of_keys(keyed.withColumn("ac", seen("ac")), keys, lookups, 10, "2024-02-01 06:00:00").collect()
    assert sorted((r["id"], r["flight_date"]) for r in got) == [(11, days[1]), (12, days[2])]
    assert looked_at.value == 2
