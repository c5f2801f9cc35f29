"""Hand-made legs with hand-written answers for orders, keys, late times and folder tables."""

from __future__ import annotations

from skyledger import schemas
from skyledger.operators import legs as leg_reports
from skyledger.operators.sequence import date_hour_segment
from skyledger.plans import reports


def legs_of(spark, rows: list[dict]):
    names = schemas.RAW_LEG.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.RAW_LEG)


def test_newest_legs_put_null_keys_last(spark):
    rows = [{"year": 2024, "ac": a, "fl_serial": "1"} for a in (None, "ZZ-B", "ZZ-A")]
    assert [r["ac"] for r in leg_reports.preview_newest_legs(legs_of(spark, rows), 2024).orderBy("rank").collect()] == ["ZZ-A", "ZZ-B", None]


def test_one_row_for_a_key_shared_by_two_pairs(spark):
    rows = [{"year": 2024, "ac": "A_B", "fl_serial": "7"}, {"year": 2024, "ac": "A", "fl_serial": "B_7"}]
    (row,) = leg_reports.sheet_key_separator_conflicts(legs_of(spark, rows)).collect()
    assert (row["ac"], row["fl_serial"], row["legs"]) == ("A", "B_7", 2)


def test_null_duration_is_always_listed(spark):
    got = leg_reports.duration_text_roundtrip(legs_of(spark, [{"take_off_utc": 60, "land_utc": 120}]))
    assert {r["s"] for r in got.collect()} == {None, 60, 120}


def test_take_off_past_99_hours_stays_in_its_day(spark):
    rows = spark.sql("SELECT date'2024-01-01' AS date, 102 * 3600L AS take_off_utc UNION ALL SELECT date'2024-01-02', 0L")
    first, second = (r[0] for r in rows.orderBy("date").select(date_hour_segment()).collect())
    assert first < second


def test_folder_table_is_read_whole(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/raw_flight_log.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/raw_flight_log.parquet")
    assert reports.run_ingest_raw_legs(spark, str(tmp_path)).count() == table.count()
    assert reports.run_ingest_raw_legs(spark, small).count() == table.count()
    assert reports.run_stream_dedup_legs(spark, str(tmp_path)).count() == reports.run_stream_dedup_legs(spark, small).count() > 0
