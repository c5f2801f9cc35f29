"""Column functions on hand-made values, including the awkward ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.functions import (
    default_fuel,
    flag_refueled,
    format_days_text,
    format_duration,
    format_duration_wrapped,
    format_signed_clock,
    local_seconds,
    parse_duration,
    raise_flag,
    round3,
    sheet_key,
    split_sheet_key,
    unresolved_notes,
)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_sheet_key_and_split(spark):
    rows = [(2025, "AC-1", "007"), (None, "AC-1", "007"), (2025, None, "007"), (2025, "A_B", "7")]
    keys = _one(spark, sheet_key(), rows, "year int, ac string, fl_serial string")
    assert keys == ["2025_AC-1_007", None, None, "2025_A_B_7"]
    df = spark.createDataFrame([("2025_A_B_7",), ("2025_X",)], "formatted_serial_number string")
    reg, serial = split_sheet_key()
    assert [tuple(r) for r in df.select(reg, serial).collect()] == [("A", "B"), ("X", "")]


def test_round3_is_half_even_on_the_double(spark):
    vals = _one(spark, round3("x"), [(1.0625,), (0.5015,), (2.0035,), (8.0005,), (None,)], "x double")
    assert vals == [1.062, 0.501, 2.003, 8.001, None]


def test_refuel_flag_before_default(spark):
    df = spark.createDataFrame([(None,), (0.0,), (50.0,)], "refuelling double")
    got = [tuple(r) for r in df.select(flag_refueled(), default_fuel()).collect()]
    assert got == [(0, 0.0), (1, 0.0), (1, 50.0)]


def test_durations(spark):
    s = [(177300,), (360000,), (None,), (-1,), (0,)]
    assert _one(spark, format_duration("s"), s, "s bigint") == ["49:15:00", "100:00:00", "00:00:00", "-1:59:59", "00:00:00"]
    assert _one(spark, format_duration_wrapped("s"), s, "s bigint") == ["01:15:00", "04:00:00", "00:00:00", "23:59:59", "00:00:00"]
    assert _one(spark, format_days_text("s"), s, "s bigint") == [
        "2 days 01:15:00", "4 days 04:00:00", None, "-1 days 23:59:59", "0 days 00:00:00"
    ]


def test_parse_duration(spark):
    texts = [("0 days 20:38:00",), ("49:15:00",), ("junk",), (None,), ("-1 days 23:59:59",), ("1 day 00:00:01.5",)]
    assert _one(spark, parse_duration("t"), texts, "t string") == [74280, 177300, None, None, -1, 86401]


def test_local_time_keeps_sign(spark):
    rows = [(72000, 7.0), (7200, -5.0), (3600, 5.5), (3600, None), (0, 5.75)]
    secs = _one(spark, local_seconds("s", "o"), rows, "s bigint, o double")
    assert secs == [3 * 3600, -3 * 3600, 6 * 3600 + 1800, None, 5 * 3600 + 2700]
    shown = _one(spark, format_signed_clock(local_seconds("s", "o")), rows, "s bigint, o double")
    assert shown == ["03:00:00", "-03:00:00", "06:30:00", None, "05:45:00"]


def test_raise_flag(spark):
    assert _one(spark, raise_flag("f"), [(0,), (1,), (2,), (None,)], "f int") == [1, 1, 1, None]


def test_notes(spark):
    schema = (
        "departure_id bigint, arrival_id bigint, pilot_id bigint, copilot_id bigint, "
        "`from` string, dep string, `to` string, arr string, pic string, sic string"
    )
    rows = [
        (1, 2, 3, 4, "A", "a", "B", "b", "P", "S"),
        (1, None, 3, None, "A", "a", "ZZZ", None, "P", None),
        (None, 2, None, None, None, "Fïeld", "B", "b", "Cy", "Bo"),
    ]
    got = _one(spark, unresolved_notes(), rows, schema)
    assert got == [None, "arr_code=ZZZ;arr_name=None", "dep_code=None;dep_name=Fïeld;pilot=Cy;copilot=Bo"]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.range(3).select(format_duration(F.col("id")).alias("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recommended_conf_scales_with_input():
    from skyledger.session import recommended_conf

    small = recommended_conf(10 * 1024**2, 8)
    big = recommended_conf(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
