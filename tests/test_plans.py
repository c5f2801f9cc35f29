"""The physical plans of the load: no Python in the hot path, no nested-loop or cartesian
joins, filters and column lists pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from skyledger.operators import audits, crew, fleet, legs
from skyledger.plans.entries import plan_entries
from skyledger.plans.refresh import lookups_for
from skyledger.plans.sheets import rollup_sheets, with_sheet_key
from skyledger.operators.incremental import filter_settled
from skyledger.sources.tables import read_sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, small):
    return read_sources(spark, small)


def _frames(spark, src):
    lk = lookups_for(src)
    empty = spark.createDataFrame([], "formatted_serial_number string, id bigint")
    batch = plan_entries(src.legs, lk, empty, empty, "2025-07-01")
    return {
        "rollup": rollup_sheets(with_sheet_key(filter_settled(src.legs, "2025-07-01"))),
        "entries": batch.accepted,
        "unknown": audits.unknown_reference_values(src.legs, lk),
        "roles": crew.pilot_rolling_hours(crew.pilot_roles(src.legs, lk)),
        "hobbs": legs.hobbs_continuity_breaks(src.legs),
        "chains": fleet.aircraft_leg_chains(src.legs, lk),
    }


def test_no_python_or_nested_loops(spark, src):
    for name, df in _frames(spark, src).items():
        plan = _plan(df)
        for bad in FORBIDDEN:
            assert bad not in plan, f"{name} plans {bad}"


def test_settle_filter_and_columns_reach_the_scan(spark, src):
    df = rollup_sheets(with_sheet_key(filter_settled(src.legs, "2025-07-01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), LessThan(date,2025-06-23)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "recorded_at" not in read_schema and "pic" not in read_schema


def test_lookups_are_broadcast(spark, src):
    sheets = spark.createDataFrame([], "formatted_serial_number string, id bigint")
    stored = spark.createDataFrame([], "formatted_serial_number string")
    plan = _plan(plan_entries(src.legs, lookups_for(src), sheets, stored, "2025-07-01").accepted)
    assert plan.count("BroadcastHashJoin") >= 10


def test_first_duty_is_an_aggregate_not_a_sort_per_pilot(spark):
    from skyledger.plans.roster import crew_legs, first_duty_per_day
    from skyledger import schemas

    sched = spark.createDataFrame([], schemas.SCHEDULE)
    plan = _plan(first_duty_per_day(crew_legs(sched)))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan
