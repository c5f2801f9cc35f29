"""The load jobs against their DuckDB reference SQL, and the laws between them."""

from __future__ import annotations

from skyledger.plans import logbook
from skyledger.plans.entries import BUILD_ENTRIES_SQL, ENTRY_REJECTS_SQL
from skyledger.plans.sheets import BUILD_SHEETS_SQL
from tests.conftest import compare_with_sql, duck


def test_build_sheets_matches_sql(spark, medium):
    n = compare_with_sql(logbook.run_build_sheets(spark, medium), duck(medium), BUILD_SHEETS_SQL)
    assert n > 0


def test_build_entries_matches_sql(spark, medium):
    n = compare_with_sql(logbook.run_build_entries(spark, medium), duck(medium), BUILD_ENTRIES_SQL)
    assert n > 0


def test_entry_rejects_matches_sql(spark, medium):
    compare_with_sql(logbook.run_entry_rejects(spark, medium), duck(medium), ENTRY_REJECTS_SQL)
