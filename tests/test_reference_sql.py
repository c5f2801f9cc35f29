"""Every report that has reference SQL equals it, on the small tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from skyledger.plans import logbook, reports, steps
from skyledger.plans.report_sql import reference_sql
from tests.conftest import compare_with_sql, duck

SQL = reference_sql()


def _runner(name):
    for module in (logbook, reports, steps):
        if hasattr(module, f"run_{name}"):
            return getattr(module, f"run_{name}")
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_small(spark, small, name):
    compare_with_sql(_runner(name)(spark, small), duck(small), SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables in TEST_DATA_DIR")
    compare_with_sql(_runner(name)(spark, odd), duck(odd), SQL[name])
