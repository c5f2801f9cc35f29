"""Publishing to the target store: concurrent loads, replaced tables, strict runs."""

from __future__ import annotations

import pytest

from skyledger.__main__ import main
from skyledger.operators.audits import UnresolvedRegistrations
from skyledger.sources.store import LogbookStore, StoreMoved, Version


def test_second_of_two_loads_from_one_version_is_refused(spark, tmp_path):
    store = LogbookStore(spark, str(tmp_path))
    store.publish(Version(1), "first")
    with pytest.raises(StoreMoved):
        store.publish(Version(1), "second")
    assert store.head().number == 1


def test_replacing_a_table_keeps_the_largest_ids(spark, tmp_path):
    store = LogbookStore(spark, str(tmp_path))
    store.publish(Version(1, {"sheet": [], "entry": [], "entry_key": []}, max_ids={"sheet": 40, "entry": 90}))
    version = store.replace({"entry": store.table("entry")})
    assert store.head().max_ids == version.max_ids == {"sheet": 40, "entry": 90}
    assert "entry_key" not in store.head().tables


def test_strict_load_with_unknown_registrations_publishes_nothing(spark, small, tmp_path):
    args = ["--tables", small, "--store", str(tmp_path / "store"), "--as-of", "2025-07-01", "--run-ts", "2025-07-01 06:00:00"]
    with pytest.raises(UnresolvedRegistrations):
        main(["refresh", "--strict", *args])
    assert LogbookStore(spark, str(tmp_path / "store")).head().number == 0
