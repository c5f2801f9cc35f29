"""Reading files under declared schemas: leg ingest with quarantine, and key files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources.ingest import ingest_legs, read_ingested, read_loaded_keys
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import new_run_dir


def test_parquet_ingest_is_once_only(spark, small):
    target = new_run_dir(spark, "ingest")
    ingest_legs(spark, small, target, file_glob="raw_flight_log.parquet")
    ingest_legs(spark, small, target, file_glob="raw_flight_log.parquet")
    legs, quarantine = read_ingested(spark, target)
    raw = read_table(spark, small, "raw_flight_log")
    assert legs.count() == raw.count()
    assert quarantine.count() == 0
    assert legs.where(F.col("formatted_serial_number").isNull() & F.col("year").isNotNull() & F.col("ac").isNotNull() & F.col("fl_serial").isNotNull()).count() == 0


def test_csv_ingest_quarantines_bad_lines(spark):
    folder = new_run_dir(spark, "csv-in")
    os.makedirs(folder, exist_ok=True)
    header = ",".join(schemas.RAW_LEG_COLUMNS)
    good = ["2025", "ZZ-ABC", "0001", "2025-01-02"] + [""] * 31 + ["2025-01-03 10:00:00"]
    bad = ["twenty", "ZZ-ABC", "0002", "not a date"] + [""] * 31 + ["2025-01-03 10:00:00"]
    # Made-up leg lines for the test: one readable, one that breaks the declared types.
    with open(os.path.join(folder, "legs.csv"), "w") as f:
        f.write(header + "\n" + ",".join(good) + "\n" + ",".join(bad) + "\n")
    target = new_run_dir(spark, "csv-out")
    ingest_legs(spark, folder, target, fmt="csv", options={"header": "true"})
    legs, quarantine = read_ingested(spark, target)
    assert [r["formatted_serial_number"] for r in legs.collect()] == ["2025_ZZ-ABC_0001"]
    assert quarantine.count() == 1 and "twenty" in quarantine.first()["raw_line"]


def test_key_file_keeps_values_and_sets_aside_bad_lines(spark):
    folder = new_run_dir(spark, "keys")
    os.makedirs(folder, exist_ok=True)
    # Made-up key lines: padded and non-ASCII keys, a short line, a long line, a bad id.
    lines = ["id;formatted_serial_number", "1;2024_ZZ-A_0001", "2; 2024_ZZ-B_0002 ", "3;2024_ZZ-Ç_0003",
             "4", "5;a;b", "x;2024_ZZ-D_0004"]
    with open(os.path.join(folder, "keys.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    good, bad = read_loaded_keys(spark, folder)
    assert sorted(map(tuple, good.collect())) == [(1, "2024_ZZ-A_0001"), (2, " 2024_ZZ-B_0002 "), (3, "2024_ZZ-Ç_0003")]
    assert sorted(r[0] for r in bad.collect()) == ["4", "5;a;b", "x;2024_ZZ-D_0004"]
