"""Queries without a fixed answer: approximations within their bounds, models on held-out
legs, and sequence reports against brute force in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from skyledger.operators import approx, audits, legs as leg_ops
from skyledger.plans import reports
from skyledger.sources.tables import read_table


def test_distinct_pilots_within_five_percent(spark, medium):
    legs = read_table(spark, medium, "raw_flight_log")
    est = {r["from"]: (r["legs"], r["distinct_pilots"]) for r in approx.approx_distinct_pilots_per_airport(legs).collect()}
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in legs.where(F.col("from").isNotNull()).select("from", "pic", "sic").collect():
        counts[r["from"]] += 1
        exact[r["from"]].update(n for n in (r["pic"], r["sic"]) if n is not None)
    assert set(est) == set(counts)
    for code, (n, d) in est.items():
        assert n == counts[code]
        assert abs(d - len(exact[code])) <= max(0.05 * len(exact[code]), 0.5)


def test_distinct_sheets_within_two_percent(spark, medium):
    legs = read_table(spark, medium, "raw_flight_log")
    got = approx.approx_distinct_sheets_per_month(legs).collect()
    keyed = legs.select(F.trunc("date", "month").alias("m"), F.concat(F.col("year").cast("string"), F.lit("_"), "ac", F.lit("_"), "fl_serial").alias("k"))
    exact = {r["m"]: r["n"] for r in keyed.where(F.col("k").isNotNull() & F.col("m").isNotNull()).groupBy("m").agg(F.count_distinct("k").alias("n")).collect()}
    assert {r["month"] for r in got} == set(exact)
    for r in got:
        assert abs(r["sheets"] - exact[r["month"]]) <= 0.02 * exact[r["month"]]


def test_heavy_routes_bounds(spark, medium):
    legs = read_table(spark, medium, "raw_flight_log").where(F.col("from").isNotNull() & F.col("to").isNotNull())
    n = legs.count()
    exact = {(r["from"], r["to"]): r["count"] for r in legs.groupBy("from", "to").count().collect()}
    got = {(r["from"], r["to"]): r["legs"] for r in approx.approx_heavy_routes(legs).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_quantile_ranks_within_bound(spark, medium):
    legs = read_table(spark, medium, "raw_flight_log")
    got = approx.approx_hours_quantiles_by_route(legs).collect()
    values = defaultdict(list)
    for r in legs.where(F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("hours").isNotNull()).select("from", "to", "hours").collect():
        values[(r["from"], r["to"])].append(r["hours"])
    for r in got:
        v = sorted(values[(r["from"], r["to"])])
        n = len(v)
        assert r["legs"] == n
        for q, p in ((r["p50"], 0.5), (r["p90"], 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_hours_are_predicted_from_legs_stored_once(spark, small):
    assert not [f for f in reports.run_predict_flight_hours(spark, small).inputFiles() if "raw_flight_log" in f]


def test_predicted_hours_beat_the_median(spark, medium):
    out = reports.run_predict_flight_hours(spark, medium)
    assert out.where(F.col("predicted_hours").isNull() | (F.col("predicted_hours") < 0)).count() == 0
    hold = out.where(F.col("holdout") == 1)
    mae = hold.agg(F.avg(F.abs(F.col("hours") - F.col("predicted_hours")))).first()[0]
    legs = read_table(spark, medium, "raw_flight_log").distinct()
    train = legs.where(F.col("hours").between(0, 8) & (F.col("date") < "2025-01-01"))
    median = train.agg(F.percentile("hours", 0.5)).first()[0]
    base = hold.agg(F.avg(F.abs(F.col("hours") - F.lit(median)))).first()[0]
    assert mae <= 0.6 * base
    missing = read_table(spark, medium, "raw_flight_log").where(F.col("hours").isNull()).distinct().count()
    assert out.where(F.col("holdout") == 0).count() == missing


def test_hobbs_breaks_against_brute_force(spark, small):
    legs = read_table(spark, small, "raw_flight_log")
    got = sorted((r["ac"], r["start"], round(r["gap"], 6)) for r in leg_ops.hobbs_continuity_breaks(legs, bucket_hours=5.0).collect())
    per = defaultdict(list)
    for r in legs.distinct().where(F.col("ac").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull()).collect():
        per[r["ac"]].append(r)

    def key(r):
        return (
            r["start"], r["end"], r["date"] is not None, r["date"] or 0,
            r["take_off_utc"] is not None, r["take_off_utc"] or 0, r["fl_serial"] is not None, r["fl_serial"] or "",
        )

    expected = []
    for ac, rows in per.items():
        rows.sort(key=key)
        for prev, cur in zip(rows, rows[1:]):
            if abs(cur["start"] - prev["end"]) > 0.001:
                expected.append((ac, cur["start"], round(cur["start"] - prev["end"], 6)))
    assert got == sorted(expected)


def test_audit_sample_laws(spark, small):
    legs = read_table(spark, small, "raw_flight_log")
    a = audits.audit_sample(legs, seed=11)
    b = audits.audit_sample(legs, seed=11)
    rows = a.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    groups = legs.distinct().where(F.col("ac").isNotNull() & F.col("date").isNotNull()).groupBy("ac", F.trunc("date", "month").alias("m")).count().collect()
    size = {(g["ac"], g["m"]): g["count"] for g in groups}
    picked = defaultdict(int)
    for r in rows:
        picked[(r["ac"], r["month"])] += 1
        assert r["group_size"] == size[(r["ac"], r["month"])]
    assert set(picked) == set(size)
    assert all(picked[k] == min(5, size[k]) for k in size)


def test_leg_chains_against_brute_force(spark, small):
    from skyledger.operators import fleet
    from skyledger.plans.refresh import lookups_for
    from skyledger.sources.tables import read_sources

    s = read_sources(spark, small)
    lk = lookups_for(s)
    got = fleet.aircraft_leg_chains(s.legs, lk)
    # Brute force: walk each aircraft's legs in order, cutting where the departure place
    # differs from the previous arrival place.
    icao = {r["code"]: r["dev_id"] for r in lk.codes.where(F.col("kind") == "icao").collect()}
    iata = {r["code"]: r["dev_id"] for r in lk.codes.where(F.col("kind") == "iata").collect()}

    def place(code):
        dev = icao.get(code) if code is not None else None
        dev = dev if dev is not None else (iata.get(code) if code is not None else None)
        return str(dev) if dev is not None else (None if code is None else "code:" + code)

    per = defaultdict(list)
    for r in s.legs.distinct().where(F.col("ac").isNotNull() & F.col("date").isNotNull()).collect():
        per[r["ac"]].append(r)

    def nf(v):
        return (v is not None, v if v is not None else 0)

    expected = defaultdict(int)
    for ac, rows in per.items():
        rows.sort(key=lambda r: tuple(nf(r[c]) for c in ["date", "take_off_utc", "land_utc", "recorded_at", "fl_serial", "from", "to"]))
        chain, prev = -1, None
        for r in rows:
            if prev is None or place(prev["to"]) is None or place(prev["to"]) != place(r["from"]):
                chain += 1
            expected[(ac, chain)] += 1
            prev = r
    assert {(r["ac"], r["chain"]): r["legs"] for r in got.collect()} == {(ac, c + 1): n for (ac, c), n in expected.items()}
