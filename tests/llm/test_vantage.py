"""Nearest vectors against brute force: many ties, then recall at the factor in use. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.vantage import NEIGHBOURS, VantageTree, nearest


def brute(vectors: np.ndarray, queries, k: int) -> dict[int, list[tuple]]:
    ids, out = np.arange(len(vectors)), {}
    for q in queries:
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort([ids, -scores]) if i != q][:k]
        out[int(q)] = [(int(i), float(scores[i])) for i in order]
    return out


def search(spark, vectors: np.ndarray, every: int, **how) -> dict[int, list[tuple]]:
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    out: dict[int, list[tuple]] = {}
    for r in nearest(rows, F.col("vec_id") % every == 0, **how).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


@pytest.mark.parametrize("kind", ["orthogonal", "whole numbers"])
def test_ties_go_to_the_smaller_id(spark, kind):
    if kind == "orthogonal":
        vectors = np.eye(60)
    else:
        vectors = np.random.default_rng(1).integers(-2, 3, (5000, 6)).astype(float)
        vectors[:, 0] += 3
    every = 1 if kind == "orthogonal" else 50
    assert search(spark, vectors, every, factor=1.0) == brute(vectors, range(0, len(vectors), every), NEIGHBOURS)


def test_equally_near_points_come_in_order_of_rows():
    points = np.repeat(np.eye(3), 400, axis=0)
    found = np.sort(VantageTree(points).search(np.eye(3), 7))
    assert found.tolist() == [[*range(s, s + 7)] for s in (0, 400, 800)]


def test_recall_at_the_factor_in_use(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    vectors = centres[rng.integers(0, 40, 6000)] + 0.5 * rng.normal(size=(6000, 32))
    truth, got = brute(vectors, range(0, 6000, 20), NEIGHBOURS), search(spark, vectors, 20)
    hits = sum(len({i for i, _ in truth[q]} & {i for i, _ in got[q]}) for q in truth)
    assert hits >= 0.9 * NEIGHBOURS * len(truth)
