"""Moves between shards: every shard gives as many documents as it gets. All groups are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from skyledger.llm.sharding import _swaps, balanced_shards


def gains(*steps: dict) -> Counter:
    out: Counter = Counter()
    for (a, b), n in (item for s in steps for item in s.items()):
        out[a] -= n
        out[b] += n
    return out


def test_three_shards_pass_documents_round():
    moves, filled = _swaps({(0, 1): 5, (1, 2): 3, (2, 0): 4}, {})
    assert dict(moves) == {(0, 1): 3, (1, 2): 3, (2, 0): 3} and not filled
    moves, filled = _swaps({(0, 1): 5, (1, 2): 3}, {2: 2})
    assert dict(moves) == {(0, 1): 2, (1, 2): 2} and dict(filled) == {(2, 0): 2}


def test_moves_keep_all_sizes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        wanted = {(a, b): int(rng.integers(1, 9)) for a in range(6) for b in range(6) if a != b and rng.random() < 0.4}
        free = {a: int(rng.integers(0, 5)) for a in range(6)}
        moves, filled = _swaps(wanted, free)
        assert not any(gains(moves, filled).values())
        assert all(0 <= n <= wanted[step] for step, n in moves.items())
        used = Counter()
        for (a, _), n in filled.items():
            used[a] += n
        assert all(used[a] <= free[a] for a in used)


def test_groups_come_together_without_free_documents(spark):
    rows = [(i, f"g{i % 60}") for i in range(600)]
    shards = defaultdict(set)
    sizes: Counter = Counter()
    for r in balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), 6).collect():
        shards[r["link"]].add(r["shard"])
        sizes[r["shard"]] += 1
    assert set(sizes.values()) == {100}
    assert sum(len(s) == 1 for s in shards.values()) >= 50
