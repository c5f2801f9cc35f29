"""The near-duplicate join against brute force on small, odd rows."""

from __future__ import annotations

import random
import re

import pytest

from skyledger.llm.jaccard_join import near_duplicates

LOWER = {65 + i: 97 + i for i in range(26)}


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return frozenset()
    if len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                group[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in ids}


def rows_of(df) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows: list[tuple] = [(-5, None), (0, ""), (1, " \t\n"), (2, "One"), (3, "one"), (4, "one two three four")]
    rows += [(5, "ONE two\vthree  four"), (6, "a b c d e"), (7, "a b c d e f"), (8, "É b c d e"), (9, "é b c d e")]
    for base in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([8, 40, 200, 900]))]
        for copy in range(rng.choice([1, 2, 5])):
            changed = list(text)
            for _ in range(rng.randrange(1 + len(text) // 30)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            rows.append((100 * base + 10 + copy, " ".join(changed)))
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, node string, key long")
    assert rows_of(near_duplicates(docs.repartition(7))) == brute(rows)


def test_chain_of_links_is_one_group(spark):
    words = [f"v{i}" for i in range(400)]
    rows = [(i, " ".join(words[10 * i : 10 * i + 150])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = rows_of(near_duplicates(docs))
    assert got == brute(rows)
    assert {c for _, c in got.values()} == {0}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [50, 79, 101])
def test_likeness_the_keys_are_not_made_for_is_refused(spark, percent):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    with pytest.raises(ValueError, match="80 to 100"):
        near_duplicates(docs, percent)
