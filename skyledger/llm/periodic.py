"""Find stretches of text in which the same words come round again and again.

A run is a stretch of words with smallest period q (words q apart are identical) and at least four
full periods and six words, which no neighbouring word extends.

Suffixes of a text are sorted, and the longest common prefix (LCP) of each with the next is found.
Going through these from the longest down, as Kruskal's algorithm does with edges, the classes of
suffixes that share so long a prefix are united. Each class is an ordered list of positions. When two
positions p < r come to stand side by side in one with LCP L, the words from p on have period r - p for
r - p + L words; with at most L / 3 between them that is a run, and it is reported from its first word.

Runs need suffixes that share five words. So only stretches whose five-word sequences occur twice in
their text are sorted; they hold every run whole.

Null and empty texts have no runs. Texts of any length are taken whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import blocks, mix

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words that the suffixes one period apart at the start of any run have in common, at least.
SHARED = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for each power of two the rank of every prefix that long.

    Equal prefixes have equal ranks. The last symbol must be unique.
    """
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    ranks, step = [rank.astype(np.int64)], 1
    while True:
        rank = ranks[-1]
        behind = np.zeros(n, np.int64)
        behind[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == n - 1:
            return order, ranks
        ranks.append(new)
        step *= 2


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """The LCP of each suffix in ``order`` with the next one."""
    a, b, n = order[:-1].copy(), order[1:].copy(), len(order)
    start = a.copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = np.zeros(len(a), bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        a[same] += 1 << level
        b[same] += 1 << level
    return a - start


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence whose last symbol is unique."""
    order, ranks = suffix_order(symbols)
    lcp = common_prefixes(order, ranks)
    edges = np.flatnonzero(lcp >= SHARED)
    edges = edges[np.argsort(-lcp[edges], kind="stable")]
    classes: dict[int, list[int]] = {}  # positions of each class of two or more, by its root
    parent: dict[int, int] = {}
    before = np.concatenate([[-1], symbols[:-1]])
    found = []

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def meet(p: int, r: int, shared: int) -> None:
        period = r - p
        if (LEAST_PERIODS - 1) * period <= shared and period + shared >= LEAST_WORDS and (p == 0 or before[p] != before[r]):
            found.append((p, period + shared, period))

    for a, b, shared in zip(order[edges].tolist(), order[edges + 1].tolist(), lcp[edges].tolist()):
        a, b = root(a), root(b)
        many, few = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(many) < len(few):
            a, b, many, few = b, a, few, many
        parent[b] = a
        follower = -1
        for i in range(len(few) - 1, -1, -1):  # from the last, so that what follows is settled
            x = few[i]
            at = bisect_left(many, x)
            if at < len(many) and many[at] != follower:
                meet(x, many[at], shared)
            if at and (i == 0 or many[at - 1] > few[i - 1]):
                meet(many[at - 1], x, shared)
            many.insert(at, x)
            follower = x
        classes[a] = many
    return found


def _words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and id of each word; equal words have equal ids."""
    blank = _SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[edges] = True
    inked = np.concatenate([[False], ~blank, [False]])
    starts = np.flatnonzero(inked[1:-1] & (~inked[:-2] | border[:-1]))
    ends = np.flatnonzero(inked[1:-1] & (~inked[2:] | border[1:])) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[~blank]))]
    )
    ids = letters.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return starts, ends, np.searchsorted(edges, starts, "right") - 1, ids


def _recurring(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words in a sequence of ``SHARED`` words that occurs twice or more in its text."""
    n = len(ids) - SHARED + 1
    if n < 2:
        return np.zeros(len(ids), bool)
    key = text[:n].astype(np.uint64)
    for i in range(SHARED):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + ids[i : n + i].astype(np.uint64) + np.uint64(1))
    inside = np.flatnonzero(text[:n] == text[SHARED - 1 :])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    change = np.zeros(len(ids) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[twice] += 1
    change[twice + SHARED] -= 1
    return np.cumsum(change[:-1]) > 0


def _runs_of_words(ids: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs as (first word, length, period), words numbered through all texts."""
    kept = np.flatnonzero(_recurring(ids, text))
    if not len(kept):
        return []
    # A unique symbol ends each stretch, and words of different texts are different symbols.
    last = np.append((np.diff(kept) > 1) | (np.diff(text[kept]) > 0), True)
    at = np.arange(len(kept)) + np.concatenate([[0], np.cumsum(last[:-1])])
    symbols = np.empty(len(kept) + int(last.sum()), np.int64)
    symbols[at] = text[kept] * (int(ids.max()) + 1) + ids[kept]
    ends = at[last] + 1
    symbols[ends] = int(symbols[at].max()) + 1 + np.arange(len(ends))
    word = np.full(len(symbols), -1)
    word[at] = kept
    return [(int(word[p]), length, period) for p, length, period in find_runs(symbols)]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words joined by one blank, each run cut down to its first period."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    edges, size = offsets - offsets[0], int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([[]] * len(texts), _RUNS), pa.array([""] * len(texts), pa.large_string())
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    # Of empty texts at one place, words belong to the text that has bytes there, the last one.
    starts, ends, text, ids = _words(data, edges)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    cut = np.zeros(len(ids) + 1, np.int64)
    for start, length, period in sorted(_runs_of_words(ids, text), key=lambda r: (r[0], r[2])):
        of = int(text[start])
        runs[of].append({"start": start - int(first[of]), "length": length, "period": period})
        cut[start + period] += 1
        cut[start + length] -= 1
    stays = np.cumsum(cut[:-1]) == 0
    # Keep the bytes of words that stay, and one blank after each but a text's last.
    change = np.zeros(size + 1, np.int64)
    kept = np.flatnonzero(stays)
    blank_after = np.append(text[kept][1:] == text[kept][:-1], False) if len(kept) else np.zeros(0, bool)
    change[starts[kept]] += 1
    np.subtract.at(change, ends[kept] + blank_after, 1)
    keep = np.cumsum(change[:-1]) > 0
    data = np.where(_SPACE[data], np.uint8(32), data)[keep]
    sizes = np.concatenate([[0], np.cumsum(keep)])[edges]
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data))
    return pa.array(runs, _RUNS), joined


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in blocks(batch.column(1)):
            runs, collapsed = _collapse(texts)
            ids = batch.column(0).slice(at, len(texts))
            yield pa.RecordBatch.from_arrays([ids, runs, collapsed.cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each row's ``text``, and the text without what they repeat.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``: the words joined by one blank, less those that any run holds after its first
    period. Words are runs of characters other than ASCII white space; case counts.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(_find, schema)


def describe_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: the number of runs, the longest one, and digests of all of them and
    of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period; without runs it is NULL.
    """
    found = collapse_runs(docs)
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.s")).alias("start"),
        F.col("_longest.n").alias("length"),
        (-F.col("_longest.p")).alias("period"),
        F.floor(F.col("_longest.n") * 1000 / -F.col("_longest.p")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )
