"""Vectorised words and word shingles of whole texts, as 64-bit hashes.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. A text's shingles are its runs of five words; a text
with one to four words has one shingle, the whole sequence. A hash depends on the words
alone, so every task and every run gives the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes of text turned into hashes at a time; a single longer text is taken whole.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_STEPS = np.array([pow(_BASE, 2 * i + 3, 2**64) for i in range(SHINGLE_WORDS)], np.uint64)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        n = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) in runs of about ``BLOCK_BYTES``, nulls read as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and for each text the index of its first word (plus the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    edges = offsets - offsets[0]
    blank = _SPACE[data]
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1]
    closes[:-1] &= blank[1:]
    firsts = edges[edges < size]
    opens[firsts] = ~blank[firsts]
    lasts = edges[edges > 0] - 1
    closes[lasts] = ~blank[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):  # a very long text goes through in pieces that end between words
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, base + BLOCK_BYTES)))
        piece = _LOWER[data[base : ends[to - 1]]]
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        here, past = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = mix((sums[past] - sums[here]) * down[here])
        at = to
    return hashes, np.searchsorted(starts, edges)


def shingle_arrays(texts: pa.Array) -> list[np.ndarray]:
    """Each text's shingle hashes in text order, repeats included; empty without words."""
    words, first = word_hashes(texts)
    last = len(words) - SHINGLE_WORDS + 1
    runs = np.zeros(max(last, 0), np.uint64)
    for i in range(SHINGLE_WORDS if last > 0 else 0):
        runs += words[i : last + i] * _STEPS[i]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(runs[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            out.append(mix(np.sum(words[a:b] * _STEPS[: b - a], dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
