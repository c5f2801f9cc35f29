"""Pack tokenised documents into fixed windows with next to no padding and few cuts.

A document longer than the window fills whole windows of its own; what is left of it, and
every shorter document, is a remainder. The remainders' histogram has one bin per length, so
it stays small however many documents there are. Combinations of two to four lengths that
fill a window exactly are enumerated, and non-negative least squares finds how often to use
each so that together they come near the histogram. The counts are rounded down and topped
up greedily. Documents are then dealt to the planned places by their rank among those of the
same length. The residue is laid end to end and cut at window borders. Only the last
sequence can have padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.totals import group_count, running_totals
from skyledger.llm.words import blocks
from skyledger.sources.workspace import new_run_dir

WINDOW = 4096
END_ID = 2
#: Length combinations offered to the solver for each number of documents in a window.
COMBINATIONS = 12_000
#: Letter runs and other segments whose ids a task remembers.
KNOWN_SEGMENTS = 400_000

_PIECES = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def _byte_kinds() -> np.ndarray:
    """0 blank, 1 letter, 2 digit, 3 symbol; 4 where only the tokenizer knows how a word is split."""
    kinds = np.full(256, 4, np.uint8)
    kinds[33:127] = 3
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[[*range(65, 91), *range(97, 123)]] = 1
    kinds[48:58] = 2
    kinds[[ord("'"), ord("<")]] = 4  # contractions and special tokens
    return kinds


_KINDS = _byte_kinds()
_PLAIN = bytes(np.flatnonzero((_KINDS > 0) & (_KINDS < 4)).astype(np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """What the tokenizer merges on its own: letter runs, single digits and symbol runs.

    Words with other characters stay whole. Also returns each text's first segment, and the end.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0]))
    inked = _KINDS[data] > 0
    at = np.concatenate([[0], np.cumsum(inked)])  # bytes other than blanks so far
    letters = data[inked]
    kinds = _KINDS[letters]
    edges = at[offsets - offsets[0]]
    opens = np.zeros(len(letters) + 1, bool)
    opens[at[:-1][~inked]] = True
    opens[edges] = True
    words = np.flatnonzero(opens[:-1])
    if len(words):
        whole = np.repeat(np.maximum.reduceat(kinds, words) == 4, np.diff(np.append(words, len(letters))))
        letters = np.where(whole, letters, _LOWER[letters])
        opens[1:-1] |= ~whole[1:] & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == 2))
    starts = np.flatnonzero(opens[:-1])
    buffers = [None, pa.py_buffer(np.append(starts, len(letters))), pa.py_buffer(np.ascontiguousarray(letters))]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers)
    return found.dictionary_encode(), np.searchsorted(starts, edges)


class _Segments:
    """Ids of single segments, one after another; all are forgotten when there are too many.

    Words of letters go to the tokenizer many at a time, ASCII ones without its text rules, which they
    meet already. The vocabulary marks ids that end a word, which tells the words apart again.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.normalizer, self.plain.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        suffix, vocabulary = self.plain.model.end_of_word_suffix, self.plain.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _together(self, tokenizer, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Ids of words that each end in one marked id, and where each word's ids end.

        Should the marks not add up in a line of words, these are encoded one by one.
        """
        lines = [words[i : i + 200] for i in range(0, len(words), 200)]
        ids, sizes = [], []
        for line, found in zip(lines, tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ends = np.flatnonzero(self.last[found.ids]) + 1
            if len(ends) == len(line):
                ids.append(found.ids)
                sizes.append(np.diff(ends, prepend=0))
            else:
                alone = [e.ids for e in tokenizer.encode_batch_fast(line, add_special_tokens=False)]
                ids += alone
                sizes.append(np.array([len(x) for x in alone]))
        return list(chain.from_iterable(ids)), np.concatenate([np.zeros(0, np.int64), *sizes])

    def _learn(self, missing: list[bytes]) -> None:
        plain, letters, rest = [], [], []
        for segment in missing:
            if not segment.translate(None, _PLAIN):
                plain.append(segment)
            else:
                (letters if segment.decode().isalpha() else rest).append(segment)
        single = [e.ids for e in self.tokenizer.encode_batch_fast([x.decode() for x in rest], add_special_tokens=False)]
        parts = [
            self._together(self.plain, [x.decode() for x in plain]),
            self._together(self.tokenizer, [x.decode() for x in letters]),
            (list(chain.from_iterable(single)), np.array([len(x) for x in single], np.int64)),
        ]
        self.places.update(zip(plain + letters + rest, range(len(self.places), len(self.places) + len(missing))))
        sizes = np.concatenate([n for _, n in parts]).astype(np.int64)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *[np.array(ids, np.uint32) for ids, _ in parts]])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text ending in ``end_id``, and the index of each text's end."""
        segments, first = _segments(texts)
        known = segments.dictionary.to_pylist()
        if len(self.places) > KNOWN_SEGMENTS:
            self.forget()
        self._learn(list(set(known).difference(self.places)))
        place = np.fromiter(map(self.places.__getitem__, known), np.int64, len(known))
        # Worked out for each distinct segment, then spread over the text.
        starts, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        at = segments.indices.to_numpy(zero_copy_only=False)
        sizes = sizes[at] if len(at) else sizes
        done = np.concatenate([[0], np.cumsum(sizes)])
        shift = (starts[at] if len(at) else starts) - done[:-1]
        ids = self.ids[np.repeat(shift, sizes) + np.arange(done[-1])]
        ends = done[first[1:]]
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(texts) + 1)


_loaded: dict[str, _Segments] = {}


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _loaded:
            _loaded[path] = _Segments(path)
        store = _loaded[path]
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                ids, ends = store.encode(texts, end_id)
                # Most vocabularies fit 16 bits, which halves what is stored and moved.
                ids = ids.astype("<u2" if int(ids.max()) <= 65535 else "<u4")
                offsets = np.concatenate([[0], ends])
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), packed.cast(pa.binary()), pa.array(np.diff(offsets))],
                    names=["doc_id", "packed", "doc_tokens"],
                )
        store.forget()  # an idle worker keeps the tokenizer, not the segments

    return run


def combinations(counts: np.ndarray, most: int = COMBINATIONS, seed: int = 11) -> np.ndarray:
    """Rows of two to four lengths, ascending, zeros in front, that sum to the window.

    ``counts[n]`` is the number of remainders of length ``n``; the window is ``len(counts)``.
    All pairs are listed; longer combinations are drawn in proportion to the counts.
    """
    window, rng = len(counts), np.random.default_rng(seed)
    lengths = np.flatnonzero(counts)
    found = [np.stack([0 * lengths, 0 * lengths, lengths, window - lengths], axis=1)]
    share = counts[lengths] / max(1, counts.sum())
    for k in (3, 4):
        drawn = rng.choice(lengths, (4 * most, k - 1), p=share) if len(lengths) else np.zeros((0, k - 1), int)
        pad = np.zeros((len(drawn), 4 - k), int)
        found.append(np.hstack([pad, drawn, window - drawn.sum(axis=1, keepdims=True)]))
    out = []
    for rows in found:
        last = rows[:, -1]
        rows = np.unique(np.sort(rows[(last > 0) & (counts[np.maximum(last, 0)] > 0)], axis=1), axis=0)
        out.append(rows if len(rows) <= most else rows[np.sort(rng.choice(len(rows), most, replace=False))])
    return np.concatenate(out)


def repeats(combos: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How often to use each combination: least squares, rounded down, topped up greedily."""
    if not len(combos):
        return np.zeros(0, np.int64)
    used = combos > 0
    wanted = np.where(used, counts[combos], 0).sum(axis=1).astype(float)
    x = np.ones(len(combos))
    for _ in range(rounds):  # multiplicative steps keep every count at zero or above
        made = np.bincount(combos[used], np.broadcast_to(x[:, None], combos.shape)[used], len(counts))
        x *= wanted / np.maximum(np.where(used, made[combos], 0).sum(axis=1), 1e-9)
    left, out = counts.astype(np.int64).copy(), np.zeros(len(combos), np.int64)
    for whole in (True, False):
        for i in np.argsort(-x, kind="stable"):
            lengths, times = np.unique(combos[i][used[i]], return_counts=True)
            n = int((left[lengths] // times).min())
            n = min(n, int(x[i])) if whole else n
            left[lengths] -= n * times
            out[i] += n
    return out


def planned_places(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) of every planned place."""
    combos = combinations(counts)
    taken, sequence, places = np.zeros(len(counts), np.int64), 0, []
    for lengths, n in zip(combos, repeats(combos, counts)):
        offset = 0
        for length in lengths[lengths > 0] if n else []:
            places.append((int(length), int(taken[length]), int(taken[length] + n), sequence, int(offset)))
            taken[length] += n
            offset += length
        sequence += int(n)
    return places


def _cut(window: int):
    """Cuts each document's ids into its pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {c: batch.column(c).to_pylist() for c in batch.schema.names}
            out: list[tuple] = []
            held = 0
            for doc_id, packed, n, own, sequence, offset in zip(
                *(cols[c] for c in ("doc_id", "packed", "doc_tokens", "own_sequence", "sequence", "offset"))
            ):
                ids = np.frombuffer(packed, "<u2" if len(packed) == 2 * n else "<u4").astype(np.int32)
                start = 0
                while start < n:
                    if n - start >= window and start < n - n % window:
                        at, seq, length = 0, own + start // window, window
                    else:
                        at, seq, length = offset, sequence, min(n - start, window - offset)
                        sequence, offset = sequence + 1, 0
                    out.append((doc_id, start, length, ids[start : start + length], n, seq, at))
                    start += length
                    held += length
                if held > 2_000_000:
                    yield _pieces(out)
                    out, held = [], 0
            if out:
                yield _pieces(out)

    return run


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every document's ids, ending in ``end_id``, cut into pieces of packed sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    piece: ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. A null or empty text is
    the end id alone. Repeated rows are packed each on their own. An empty table gives none.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "packing")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(_tokenize(tokenizer_file, end_id), "doc_id long, packed binary, doc_tokens long").withColumn(
        "_row", F.monotonically_increasing_id()
    ).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    rest = (F.col("doc_tokens") % window).cast("int")
    counts = np.zeros(window, np.int64)
    for row in tokens.groupBy(rest.alias("rest")).count().collect():  # one row per length at most
        counts[row["rest"]] = row["count"]
    groups = group_count(int(counts.sum()))
    counts[0] = 0
    lengths = tokens.select(
        "_row",
        rest.alias("rest"),
        F.floor(F.col("doc_tokens") / window).alias("full"),
        F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"),
    )
    ranked = running_totals(lengths, {"rank": F.lit(1)}, ["rest"], "_group", ["_row"])
    places = planned_places(counts)
    place_table = spark.createDataFrame(places, "_rest int, _from long, _to long, _sequence long, _offset int")
    placed = ranked.join(
        F.broadcast(place_table),
        (F.col("rest") == F.col("_rest")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to")),
        "left",
    ).select(
        "_row", "full", "_group", "_offset", (F.col("_sequence") + F.col("rank") - F.col("_from")).alias("_planned"),
        F.when(F.col("_rest").isNull(), F.col("rest")).otherwise(0).alias("_loose"), F.lit(0).alias("_all"),
    ).checkpoint()
    loose = int(placed.agg(F.coalesce(F.sum("_loose"), F.lit(0))).first()[0])
    planned = max((seq + to - first for _, first, to, seq, _ in places), default=0)
    first_own = planned + -(-loose // window)
    totals = {"_at": F.col("_loose"), "_before": F.col("full")}
    where = running_totals(placed, totals, ["_all"], "_group", ["_row"]).select(
        "_row",
        (F.lit(first_own) + F.col("_before")).alias("own_sequence"),
        F.coalesce("_planned", F.lit(planned) + F.floor(F.col("_at") / window)).alias("sequence"),
        F.coalesce("_offset", F.col("_at") % window).cast("int").alias("offset"),
    )
    columns = ["doc_id", "packed", "doc_tokens", "own_sequence", "sequence", "offset"]
    return tokens.join(where, "_row").select(*columns).mapInArrow(_cut(window), _PIECES)


def _with_crc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, edges = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        found = [crc32(values[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:])]
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(found, pa.int64()))


def run_pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of the whole ``documents`` table, with a checksum in place of their ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), file)
    return pieces.mapInArrow(
        _with_crc,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long",
    )
