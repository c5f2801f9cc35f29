"""Log-probabilities of whole texts from word pairs, as a weighted automaton with failure arcs.

The automaton has a state for each word, and one for no word. From a state there is an arc for
each word that followed it in training; all other words take the failure arc to the state for
no word, at a price, and go on from there by their own frequency. A text is read once from
left to right. Weights are the counts smoothed towards the word's own frequency:

    P(w | v) = (count(v w) + PULL * P(w)) / (count(v) + PULL)

so the failure arc of ``v`` weighs PULL / (count(v) + PULL), and P(w | v) sums to one.

The whole automaton grows with the corpus and fits on no machine, so each block of documents
gets the part it can reach. Blocks first report which words and pairs they hold, each with
its own training count. Counts are added up in shards by hash, and a shard answers only where
the total differs from what the block already knows. Every n-gram is counted; none is cut.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.idranges import id_range
from skyledger.llm.words import blocks, mix, word_hashes
from skyledger.sources.workspace import shared_dir

#: How many observations the word's own frequency counts for.
PULL = 200.0
#: Bytes of text whose n-grams one shard counts, and of one block of documents.
SHARD_BYTES, BLOCK_BYTES = 10_000_000, 8_000_000
#: Tokens a task gathers before it reports them.
HELD_TOKENS = 6_000_000

_LOW = np.uint64(2**40 - 1)
_START, _END = mix(np.array([11, 13], np.uint64))

_REPORT = "shard long, size int, block long, keys binary, counts binary"
_ANSWER = "block long, size int, shard long, keys binary, counts binary, tokens long, different long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where each text begins."""
    words, first = word_hashes(texts)
    return np.insert(words, first[1:], _END), first[:-1] + np.arange(len(texts))


def _keys(tokens: np.ndarray, first: np.ndarray, shards: int) -> list[np.ndarray]:
    """Keys of the words and of the pairs ending in them: a shard above 40 bits of hash."""
    before = np.concatenate([[_START], tokens[:-1]]).astype(np.uint64)
    before[first] = _START
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return [((h >> np.uint64(40)) % np.uint64(shards) << np.uint64(40)) | (h & _LOW) for h in (tokens, pairs)]


def _pack(keys: np.ndarray) -> bytes:
    """Ascending keys of one shard: as 32-bit steps where those suffice, else as 40-bit numbers."""
    low = keys & _LOW
    steps = np.diff(low, prepend=np.uint64(0))
    if steps.max() < 2**32:
        return b"s" + steps.astype("<u4").tobytes()
    return b"n" + low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(data: bytes, shard: int) -> np.ndarray:
    if data[:1] == b"s":
        low = np.cumsum(np.frombuffer(data, "<u4", offset=1), dtype=np.uint64)
    else:
        wide = np.zeros((len(data) // 5, 8), np.uint8)
        wide[:, :5] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, 5)
        low = wide.view("<u8").reshape(-1)
    return low | np.uint64(shard << 40)


def _packed(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Keys with their counts, small counts apart from large ones, as they take less room."""
    small = counts < 256
    for part, kind in ((small, "<u1"), (~small, "<u8")):
        if part.any():
            yield _pack(keys[part]), counts[part].astype(kind).tobytes()


def _counts_of(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, "<u1" if len(data) == n else "<u8").astype(np.int64)


def _count(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their training counts, and each key's place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place[trained], minlength=len(distinct)), place


def _report(shards: int, size: int):
    def out(held: dict) -> Iterator[pa.RecordBatch]:
        for block, parts in held.items():
            distinct, counts, _ = _count(*(np.concatenate(x) for x in zip(*parts)))
            cuts = np.searchsorted(distinct, np.arange(shards + 1, dtype=np.uint64) << np.uint64(40))
            rows = [
                (shard, size, block, *packed)
                for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                for packed in _packed(distinct[a:b], counts[a:b])
            ]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["shard", "size", "block", "keys", "counts"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = defaultdict(list), 0
        for batch in batches:
            block = batch.column("block").to_numpy(zero_copy_only=False)
            trained = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            for at, texts in blocks(batch.column("text")):
                tokens, first = _tokens(texts)
                lengths = np.diff(np.append(first, len(tokens)))
                of, use = (np.repeat(x[at : at + len(texts)], lengths) for x in (block, trained))
                keys = _keys(tokens, first, shards)[size - 1]
                for b in np.unique(of):
                    held[b].append((keys[of == b], use[of == b]))
                n += len(tokens)
                if n > HELD_TOKENS:
                    yield from out(held)
                    held, n = defaultdict(list), 0
        yield from out(held)

    return run


def _total(shard: pa.Table) -> pa.Table:
    """Adds up one shard's counts of one n-gram size and answers each report."""
    number, size = shard["shard"][0].as_py(), shard["size"][0].as_py()
    keys = [_unpack(x, number) for x in shard["keys"].to_pylist()]
    own = [_counts_of(x, len(k)) for x, k in zip(shard["counts"].to_pylist(), keys)]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate(own), minlength=len(distinct)).astype(np.int64)
    rows, at = [(None, size, number, b"", b"", int(totals.sum()), int((totals > 0).sum()))], 0
    for block, k, c in zip(shard["block"].to_pylist(), keys, own):
        found = totals[place[at : at + len(k)]]
        at += len(k)
        new = found != c
        rows += [(block, size, number, *packed, None, None) for packed in _packed(k[new], found[new])]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    names = ["block", "size", "shard", "keys", "counts", "tokens", "different"]
    return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def _score(shards: int, all_tokens: int, different: int, pull: float):
    names = [x.split()[0] for x in _SCORES.split(", ")]

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.Table.from_arrays([pa.array([], k) for k in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], names=names)
        parts = [_tokens(texts) for _, texts in blocks(docs["text"])]
        tokens = np.concatenate([t for t, _ in parts])
        starts = np.concatenate([[0], np.cumsum([len(t) for t, _ in parts])])
        first = np.concatenate([f + s for (_, f), s in zip(parts, starts)])
        held_out = docs["held_out"].to_numpy()
        trained = np.repeat(~held_out, np.diff(np.append(first, len(tokens))))
        counts = []
        for size, keys in enumerate(_keys(tokens, first, shards), 1):
            distinct, own, place = _count(keys, trained)
            for s, n, k, c in zip(*(answers[x].to_pylist() for x in ("shard", "size", "keys", "counts"))):
                if n == size:
                    known = _unpack(k, s)
                    own[np.searchsorted(distinct, known)] = _counts_of(c, len(known))
            counts.append(own[place])
        word, pair = counts
        # Every text begins in the same state, entered once for each text: as often as texts end.
        state = np.concatenate([[0], word[:-1]])
        state[first] = word[first[1] - 1 if len(first) > 1 else -1]
        alone = (word + 0.5) / (all_tokens + 0.5 * (different + 1))
        arc = np.log10((pair + pull * alone) / (state + pull))
        fail = np.log10(pull / (state + pull)) + np.log10(alone)
        step = np.where(pair > 0, arc, fail)
        sums = [np.add.reduceat(x, first) for x in ((word > 0).astype(np.int64), np.log10(alone), step)]
        lengths = np.diff(np.append(first, len(tokens)))
        return pa.Table.from_arrays([docs["doc_id"], docs["held_out"], pa.array(lengths), *map(pa.array, sums)], names=names)

    return run


def score_texts(docs: DataFrame, pull: float = PULL) -> DataFrame:
    """Scores of all texts under a model of those that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``held_out`` (null: false). Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 by word frequency alone) and ``score``
    (log10 by the automaton). A null or blank text is its end alone.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out")
    )
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = 1 + size // SHARD_BYTES
    docs = docs.withColumn("block", id_range(docs, max(1, rows * BLOCK_BYTES // max(size, 1))))

    def answers(size: int) -> DataFrame:
        reports = docs.mapInArrow(_report(shards, size), _REPORT)
        return reports.groupBy("shard", "size").applyInArrow(_total, _ANSWER)

    words, pairs = answers(1).checkpoint(), answers(2)
    tokens, different = (
        words.where("block is null")
        .agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0)))
        .first()
    )
    scored = (
        docs.groupBy("block")
        .cogroup(words.unionByName(pairs).where("block is not null").groupBy("block"))
        .applyInArrow(_score(shards, tokens, different, pull), _SCORES)
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def run_score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a fifth, by the checksum of the id, is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1))
