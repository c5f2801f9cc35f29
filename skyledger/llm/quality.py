"""Score documents for quality with a small byte-level convolutional network.

Each byte becomes one of a few character classes. Learned filters pass over overlapping
chunks of 32 bytes that together cover the whole document; each filter keeps its strongest
response, and those are combined into one probability. The chunks are wide enough to see
layout, repetition and symbol noise, and character classes carry over between languages.

The network is trained with numpy on a bounded sample of labelled documents. Scoring runs
in the tasks that read the documents and moves no data between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyledger.llm.words import blocks

CHUNK = 32
STEP = 2
FILTERS = 32
#: Labelled documents of each class used for training, each with its whole text.
SAMPLE_PER_CLASS = 700
#: Bytes of text that the filters pass over at a time; they need about 50 times as much memory.
PIECE_BYTES = 1 << 18
EPOCHS = 12
ACCEPT = 0.7


def _classes() -> np.ndarray:
    """Character class of each byte as 0/1 planes; byte 0 (padding) is in none."""
    groups = [b" \t\r", b"\n", b"aeiouy", b"bcdfghjklmnpqrstvwxz", bytes(range(65, 91)), b"0123456789", b".,;:'\"-?()"]
    planes = np.zeros((256, 9), np.float32)
    for i, group in enumerate(groups):
        planes[list(group), i] = 1
    planes[128:, 8] = 1
    planes[1:, 7] = planes[1:].sum(axis=1) == 0
    return planes


PLANES = _classes()


def _groups(texts: list[bytes]) -> Iterator[list[tuple[int, bytes, bool]]]:
    """(text number, bytes, whether the text ends there) of all texts, in groups of ``PIECE_BYTES``.

    A longer text comes in pieces that overlap by a chunk, so that every chunk is whole in one.
    """
    group, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - CHUNK), PIECE_BYTES - CHUNK):
            piece = text[at : at + PIECE_BYTES]
            if group and size + len(piece) > PIECE_BYTES:
                yield group
                group, size = [], 0
            group.append((i, piece, at + PIECE_BYTES >= len(text)))
            size += len(piece)
    if group:
        yield group


def _lay_out(group: list[tuple[int, bytes, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces' bytes, each padded to whole chunks and one more, and each one's first and last row
    (excluded) in which a chunk may start."""
    rows = np.array([max(1, -(-len(t) // CHUNK)) + 1 for _, t, _ in group])
    data = b"".join(t.ljust(r * CHUNK, b"\0") for (_, t, _), r in zip(group, rows)) + b"\0" * CHUNK
    first = np.concatenate([[0], np.cumsum(rows)])
    # The last row is padding. Where a text goes on, the next piece has the row before that, too.
    return np.frombuffer(data, np.uint8), first[:-1], first[1:] - np.array([1 if ends else 2 for *_, ends in group])


def _responses(data: np.ndarray, filters: np.ndarray) -> Iterator[np.ndarray]:
    """Responses (chunk row, filter) at every start position, one offset within a chunk at a time."""
    flat = PLANES[data].reshape(-1)
    width, rows = CHUNK * PLANES.shape[1], len(data) // CHUNK - 1
    for at in range(0, CHUNK, STEP):
        start = at * PLANES.shape[1]
        yield flat[start : start + rows * width].reshape(rows, width) @ filters


class Network:
    """Filters with max-pooling and a linear output; ``weights`` are four arrays."""

    def __init__(self, weights: tuple[np.ndarray, ...]):
        self.filters, self.bias, self.out, self.base = weights

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Each filter's strongest response in each text."""
        best = np.full((len(texts), self.filters.shape[1]), -np.inf, np.float32)
        for group in _groups(texts):
            data, first, last = _lay_out(group)
            edges, of = np.stack([first, last], axis=1).reshape(-1), [i for i, *_ in group]
            for found in _responses(data, self.filters):
                np.maximum.at(best, of, np.maximum.reduceat(found, edges, axis=0)[::2])
        return best

    def scores(self, texts: list[bytes]) -> np.ndarray:
        raised = np.maximum(self.pooled(texts) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(raised @ self.out + self.base, -30, 30).astype(np.float64)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> Network:
    """Fit the network by Adam on the log loss; the gradient follows each filter's best chunk."""
    rng = np.random.default_rng(seed)
    width = CHUNK * PLANES.shape[1]
    w = [
        rng.normal(0, CHUNK**-0.5, (width, FILTERS)).astype(np.float32),
        np.full(FILTERS, -1.0, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    m, v, t = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w], 0
    for epoch in range(epochs):
        rate = 0.01 * 0.5 * (1 + np.cos(np.pi * epoch / epochs)) + 1e-4
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            top = np.full((len(batch), FILTERS), -np.inf, np.float32)
            chunks = np.zeros((len(batch), FILTERS, CHUNK), np.uint8)
            for group in _groups([texts[i] for i in batch]):
                data, first, last = _lay_out(group)
                found = np.stack(list(_responses(data, w[0])))
                for (i, *_), a, b in zip(group, first, last):
                    part = found[:, a:b].reshape(-1, FILTERS)
                    best = part.argmax(axis=0)
                    value = part[best, np.arange(FILTERS)]
                    starts = (best % (b - a) + a) * CHUNK + best // (b - a) * STEP
                    better = value > top[i]
                    top[i, better] = value[better]
                    chunks[i, better] = data[starts[better, None] + np.arange(CHUNK)]
            raised = np.maximum(top + w[1], 0)
            p = 1 / (1 + np.exp(-np.clip(raised @ w[2] + w[3], -30, 30)))
            error = ((p - labels[batch]) / len(batch)).astype(np.float32)
            back = error[:, None] * w[2] * (raised > 0)
            grads = [np.einsum("df,dfw->wf", back, PLANES[chunks].reshape(len(batch), FILTERS, width)), back.sum(axis=0), raised.T @ error, error.sum(keepdims=True)]
            t += 1
            for i, g in enumerate(grads):
                g = g + 1e-4 * w[i]
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.999 * v[i] + 0.001 * g * g
                w[i] = w[i] - rate * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
    return Network(tuple(x.astype(np.float32) for x in w))


def held_out() -> Column:
    """Documents kept out of training: a quarter, chosen by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Network:
    """Train on up to ``SAMPLE_PER_CLASS`` labelled documents of each class, none held out.

    ``labels`` has ``doc_id`` and the 0/1 ``label`` column. The sample is the same on every
    run: the lowest seeded hashes. The classes' true shares then set the output's base, as the
    sample holds about as many of either. Without labelled documents every score is 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("_label"))
    picked = [
        known.where(F.col("_label") == k).orderBy(F.xxhash64(F.lit(5), "doc_id")).limit(SAMPLE_PER_CLASS) for k in (0, 1)
    ]
    rows = (
        docs.select("doc_id", F.col("text").cast("string").alias("_text"))
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .select("doc_id", "_text", "_label")
        .collect()
    )
    rows = sorted(rows, key=lambda r: r["doc_id"])
    if not rows:
        return Network((np.zeros((CHUNK * PLANES.shape[1], 1), np.float32), *(np.zeros(1, np.float32) for _ in range(3))))
    truth = np.array([r["_label"] for r in rows], np.float32)
    network = train([(r["_text"] or "").encode() for r in rows], truth)
    all_of = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    if len(all_of) == 2 and 0 < truth.sum() < len(truth):
        network.base = network.base + np.log(all_of[1] / all_of[0]) - np.log(truth.sum() / (len(truth) - truth.sum()))
    return network


def _score(network: Network, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for _, texts in blocks(batch.column(text_at)):
                found.append(network.scores([t.encode() for t in texts.to_pylist()]))
            yield batch.append_column("score", pa.array(np.concatenate(found)))

    return run


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better) from the whole ``text`` alone.

    A null text scores as an empty one. An existing ``score`` column is replaced.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema, StructField("score", DoubleType())])
    return docs.mapInArrow(_score(network, docs.columns.index("text")), schema)


def run_score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    network = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
