"""Count byte-level BPE tokens without producing them.

A text is cut by the tokenizer's split pattern. Each piece starts as one symbol per byte, held in
a linked list, with a heap of its adjacent pairs that the vocabulary can merge. The pair of lowest
rank is merged again and again; the piece has as many tokens as it had bytes, less the merges. No
token id is ever looked up or stored for a text. Counts of pieces met lately are remembered.

Null and empty texts have no tokens. Repeated rows are counted each time, a text of any length is
read whole, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import blocks

#: Tokens that one training document may have.
LIMIT = 1024
#: Pieces whose counts a worker remembers; it starts anew when there are more.
KNOWN_PIECES = 250_000

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_HALF = (1 << 32) - 1


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PieceCounts(dict):
    """Token counts of pieces by their text, worked out when first asked for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        self.path, ids = path, file["model"]["vocab"]
        self.first = [ids[letter] for letter in byte_letters()]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(file["model"]["merges"]):
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        special = [regex.escape(t["content"]) for t in file.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        count = self[piece] = self.symbols_left(piece.encode())
        return count

    def symbols_left(self, piece: bytes) -> int:
        """Symbols of a piece after all merges, lowest rank first, leftmost first among equals."""
        ranks, merged, n = self.ranks, self.merged, len(piece)
        ids = [self.first[b] for b in piece]
        pairs = ((ranks.get(ids[i] << 32 | ids[i + 1]), i) for i in range(n - 1))
        heap = [rank << 32 | i for rank, i in pairs if rank is not None]
        if not heap:
            return n
        heapify(heap)
        after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        while heap:
            top = heappop(heap)
            i, new = top & _HALF, merged[top >> 32]
            j = after[i]
            if ids[i] < 0 or j >= n:
                continue
            rank = ranks.get(ids[i] << 32 | ids[j])
            if rank is None or merged[rank] != new:
                continue  # one of the two has been merged with another neighbour since
            ids[i], ids[j], k = new, -1, after[j]
            after[i] = k
            left -= 1
            if k < n:
                before[k] = i
                rank = ranks.get(new << 32 | ids[k])
                if rank is not None:
                    heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = ranks.get(ids[h] << 32 | new)
                if rank is not None:
                    heappush(heap, rank << 32 | h)
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text. A special token's string in it counts as that one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, SPLIT.findall(part))) for part in parts)


_loaded: list[PieceCounts] = []


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not _loaded or _loaded[0].path != path:
            _loaded[:] = [PieceCounts(path)]
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                counts = [_loaded[0].count(text.as_py()) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), batch.column(2).slice(at, len(texts)), pa.array(counts, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    return run


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row of ``docs`` (``doc_id``, ``text``).

    ``path`` is a byte-level BPE tokenizer file that every executor can read; special tokens are
    not added.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return rows.mapInArrow(_count(path), "doc_id long, n_bytes long, n_tokens long")


def run_count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, and which exceed a training document's limit."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
