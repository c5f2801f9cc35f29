"""Near-duplicate join on word shingles: size-banded tiles with hashed bitmaps.

Two documents link when their sets of five-word shingles have a Jaccard likeness of 0.8 or
more. Comparing all documents with all others is out of reach, so the join narrows in steps:

1. Documents with the same shingle set become one class; only its smallest id goes on.
2. Each class gets 32 keys of four min-hashes. Linked classes share a key unless all 32 miss,
   which for a link of exactly 0.8 happens about once in 20 million and for closer ones less.
3. Every class is first compared with the smallest class it shares a key with. That joins
   large groups of near copies in one linear pass.
4. Classes that still share a key but no group meet in tiles: one key, one band of set sizes,
   and where many classes share both, one pair of blocks. Inside a tile each class carries a
   bitmap of its hashed shingles. Bits that only one side has bound the overlap from above,
   so almost all pairs end there without their sets being fetched.
5. Pairs that may link are decided on the full sorted shingle arrays.

Steps 3 and 4 leave out only pairs already in one group, so the groups are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import blocks, mix, shingle_arrays
from skyledger.operators.graph import connected_components
from skyledger.sources.workspace import shared_dir

BANDS, ROWS = 32, 4
BITMAP_BITS = 1024
#: Sizes of linked sets differ by a quarter at most, so they lie in one band or in neighbours.
BAND_WIDTH = 1.26
TILE_ROWS = 4096
#: A list of ids up to this long (16 bytes each) is sent to every task instead of shuffling texts.
BROADCAST_IDS = 2_000_000

_rng = np.random.default_rng(20)
_MULTIPLY = (_rng.integers(0, 2**31, BANDS * ROWS, np.int64) * 2 + 1).astype(np.uint32)
_ADD = _rng.integers(0, 2**32, BANDS * ROWS, np.int64).astype(np.uint32)
_BAND_SALT = _rng.integers(0, 2**63, (BANDS, ROWS + 1), np.int64).astype(np.uint64)

_SKETCH = "doc_id long, n_shingles long, set_hash binary, bitmap binary, keys array<long>"
_SETS = "node long, shingles array<long>"
_PAIRS = "a long, b long"


def _keys(shingles: np.ndarray) -> np.ndarray:
    """The band keys of a non-empty set."""
    x = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(x), 8192):
        part = x[at : at + 8192]
        np.minimum(lowest, (part * _MULTIPLY[:, None] + _ADD[:, None]).min(axis=1), out=lowest)
    mixed = mix(lowest.reshape(BANDS, ROWS).astype(np.uint64) * (_BAND_SALT[:, :ROWS] | np.uint64(1)))
    return mix(mixed.sum(axis=1, dtype=np.uint64) + _BAND_SALT[:, ROWS]).view(np.int64)


def _bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITMAP_BITS, bool)
    bits[(shingles % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for at, texts in blocks(batch.column(1)):
            rows = []
            for doc_id, found in zip(ids.slice(at, len(texts)).to_pylist(), shingle_arrays(texts)):
                found = np.unique(found)
                keyed = len(found) > 0
                digest = blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), digest, _bitmap(found), _keys(found) if keyed else []))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in list(zip(*rows))[:4]] + [pa.array([r[4] for r in rows], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "bitmap", "keys"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in blocks(batch.column(1)):
            sets = [np.unique(s.view(np.int64)) for s in shingle_arrays(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), pa.array(sets, pa.list_(pa.int64()))],
                names=["node", "shingles"],
            )


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays without repeats share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a)) if len(b) else 0


def _lists(column: pa.Array) -> list[np.ndarray]:
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _linked(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_lists(batch.column(2)), _lists(batch.column(3))):
                both = overlap(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return check


def _tile_pairs(part: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one tile that sizes and bitmaps don't rule out."""
    a, b = [], []
    bits, sizes = part["bits"], part["n_shingles"]
    own, guest, group = part["own"], part["guest"], part["component"]
    split = part["block_a"][0] != part["block_b"][0]
    order = np.argsort(sizes, kind="stable")
    sorted_sizes = sizes[order]
    for k in range(len(order) - 1):
        i = order[k]
        to = np.searchsorted(sorted_sizes, sizes[i] * 100 // percent, "right")
        j = order[k + 1 : to]
        j = j[(group[j] != group[i]) & ~(guest[j] & guest[i])]
        if split:
            j = j[own[j] != own[i]]
        if len(j):
            missing = np.bitwise_count(bits[i] & ~bits[j]).sum(axis=1, dtype=np.int64)
            surplus = np.bitwise_count(bits[j] & ~bits[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[i] - missing, sizes[j] - surplus)
            j = j[100 * most >= percent * (sizes[i] + sizes[j] - most)]
            a.append(np.full(len(j), part["node"][i]))
            b.append(part["node"][j])
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = np.concatenate(a), np.concatenate(b)
    return np.minimum(a, b), np.maximum(a, b)


def _tiles(percent: int):
    """Reads rows sorted by tile and yields candidate pairs; holds one tile at a time."""
    tile = ["key", "band", "block_a", "block_b"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: dict[str, np.ndarray] = {}

        def out(part: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
            a, b = _tile_pairs(part, percent)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            now = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names if c != "bitmap"}
            now["bits"] = np.array([np.frombuffer(x, np.uint64) for x in batch.column("bitmap").to_pylist()])
            now = {c: np.concatenate([rest[c], now[c]]) if rest else now[c] for c in now}
            new = np.any([now[c][1:] != now[c][:-1] for c in tile], axis=0)
            cuts = [0, *(np.flatnonzero(new) + 1)]
            for x, y in zip(cuts[:-1], cuts[1:]):
                if y - x > 1:
                    yield from out({c: v[x:y] for c, v in now.items()})
            rest = {c: v[cuts[-1] :] for c, v in now.items()}
        if rest and len(rest["node"]) > 1:
            yield from out(rest)

    return pairs


def _share_a_key(sketches: DataFrame) -> DataFrame:
    """(key, node, hub) for keys that at least two classes have; hub is the smallest of them."""
    rows = sketches.select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"))
    shared = rows.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("_last"))
    return rows.join(shared.where("hub < _last").drop("_last"), "key")


def _tile_rows(rows: DataFrame) -> DataFrame:
    """Each row once for every tile of its key in which it can meet a class it may link with."""
    band = F.floor(F.log("n_shingles") / F.log(F.lit(BAND_WIDTH))).cast("int")
    rows = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_up")).select(
        "*", (band + F.col("_up")).alias("band"), (F.col("_up") == 1).alias("guest")
    )
    crowd = rows.groupBy("key", "band").agg(
        F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("_blocks"), F.count_if(~F.col("guest")).alias("_own")
    )
    rows = rows.join(crowd.where("_own > 0"), ["key", "band"]).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    )
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return rows.select(
        "key",
        "band",
        F.least("own", "_other").alias("block_a"),
        F.greatest("own", "_other").alias("block_b"),
        "own",
        "guest",
        "node",
        "component",
        "n_shingles",
        "bitmap",
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents joined by links of at least ``percent`` percent Jaccard likeness.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its shingle set) and
    ``component_id`` (the smallest ``doc_id`` of its group). A null, empty or blank text has
    no shingles and is alone in its group. An empty table gives no rows. ``percent`` is 80 to
    100: keys and size bands are made for that, and would miss looser links.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be 80 to 100, not {percent}")
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = docs.mapInArrow(_sketch, _SKETCH).checkpoint()
    classes = (
        sketches.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("node")).checkpoint()
    )
    firsts = sketches.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    shared = _share_a_key(firsts).checkpoint()

    involved = shared.select(F.col("node").alias("doc_id")).distinct()
    if involved.count() <= BROADCAST_IDS:
        involved = F.broadcast(involved)
    sets = docs.join(involved, "doc_id", "left_semi").mapInArrow(_shingle_sets, _SETS).checkpoint()

    def decide(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_x"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_y"))
        both = pairs.join(right, "b").join(left, "a").select("a", "b", "_x", "_y")
        return both.mapInArrow(_linked(percent), _PAIRS).select(F.col("a").alias("src"), F.col("b").alias("dst"))

    nodes = involved.select(F.col("doc_id").alias("node"))
    stars = shared.groupBy("node").agg(F.min("hub").alias("a")).where("a < node").select("a", F.col("node").alias("b"))
    links = decide(stars).checkpoint()
    groups = connected_components(nodes, links).select("node", "component").checkpoint()

    open_rows = shared.join(groups, "node")
    split = open_rows.groupBy("key").agg(F.min("component").alias("_c"), F.max("component").alias("_d"))
    open_rows = open_rows.join(split.where("_c < _d").select("key"), "key", "left_semi").join(
        firsts.select(F.col("doc_id").alias("node"), "n_shingles", "bitmap"), "node"
    )
    tile = ["key", "band", "block_a", "block_b"]
    more = (
        _tile_rows(open_rows)
        .repartition(*tile)
        .sortWithinPartitions(*tile)
        .mapInArrow(_tiles(percent), _PAIRS)
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    more_links = decide(more).checkpoint()
    if not more_links.isEmpty():
        groups = connected_components(nodes, links.unionByName(more_links)).select("node", "component")

    members = (
        classes.join(groups, "node", "left")
        .select("set_hash", F.coalesce("component", "node").alias("component_id"))
    )
    return sketches.select("doc_id", "n_shingles", "set_hash").join(members, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
