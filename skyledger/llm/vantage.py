"""Nearest vectors by inner product, with vantage-point trees on shards of the table.

One more coordinate makes all vectors equally long, so that the largest inner product is the
smallest distance and the triangle inequality holds. Each shard holds a tree: a vantage
point, the half of the vectors nearer to it than the median, and the rest. A search skips a
half when the query's distance to the dividing sphere is more than ``factor`` times its
distance to the worst neighbour found so far. At 1 nothing near can be missed and the search
is exact; smaller factors skip more. Queries go down a tree together, as blocks of matrices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.workspace import shared_dir

NEIGHBOURS = 20
FACTOR = 0.9
LEAF = 256
#: Points looked up beyond those asked for, since a tree takes nearly equal distances for equal.
SPARE = 8
#: A shard's vectors and a block's queries at most, so that a task's matrices stay small.
SHARD_ROWS, BLOCK_ROWS = 65_536, 16_384
LEAST_SHARD_ROWS = 2_048

_FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """A tree over the rows of ``points``, all of one length.

    Distances that differ by less than rounding can explain count as equal, and of equally near
    points the one in the earlier row is nearer. A place in this order is one whole number: the
    squared distance in steps of ``grain``, then the row.
    """

    def __init__(self, points: np.ndarray, seed: int = 7):
        self.points, self.rng = points, np.random.default_rng(seed)
        self.grain = (float((points * points).sum(axis=1).max(initial=0)) or 1.0) * 2.0**-30
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        centre = self.points[self.rng.choice(rows)]
        away = np.sqrt(_squares(centre[None], self.points[rows])[0])
        radius = float(np.median(away))
        near = away <= radius
        if near.all():
            return rows
        return centre, radius, self._build(rows[near]), self._build(rows[~near])

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> np.ndarray:
        """For each query the rows of its ``k`` nearest points in any order, -1 where there are fewer."""
        none, size = np.iinfo(np.int64).max, len(self.points)
        best = np.full((len(queries), k), none)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                steps = np.rint(_squares(queries[who], self.points[node]) / self.grain).astype(np.int64)
                places = np.hstack([best[who], steps * size + node])
                best[who] = np.partition(places, k - 1, axis=1)[:, :k]
                return
            centre, radius, near, far = node
            gap = np.sqrt(_squares(queries[who], centre[None])[:, 0]) - radius
            visit(near, who[gap <= 0])
            visit(far, who[gap > 0])
            worst = best[who].max(axis=1)
            reach = np.where(worst == none, np.inf, np.sqrt((worst // size + 1) * self.grain))
            open_ = np.abs(gap) <= factor * reach + np.sqrt(self.grain) * 1e-2
            visit(far, who[open_ & (gap <= 0)])
            visit(near, who[open_ & (gap > 0)])

        visit(self.root, np.arange(len(queries)))
        return np.where(best == none, -1, best % max(size, 1))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and of ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0)


def _search(longest: float, k: int, factor: float):
    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("vec_id")
        all_, ids = np.stack(shard["embedding"]).astype(np.float64), shard["vec_id"].to_numpy()
        # Equal vectors are one point of the tree; its ids are spread out again, smallest first.
        # Points are in order of their smallest id, which settles ties within the tree.
        _, first, of = np.unique(all_, axis=0, return_index=True, return_inverse=True)
        by_id = np.argsort(first)
        of = np.argsort(by_id)[of.reshape(-1)]
        members = np.argsort(of, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(of))])
        points = all_[first[by_id]]
        extra = np.sqrt(np.maximum(longest**2 - (points * points).sum(axis=1), 0))
        tree = VantageTree(np.hstack([points, extra[:, None]]))
        asked = np.stack(queries["embedding"]).astype(np.float64)
        # One more than asked for, as a query may find itself, and some to be put in order by exact scores.
        found = tree.search(np.hstack([asked, np.zeros((len(asked), 1))]), min(k + 1 + SPARE, len(points)), factor)
        out = []
        for query_id, vector, rows in zip(queries["vec_id"], asked, found):
            rows = rows[rows >= 0]
            scores = (points[rows] * vector).sum(axis=1)
            counts = starts[rows + 1] - starts[rows]
            near = ids[members[np.concatenate([np.arange(starts[r], starts[r + 1]) for r in rows])]]
            scores = np.repeat(scores, counts)
            near, scores = near[near != query_id], scores[near != query_id]
            top = np.lexsort([near, -scores])[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": near[top], "score": scores[top]}))
        return pd.concat(out)

    return run


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` finite components, not all zero."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(v) == dimensions) & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """Each query's ``k`` nearest other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``. Nearness is the inner product in
    double precision, ties going to the smaller id. Vectors that are null, zero, of another
    length than most or hold null or non-finite components take no part.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    usual = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("d")).count()
    usual = usual.orderBy(F.desc("count"), "d").first()
    vectors = vectors.where(usable("embedding", usual["d"] if usual else 0))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, asked, longest = vectors.agg(F.count(F.lit(1)), F.count_if(is_query), F.sqrt(F.max(square))).first()
    shards = max(-(-n // SHARD_ROWS), min(spark.sparkContext.defaultParallelism * 2, n // LEAST_SHARD_ROWS), 1)
    blocks = max(1, -(-asked // BLOCK_ROWS))

    # Of many equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = vectors.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1).drop("_copy")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = vectors.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (
        rows.groupBy("shard", "block")
        .cogroup(queries.groupBy("shard", "block"))
        .applyInPandas(_search(longest or 0.0, k, factor), _FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def run_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector among the whole ``embeddings`` table."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
