"""Whiten embeddings: rotate them to their principal components and scale each to unit variance.

Tasks add up the covariance of the distinct vectors, centred before multiplying; only its square
matrix, whose size depends on the number of dimensions alone, reaches the driver. There its
eigenvectors are found in single precision and then corrected by the iteration of Ogita and Aishima,
which needs nothing but matrix products in higher precision and doubles the number of right digits each
time. It can't turn eigenvectors whose eigenvalues are nearly equal against each other; these are
separated by solving the small problem that they span.

Vectors that are null, hold null or non-finite entries or have another length than most take no part.
Repeated vectors count once for the fit and are all whitened. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.workspace import new_run_dir

COMPONENTS = 4
#: Steps per unit that the query's vectors are rounded down to.
STEPS = 256
#: Eigenvalues are solved together when closer than so many times what still couples the vectors.
CLUSTER = 100


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors of a symmetric matrix, from approximate eigenvectors."""
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    one, size = np.eye(len(a), dtype=np.longdouble), np.sqrt((a * a).sum())
    tiny = np.finfo(np.longdouble).eps * len(a)
    for _ in range(rounds):
        x = x + x @ (one - x.T @ x) / 2
        s = x.T @ a @ x
        values = np.diag(s)
        spread = s - np.diag(values)
        # Eigenvalues closer than this can't be told apart well enough for the step below.
        close = CLUSTER * (np.sqrt((spread * spread).sum()) + tiny * size)
        order = np.argsort(values)
        cluster = np.empty(len(a), int)
        cluster[order] = np.concatenate([[0], np.cumsum(np.diff(values[order]) > close)])
        for c in np.flatnonzero(np.bincount(cluster) > 1):
            part = x[:, cluster == c]
            small = part.T @ a @ part - values[cluster == c].mean() * np.eye(part.shape[1])
            x[:, cluster == c] = part @ np.linalg.eigh((small + small.T).astype(float) / 2)[1]
        off, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(off))
        same = cluster[:, None] == cluster
        step = np.where(same, off / 2, (s + values * off) / np.where(same, 1, values - values[:, None]))
        x = x + x @ step
    x = x + x @ (one - x.T @ x) / 2
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


@dataclass(frozen=True)
class Whitening:
    """What a fit found: number of distinct vectors, their sums, and the components in falling order."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray  # one column for each component
    identity_error: float  # largest difference of the whitened vectors' covariance from the identity

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance; NaN where there is none at all."""
        total = self.values.sum()
        return self.values / total if total > 0 else np.full(len(self.values), np.nan)

    def projection(self, k: int) -> np.ndarray:
        """Directions of the first ``k`` components over their standard deviations; NaN where
        the vectors don't vary."""
        varies = self.values[:k] > max(self.values.max(), 0) * len(self.values) * np.finfo(float).eps
        return self.directions[:, :k] / np.sqrt(np.where(varies, self.values[:k], np.nan))


def _rows(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(float)


def _totals(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)``, an array of fixed size, over all rows; tasks add up their own first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_rows(batch.column(0), dimensions)).ravel() for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "total"])

    sums = vectors.select("embedding").mapInArrow(add, "i long, total double").groupBy("i").agg(F.sum("total").alias("total"))
    return np.array([r["total"] for r in sorted(sums.collect())])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as double) of the vectors that take part."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usual = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("embedding") == (usual["d"] if usual else 0))


def fit_whitening(vectors: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of ``usable`` rows; None without any.

    The distinct vectors are stored once in the shared folder and read for each total.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    vectors.select("embedding").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    first = distinct.first()
    if first is None:
        return None
    d, n = len(first["embedding"]), distinct.count()
    sums = _totals(distinct, d, lambda x: x.sum(axis=0))
    mean = sums / n

    def squares(projection: np.ndarray | None) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean if projection is None else (x - mean) @ projection
            return centred.T @ centred

        return _totals(distinct, d, part) / n

    covariance = squares(None).reshape(d, d)
    rough = np.linalg.eigh((covariance / max(np.abs(covariance).max(), 1e-300)).astype(np.float32))[1]
    values, directions = refine_eigenvectors(covariance, rough)
    fit = Whitening(n, sums, values, directions, 0.0)
    projection = fit.projection(k)
    projection = projection[:, ~np.isnan(projection[0])]
    made = projection.shape[1]
    error = np.abs(squares(projection).reshape(made, made) - np.eye(made)).max() if made else 0.0
    return Whitening(n, sums, values, directions, float(error))


def whiten(vectors: DataFrame, fit: Whitening, k: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``embedding`` and its first ``k`` components (``whitened``) of ``usable`` rows.

    A component along which the fitted vectors don't vary is NULL.
    """
    mean, projection = fit.sums / fit.n, fit.projection(k)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (_rows(batch.column(1), len(mean)) - mean) @ projection
            flat = pa.array(out.ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * projection.shape[1], flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["vec_id", "embedding", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        project, "vec_id long, embedding array<double>, whitened array<double>"
    )


def run_whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first components of the whole ``embeddings`` table, its vectors rounded down to 1/256.

    One row for each vector and component, with the vector's squared distance from the mean
    (``deviation``, times n squared, exact; NULL where a long can't hold it).
    """
    rows = usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    rows = rows.withColumn("embedding", F.transform("embedding", lambda c: F.floor(c * STEPS).cast("double")))
    fit = fit_whitening(rows)
    if fit is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    sums = F.lit([int(s) for s in fit.sums]).cast("array<long>")
    away = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(fit.n).cast("long"), x.cast("long")), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.lit([None if np.isnan(e) else float(e) for e in fit.explained[:COMPONENTS]]).cast("array<double>")
    return (
        whiten(rows, fit)
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("_at", "whitened"))
        .select(
            "vec_id",
            (F.col("_at") + 1).cast("int").alias("component"),
            F.lit(fit.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("_at")].alias("explained"),
            F.lit(fit.identity_error).alias("identity_error"),
        )
    )
