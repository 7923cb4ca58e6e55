"""Whitening of vectors of whole numbers: uncorrelated components of unit variance.

1. Spark sums the vectors, which is exact for whole numbers, then adds up the
   scatter of the centred vectors, one matrix per partition.
2. The driver factors the covariance, whose size depends on the vectors'
   length alone, by pivoted Cholesky.  One-sided Jacobi rotates the columns of
   the triangular factor until they are orthogonal: their squared norms are
   the eigenvalues, and the normalised columns the components.  Working on the
   factor keeps small eigenvalues accurate.
3. Every vector is projected in Spark, and the covariance of the projections
   is measured over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_WAYS = 64  # partial matrices are added up in two steps, so that no task gets those of all partitions
LEAST_VARIANCE = 1e-11  # share of the total variance below which rounding decides
LARGEST_LONG = 2.0 ** 63


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor ``a`` (dimensions x rank) with ``a @ a.T == matrix``; triangular but for the order of its rows."""
    left, columns = np.diag(matrix).copy(), []
    least = LEAST_VARIANCE * left.sum()
    while len(columns) < len(left) and left.max() > least:
        pivot = int(left.argmax())
        done = np.array(columns).reshape(len(columns), len(left))
        column = (matrix[pivot] - done[:, pivot] @ done) / np.sqrt(left[pivot])
        left = np.maximum(left - column ** 2, 0)
        # What is done stays done, whatever rounding leaves there.
        left[pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(left)).T


def orthogonal_columns(a: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate the columns of ``a`` pairwise until all are orthogonal (one-sided Jacobi); longest first.

    Each round rotates disjoint pairs at once; a sweep's rounds cover all pairs.
    """
    a = np.hstack([a, np.zeros((len(a), a.shape[1] % 2))])
    seats = np.arange(a.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(0, len(seats) - 1)):
            i, j = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            skew = np.abs(xy) / np.maximum(np.sqrt(xx * yy), np.finfo(float).tiny)
            worst = max(worst, skew.max())
            turn = skew > 1e-16
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, i], a[:, j] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-15:
            break
    a = a[:, (a * a).sum(axis=0) > 0]
    return a[:, np.argsort(-(a * a).sum(axis=0), kind="stable")]


@dataclass
class Whitening:
    """What turns a vector into whitened components, for vectors of one length."""

    n: int
    sums: np.ndarray  # whole numbers, per dimension
    projection: np.ndarray  # dimensions x components: unit eigenvectors over the roots of their eigenvalues
    explained: np.ndarray  # share of the total variance, per component
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, which is taken off before any rounding."""
        return (self.n * vectors - self.sums) / self.n


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def scatter(rows: DataFrame, fit: Whitening) -> np.ndarray:
    """Sum over all rows of the outer product of each projected, centred ``vector`` with itself."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                part = fit.centred(_matrix(batch.column("vector"))) @ fit.projection
                total = total + part.T @ part
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "part": pa.array(list(total))})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.iloc[:1].assign(part=[np.sum(np.stack(parts["part"]), axis=0)])

    schema = "row int, way int, part array<double>"
    parts = rows.select("vector").mapInArrow(add_up, "row int, part array<double>").select(
        "row", (F.spark_partition_id() % MERGE_WAYS).alias("way"), "part")
    for keys in (["row", "way"], ["row"]):
        parts = parts.groupBy(*keys).applyInPandas(merge, schema)
    return np.stack(parts.orderBy("row").toPandas()["part"])


def fit_whitening(rows: DataFrame, n: int, sums: np.ndarray, components: int) -> Whitening | None:
    """Learn from all rows of ``vector`` (of one length), given their number and sums; None if they don't vary."""
    plain = Whitening(n, sums, np.eye(len(sums)), np.ones(len(sums)))
    covariance = scatter(rows, plain) / n
    axes = orthogonal_columns(pivoted_cholesky(covariance))
    if not axes.shape[1]:
        return None
    variances = (axes ** 2).sum(axis=0)
    # A unit vector is the column over its norm; dividing by the norm once more gives unit variance.
    fit = Whitening(n, sums, (axes / variances)[:, :components], (variances / np.trace(covariance))[:components])
    measured = scatter(rows, fit) / n
    fit.identity_error = float(np.abs(measured - np.eye(len(measured))).max())
    return fit


def whiten(rows: DataFrame, components: int = 32) -> DataFrame:
    """Whitened components of each (id, vector): id, component, n, deviation, whitened, explained, identity_error.

    ``vector`` holds whole numbers (array<bigint>) and none that is NULL.  Per
    row and component, numbered from 1 by falling variance: ``n`` is the number
    of vectors, ``deviation`` the exact squared distance from the mean times n
    squared (NULL beyond a bigint), ``explained`` the component's share of the
    variance, and ``identity_error`` the largest difference between the
    measured covariance of the results and the identity.

    Directions without variance are no components, so vectors that are all
    equal give no rows.  Vectors of different lengths are whitened apart, each
    length on its own.  Repeated rows count and are returned as often as they
    occur; other columns are ignored.
    """
    sized = rows.where(F.size("vector") > 0).select("id", "vector", F.size("vector").alias("width"))
    totals = sized.select("width", F.posexplode("vector").alias("at", "x")).groupBy("width", "at").agg(
        F.count("x").alias("n"), F.sum("x").alias("sum")).toPandas().sort_values(["width", "at"])
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, deviation bigint, whitened double, explained double"
    parts = []
    for width, total in totals.groupby("width"):
        of_width = sized.where(F.col("width") == int(width))
        fit = fit_whitening(of_width, int(total["n"].iloc[0]), total["sum"].to_numpy(np.int64), components)
        if fit is not None:
            parts.append(of_width.select("id", "vector").mapInArrow(_projector(fit), schema).select(
                "id", "component", F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                F.lit(fit.identity_error).alias("identity_error")))
    if not parts:
        return rows.sparkSession.createDataFrame([], f"{schema}, n bigint, identity_error double").select(
            "id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    return reduce(DataFrame.unionByName, parts)


def _projector(fit: Whitening):
    """Function for mapInArrow that gives one row per vector and component."""
    count = fit.projection.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"))
            whitened = fit.centred(vectors) @ fit.projection
            apart = fit.n * vectors - fit.sums
            too_large = (fit.n * vectors.astype(float) - fit.sums.astype(float)) ** 2
            repeated = np.repeat(np.arange(len(vectors)), count)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(repeated)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(vectors))),
                "deviation": pa.array((apart * apart).sum(axis=1)[repeated],
                                      mask=(too_large.sum(axis=1) >= LARGEST_LONG)[repeated]),
                "whitened": pa.array(whitened.ravel()),
                "explained": pa.array(np.tile(fit.explained, len(vectors)))})

    return project
