"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Components are whole numbers.  A shard's index holds, for each dimension, the
rows in segments of similar value.  A query takes the segments of all
dimensions by descending impact (query component times value) and narrows each
row's highest and lowest possible score.  It stops once so few rows can still
be among the best that scoring them costs less than going on; those rows, and
no others, are then scored exactly.  Nothing is left out without proof.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.vectors import is_sound, search_shards

SHARD_ROWS = 1024
SEGMENTS = 12  # per dimension
STAGES = 6  # proofs tried on the way through the segments


class ImpactIndex:
    """Posting segments of a matrix of whole numbers."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        edges = np.unique(np.linspace(0, len(vectors), min(SEGMENTS, len(vectors)) + 1).astype(int))
        self.postings, self.dimension, low, high = [], [], [], []
        for d in range(vectors.shape[1]):
            for start, end in zip(edges, edges[1:], strict=False):
                self.postings.append(order[start:end, d])
                self.dimension.append(d)
                low.append(vectors[order[start, d], d])
                high.append(vectors[order[end - 1, d], d])
        self.dimension, self.low, self.high = np.array(self.dimension), np.array(low), np.array(high)
        self.sizes = np.array([len(p) for p in self.postings])

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` with the highest inner products (all that tie included)."""
        n, dims = self.vectors.shape
        one, other = query[self.dimension] * self.low, query[self.dimension] * self.high
        most, least = np.maximum(one, other), np.minimum(one, other)
        top = most.reshape(dims, -1).max(axis=1)
        bottom = least.reshape(dims, -1).min(axis=1)
        upper, lower = np.full(n, top.sum(), float), np.full(n, bottom.sum(), float)
        for part in np.array_split(np.argsort(-most, kind="stable"), STAGES):
            rows = np.concatenate([self.postings[s] for s in part])
            sizes = self.sizes[part]
            upper += np.bincount(rows, np.repeat(most[part] - top[self.dimension[part]], sizes), n)
            lower += np.bincount(rows, np.repeat(least[part] - bottom[self.dimension[part]], sizes), n)
            left = np.flatnonzero(upper >= (np.partition(lower, n - k)[n - k] if k < n else -np.inf))
            if len(left) <= 4 * k:
                break
        return left


def _search(ids: np.ndarray, vectors: np.ndarray, _: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    index = ImpactIndex(vectors)
    found = [index.possible(q, k + 1) for q in queries]  # one more, since a query may find itself
    number = np.repeat(np.arange(len(queries)), list(map(len, found)))
    rows = np.concatenate(found)
    return number, ids[rows], np.concatenate([vectors[r] @ q for r, q in zip(found, queries, strict=True)])


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest scores for each query: query_id, rank, vec_id, score (bigint).

    ``rows`` and ``queries`` are (id, vector).  A component x counts as
    floor(scale * x), and a score is the inner product of such vectors.
    Vectors that are NULL, empty or hold NULL or non-finite components take no
    part.  Ties go to the smaller id; fewer rows than ``k`` give all.
    """
    whole = [t.where(is_sound(F.col("vector"))).select(
        "id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector")) for t in (rows, queries)]
    return search_shards(*whole, k, _search, "bigint", SHARD_ROWS)
