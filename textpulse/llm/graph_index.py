"""Approximate nearest neighbours by inner product over robustly pruned directed graphs.

Each shard builds one graph.  A new vector searches the graph so far; of what
it meets, it links to the nearest and skips those that a linked one already
covers, with some slack (robust pruning), so that links reach in all
directions.  A query walks the graph with a beam of the best vectors so far.
Equal vectors are one node that keeps all its ids.

Vectors of any length are searched as points on a sphere: one more component
gives all of them the norm of the longest, and the nearest point is then the
one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.vectors import is_sound, search_shards

SHARD_ROWS = 2048
LINKS, BEAM, SLACK = 24, 64, 1.2
QUERY_BEAM = 96
BATCH = 256


class PrunedGraph:
    """Directed graph over points of equal norm."""

    def __init__(self, points: np.ndarray):
        self.points, n = points, len(points)
        self.norm2 = float((points[0] ** 2).sum())
        self.links = np.full((n, LINKS), -1, np.int32)
        order = np.random.default_rng(0).permutation(n)
        self.start = int(order[0])
        at = 1
        while at < n:  # batches grow with the graph that they search
            new = order[at:at + min(BATCH, at)]
            near, distance = self.walk(points[new], BEAM)
            self.links[new] = self.prune(near, distance)
            self.link_back(new)
            at += len(new)

    def walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes met from the start (-1: none), and half their squared distances, for all queries at once."""
        rows = np.arange(len(queries))
        ids = np.full((len(queries), beam), -1, np.int32)
        distance = np.full((len(queries), beam), np.inf, np.float32)
        ids[:, 0], distance[:, 0] = self.start, self.norm2 - queries @ self.points[self.start]
        open_, seen = distance < np.inf, np.zeros((len(queries), len(self.points)), bool)
        seen[:, self.start] = True
        while len(rows := rows[open_[rows].any(axis=1)]):
            best = np.where(open_[rows], distance[rows], np.inf).argmin(axis=1)
            open_[rows, best] = False
            near = self.links[ids[rows, best]]
            fresh = (near >= 0) & ~seen[rows[:, None], near]
            seen[rows[:, None], np.where(near >= 0, near, self.start)] = True
            far = np.where(fresh, self.norm2 - np.einsum("qd,qld->ql", queries[rows], self.points[near]), np.inf)
            all_ids, all_far = np.hstack([ids[rows], near]), np.hstack([distance[rows], far])
            keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            ids[rows] = np.take_along_axis(all_ids, keep, 1)
            distance[rows] = np.take_along_axis(all_far, keep, 1)
            open_[rows] = np.take_along_axis(np.hstack([open_[rows], fresh]), keep, 1)
        return np.where(distance < np.inf, ids, -1), distance

    def prune(self, near: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Up to LINKS diverse nodes of each row of candidates, nearest first."""
        between = self.norm2 - np.einsum("cid,cjd->cij", self.points[near], self.points[near], optimize=True)
        left, rows = np.where(near >= 0, distance, np.inf), np.arange(len(near))
        out = np.full((len(near), LINKS), -1, np.int32)
        for i in range(LINKS):
            best = left.argmin(axis=1)
            found = left[rows, best] < np.inf
            if not found.any():
                break
            out[found, i] = near[rows, best][found]
            covered = SLACK ** 2 * between[rows, best] <= distance
            covered[rows, best] = True
            left[covered] = np.inf
        return out

    def link_back(self, new: np.ndarray) -> None:
        """Link the new nodes from those they link to; where there's no room left, prune again."""
        source, target = np.repeat(new, LINKS), self.links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = self.norm2 - np.einsum("id,id->i", self.points[source], self.points[target])
        order = np.lexsort((near, target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        use = place < 2 * LINKS  # the nearest ones; farther ones would be pruned
        added = np.full((len(nodes), 2 * LINKS), -1, np.int32)
        added[np.repeat(np.arange(len(nodes)), count)[use], place[use]] = source[use]
        for i in range(0, len(nodes), BATCH):
            part = nodes[i:i + BATCH]
            both = np.hstack([self.links[part], added[i:i + BATCH]])
            distance = np.where(both >= 0, self.norm2 - np.einsum("id,ijd->ij", self.points[part], self.points[both]), np.inf)
            self.links[part] = self.prune(both, distance)


def _search(ids: np.ndarray, vectors: np.ndarray, _: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(node.ravel(), kind="stable")  # ids are sorted, so each node's ids are too
    first = np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1))
    norms = (distinct ** 2).sum(axis=1)
    points = np.hstack([distinct, np.sqrt(norms.max() - norms)[:, None]]).astype(np.float32)
    graph, number, rows = PrunedGraph(points), [], []
    for at in range(0, len(queries), 2048):
        asked = np.hstack([queries[at:at + 2048], np.zeros((len(queries[at:at + 2048]), 1))]).astype(np.float32)
        near, distance = graph.walk(asked, max(QUERY_BEAM, 2 * k))
        best = np.take_along_axis(near, np.argsort(distance, axis=1)[:, :k + 1], 1)
        for i, nodes in enumerate(best, at):
            # Of equal vectors the smallest ids count; one more, since a query may find itself.
            found = np.concatenate([order[first[v]:min(first[v + 1], first[v] + k + 1)] for v in nodes[nodes >= 0]])
            number.append(np.full(len(found), i))
            rows.append(found)
    number, rows = np.concatenate(number), np.concatenate(rows)
    return number, ids[rows], (vectors[rows] * queries[number]).sum(axis=1)


def nearest_by_graph(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` rows with the largest inner products for each query: query_id, rank, vec_id, score (double).

    ``rows`` and ``queries`` are (id, vector).  Scores are exact; a few of the
    true neighbours may be missed.  Vectors that are NULL, empty, all zero or
    hold NULL or non-finite components take no part.  Ties go to the smaller
    id; fewer rows than ``k`` give all that the graph reaches.
    """
    sound = [t.where(is_sound(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select(
        "id", F.col("vector").cast("array<double>").alias("vector")) for t in (rows, queries)]
    return search_shards(*sound, k, _search, "double", SHARD_ROWS)
