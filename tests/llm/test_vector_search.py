"""Vector search against brute force, with ties, repeated vectors and vectors that take no part (made up)."""

from __future__ import annotations

import numpy as np
import pytest

from textpulse.llm.graph_index import nearest_by_graph
from textpulse.llm.impact_index import exact_top_k


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(2500, 16)) * rng.uniform(0.5, 1.5, (2500, 1))
    rows[100:400] = rows[100]
    return rows.astype(np.float32)


def table(spark, vectors):
    odd = [(9001, None), (9002, []), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [float("inf")] * 16), (9006, [1.0, 2.0])]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "id long, vector array<float>")


def brute(rows, i, k):
    score = (rows * rows[i]).sum(axis=1)
    order = np.lexsort((np.arange(len(rows)), -score))
    return [(int(j), score[j]) for j in order if j != i][:k]


def test_exact_top_k(spark, vectors):
    rows = table(spark, vectors)
    found = exact_top_k(rows, rows.where("id % 50 = 0"), 7).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    for i in range(0, len(vectors), 50):
        assert [(r.vec_id, r.score) for r in found if r.query_id == i] == brute(whole, i, 7)
    assert exact_top_k(rows.limit(0), rows, 7).count() == 0
    assert exact_top_k(rows.where("id < 3"), rows.where("id = 1"), 7).count() == 2


def test_graph_search_recall(spark, vectors):
    rows = table(spark, vectors)
    found = nearest_by_graph(rows, rows.where("id % 50 = 0"), 10).collect()
    double, hits = vectors.astype(float), 0
    for i in range(0, len(vectors), 50):
        own = {r.vec_id: r.score for r in found if r.query_id == i}
        best = brute(double, i, 10)
        assert len(own) == 10 and all(s == pytest.approx(float(double[j] @ double[i])) for j, s in own.items())
        hits += sum(j in own for j, _ in best)
    assert hits >= 0.95 * len(vectors) / 50 * 10
    assert nearest_by_graph(rows, rows.limit(0), 10).count() == 0
