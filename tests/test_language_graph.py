"""Entity lookup, polarity, the client operator and the graph algorithms on small built inputs."""

from __future__ import annotations

import numpy as np
import pytest

from textpulse.operators.graph import pagerank, tree_roots
from textpulse.operators.language import entity_mentions, score_sentiment


def test_entities_longest_match_without_overlap(spark):
    # Made-up names and text: 'Ada Bo Cy' beats 'Ada Bo' at the same start;
    # 'Bo Cy' overlaps the chosen mention and is skipped; 'Cy' inside 'Cyx' is no match.
    gaz = spark.createDataFrame([("Ada Bo", "PERSON"), ("Ada Bo Cy", "EVENT"), ("Bo Cy", "OTHER"),
                                 ("Cy", "LOCATION"), ("Dee", "WORK_OF_ART")], "name string, type string")
    posts = spark.createDataFrame([(1, "Ada Bo Cy Cyx, 😀Dee and Ada  Bo"), (2, "nothing here")],
                                  "message_id bigint, text string")
    got = [(r.message_id, r.begin_offset, r.name, r.type)
           for r in entity_mentions(posts, gaz).orderBy("message_id", "begin_offset").collect()]
    assert got == [(1, 0, "Ada Bo Cy", "EVENT"), (1, 17, "Dee", "WORK_OF_ART")]


def test_sentiment_score(spark):
    lex = spark.createDataFrame([("good", 1.0), ("bad", -0.5), ("meh", 0.0)], "term string, weight double")
    posts = spark.createDataFrame([(1, "Good good BAD"), (2, "none"), (3, ""), (4, "meh")],
                                  "message_id bigint, text string")
    got = {r.message_id: r.sentiment for r in score_sentiment(posts, lex).collect()}
    assert got[1] == pytest.approx(1.5 / 2.5)
    assert got[2] == 0.0 and got[3] == 0.0 and got[4] == 0.0


def _numpy_pagerank(nodes, edges, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 1.0), ("a", "c", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    v = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.score for r in pagerank(e, v).collect()}
    want = _numpy_pagerank(nodes, edges)
    assert sum(got.values()) == pytest.approx(1.0)
    for k in nodes:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_tree_roots_follow_parents(spark):
    forest = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, None), (7, 6), (8, 1)],
                                   "id bigint, parent bigint")
    got = {r.id: (r.root, r.depth) for r in tree_roots(forest).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4), 6: (6, 0), 7: (6, 1), 8: (1, 1)}
