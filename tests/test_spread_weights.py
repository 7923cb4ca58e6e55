"""Polarity of unknown words: the equations against a direct solution, and held-out words of a made-up feed."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from textpulse.operators.graph import spread_weights
from textpulse.operators.language import word_neighbours
from textpulse.plans.learning import expand_sentiment_lexicon
from textpulse.sources.schemas import MESSAGE_SCHEMA


def _solve(nodes, links, seeds):
    """Every weight of the equations at once, by linear algebra."""
    at = {n: i for i, n in enumerate(nodes)}
    strength = np.zeros((len(nodes), len(nodes)))
    for a, b, n in links:
        strength[at[a], at[b]] += n
        strength[at[b], at[a]] += n
    left, right = np.eye(len(nodes)) - 0.85 * strength / strength.sum(1, keepdims=True), np.zeros(len(nodes))
    for node, weight in seeds.items():
        left[at[node]], right[at[node]] = np.eye(len(nodes))[at[node]], weight
    return dict(zip(nodes, np.linalg.solve(left, right), strict=True))


def test_weights_solve_the_equations(spark):
    rng = random.Random(3)
    nodes = [f"w{i}" for i in range(40)]
    links = {tuple(sorted(rng.sample(nodes, 2))): rng.randint(1, 9) for _ in range(90)}
    links |= {("w0", n): 50 for n in nodes[1:]} | {("x", "y"): 2}  # one word beside all others, and a pair apart
    rows = [(a, b, n) for (a, b), n in links.items()]
    seeds = {"w0": 2.0, "w3": -1.5, "w7": 0.0, "unlinked": 4.0}
    got = spread_weights(spark.createDataFrame(rows, "a string, b string, n bigint"), spark.createDataFrame(
        [(k, v, None if k == "w0" else v) for k, v in seeds.items()], "node string, weight double, fewer double")).collect()
    del seeds["unlinked"]
    nodes += ["x", "y"]
    whole, fewer = _solve(nodes, rows, seeds), _solve(nodes, rows, {k: v for k, v in seeds.items() if k != "w0"})
    assert sorted(r.node for r in got) == sorted(nodes)
    for r in got:
        assert r.weight == pytest.approx(whole[r.node], abs=1e-6)
        assert r.fewer == pytest.approx(fewer[r.node], abs=1e-6)
    none = spark.createDataFrame([], "a string, b string, n bigint")
    assert spread_weights(none, spark.createDataFrame([("a", 1.0)], "node string, weight double")).count() == 0


def test_word_neighbours_skip_what_is_no_word(spark):
    posts = spark.createDataFrame([("Good, 7 day good",), ("day",), ("",), (None,), ("no NO #No!",)], "text string")
    terms, links = word_neighbours(posts)
    assert {tuple(r) for r in terms.collect()} == {("good", 2), ("day", 2), ("no", 3)}
    assert {tuple(r) for r in links.collect()} == {("day", "good", 2)}


def test_held_out_words_get_the_right_sign(spark, scratch):
    # A made-up feed: each post keeps to good or to bad words, with neutral ones between.
    rng = random.Random(5)
    kinds = {1.0: [f"good{chr(97 + i)}" for i in range(20)], -1.0: [f"bad{chr(97 + i)}" for i in range(20)]}
    neutral = [f"plain{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(400):
        words = [rng.choice(neutral if rng.random() < 0.3 else kinds[1.0 if i % 2 else -1.0]) for _ in range(12)]
        rows.append((i, None, None, None, json.dumps({"text": " ".join(words), "lang": "en"})))
    messages = spark.createDataFrame(rows, "message_id bigint, publish_ts timestamp, k string, a string, value string")
    messages.selectExpr(*[f"cast({dict(ordering_key='null', attributes='null').get(f.name, f.name)} as {f.dataType.simpleString()}) {f.name}"
                          for f in MESSAGE_SCHEMA]).write.parquet(f"{scratch}/feed_messages.parquet")
    lexicon = [(w, sign) for sign, words in kinds.items() for w in words[1:]]
    spark.createDataFrame(lexicon, "term string, weight double").write.parquet(f"{scratch}/sentiment_lexicon.parquet")
    got = {r.term: r for r in expand_sentiment_lexicon(spark, scratch, f"{scratch}/out").collect()}
    assert set(got) == {*neutral, "gooda", "bada"}
    assert got["gooda"].weight > 0.3 and got["bada"].weight < -0.3
    report = spark.read.parquet(f"{scratch}/out/held_out").first()
    assert report.words >= 4 and report.right_sign >= 0.9
