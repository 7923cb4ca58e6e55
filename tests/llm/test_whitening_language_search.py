"""Whitening, language identification and ranked search against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from textpulse.llm import lexical_index
from textpulse.llm.language_filters import fit_languages, identify_language
from textpulse.llm.lexical_index import build_index, search
from textpulse.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten


def test_factor_and_rotation_give_eigenvectors():
    rng = np.random.default_rng(0)
    wide = rng.normal(size=(500, 12)) * np.logspace(0, -4, 12)
    wide[:, 5] = wide[:, 2]  # a repeated dimension lowers the rank
    covariance = wide.T @ wide
    axes = orthogonal_columns(pivoted_cholesky(covariance))
    values = np.linalg.eigvalsh(covariance)[::-1][:11]
    assert axes.shape == (12, 11)
    assert np.allclose(axes @ axes.T, covariance, rtol=1e-12, atol=1e-12 * values[0])
    assert np.allclose((axes ** 2).sum(axis=0), values, rtol=1e-6)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) * 64).astype(np.int64) + 1_000_000
    x[7], x[8, 2] = x[6], x[8, 2] + 500
    rows = [(2 ** 60 + i, v.tolist()) for i, v in enumerate(x)]
    extra = [(None, x[0].tolist()), (1, []), (2, [3, 4]), (3, [5, 4]), (4, [7, 7])]
    found = whiten(spark.createDataFrame(rows + extra, "id long, vector array<long>"), 5)
    found = found.withColumn("id", found["id"].cast("string")).toPandas()  # pandas rounds long ids beside NULL
    x = np.vstack([x, x[:1]])
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    own = found[found["n"] == len(x)]
    assert len(own) == 5 * len(x) and (own["identity_error"] < 1e-9).all()
    for i in (0, 6, 8, 399):
        one = own[own["id"] == str(2 ** 60 + i)].sort_values("component")
        expected = (x[i] - x.mean(axis=0)) @ vectors[:, :5] / np.sqrt(values[:5])
        assert np.allclose(np.abs(one["whitened"]), np.abs(expected), atol=1e-8)
        assert np.allclose(one["explained"], values[:5] / values.sum())
        sums = [int(s) for s in x.sum(axis=0)]
        assert set(one["deviation"]) == {sum((len(x) * int(v) - s) ** 2 for v, s in zip(x[i], sums, strict=True))}
    # Vectors of length two are on their own; equal ones have no direction.
    assert len(found[found["n"] == 3]) == 2 * 3 and len(found) == 5 * len(x) + 6
    assert whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, vector array<long>")).count() == 0
    assert whiten(spark.createDataFrame([], "id long, vector array<long>")).columns == list(found.columns)


SYLLABLES = {"aa": ["ka", "lo", "mi", "sun"], "bb": ["ter", "mi", "und", "sch"], "日": ["語", "漢", "字"]}


def _texts(rng, n):
    out = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 30))]
        out.append((i, " ".join(words).title(), lang))
    return out


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    train = spark.createDataFrame([*_texts(rng, 300), (900, None, "aa"), (901, "kalo", None), (902, "", "cc")],
                                  "doc_id long, text string, lang string")
    unseen = _texts(rng, 200)
    odd = [(1001, None, "kept"), (1002, "12 !?", "kept"), (1003, "", None), (1004, "kalo " * 500_000, None), (1004, "ж", None)]
    filters = fit_languages(train)
    rows = identify_language(spark.createDataFrame(unseen + odd, "doc_id long, text string, score string"), filters).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 205 and filters.languages == ["aa", "bb", "日"]
    assert sum(found[i].lang_pred == lang for i, _, lang in unseen) >= 198
    assert [found[i].lang_pred for i in (1001, 1002, 1003)] == ["und"] * 3
    assert all(0 <= r.score <= 1 and r.lang_pred in ("aa", "bb", "日", "und") for r in rows)
    # The filters never miss what they hold.
    nothing = identify_language(train, fit_languages(train.limit(0))).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def _ranked(docs, items, k):
    """Scores of all documents by the plain formula."""
    def split(text):
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(i, Counter(split(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in split(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scored)[:k]]
    return {i: found for i, found in out.items() if found}


@pytest.mark.parametrize("terms_per_shard", [2_000_000, 900])
def test_ranked_search_equals_scoring_all(spark, monkeypatch, terms_per_shard):
    monkeypatch.setattr(lexical_index, "SHARD_TERMS", terms_per_shard)
    rng = random.Random(4)
    vocabulary = [f"W{i}" for i in range(400)] + ["É", "ß3", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))) for i in range(1500)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)] + [(3000, None), (3001, ""), (3002, "w1 " * 70_000), (3003, "?!")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 25)))) for i in range(40)]
    items += [(50, docs[5][1]), (51, "w0 W0 w0"), (52, "unheard of"), (53, None), (54, "")]
    found = search(build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)),
                   spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string"), 7).collect()
    got: dict = {}
    for r in sorted(found, key=lambda r: (r.item_id, r.rank)):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
    assert got == _ranked(docs, items, 7)
    assert [r.rank for r in found if r.item_id == 50] == list(range(1, 8))


def test_search_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "same words"), (4, "same words"), (4, "same words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert [r.doc_id for r in search(build_index(docs), items).orderBy("rank").collect()] == [None, 4, 4]
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0
