"""Texts are tagged and analysed without sorting or regrouping their tokens."""

import io
from contextlib import redirect_stdout

import pytest

from textpulse.operators.context_tags import token_candidates
from textpulse.operators.language import analyze_texts, tag_tokens


def plan(df):
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(1, "Red 🙂 cars, fast"), (2, ""), (3, None)], "message_id bigint, text string")


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame([("red", "ADJ"), ("fast", "ADV")], "term string, tag string")


def test_offsets_need_no_sorted_tokens(texts, lexicon):
    tagged = tag_tokens(texts, lexicon.hint("broadcast"))
    assert "Sort" not in plan(tagged) and "Window" not in plan(tagged)
    assert sorted(map(tuple, tagged.collect())) == [
        (1, 0, "Red", "ADJ", 0), (1, 1, "🙂", "PUNCT", 4), (1, 2, "cars", "NOUN", 7), (1, 3, ",", "PUNCT", 11), (1, 4, "fast", "ADV", 13)]


def test_records_are_built_without_regrouping_tokens(texts, lexicon):
    weights = texts.sparkSession.createDataFrame([("fast", 0.5), ("cars", -0.25)], "term string, weight double")
    records = analyze_texts(texts, lexicon, weights)
    assert "Aggregate" not in plan(records) and "Exchange" not in plan(records)
    assert {r.message_id: (r.nouns, r.adjs, round(r.sentiment, 5)) for r in records.collect()} == {
        1: (["cars"], ["Red"], 0.33333), 2: ([], [], 0.0), 3: ([], [], 0.0)}


def test_candidates_are_found_without_regrouping_tokens(texts, lexicon):
    found = token_candidates(texts, lexicon, "message_id", "text")
    assert "Aggregate" not in plan(found) and "Exchange" not in plan(found)


def test_long_texts_are_not_repeated_for_each_token(texts, lexicon):
    long = texts.sparkSession.createDataFrame([("red cars " * 50_000,)], "text string")
    records = analyze_texts(long, lexicon, id_col="text")
    assert "Generate" not in plan(records)
    assert [(len(r.nouns), len(r.adjs)) for r in records.collect()] == [(50_000, 50_000)]
