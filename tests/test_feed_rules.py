"""Validation, tokens and trend counts checked against a plain-Python model."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests import model
from textpulse.operators.language import tag_tokens
from textpulse.operators.lexicons import clean_tag_lexicon
from textpulse.operators.posts import message_validity, parse_posts
from textpulse.plans import trends
from textpulse.sources.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 3, 4, 5, 3, 18, tzinfo=dt.timezone.utc)

# Payloads made up for the test, one per validation rule.
CASES = [
    ('{"text":"a","lang":"en"}', None),
    ('  {"text":"","lang":"en"}\n', None),
    ('{"text":"a"}', "missing_lang"),
    ('{"text":"a","user":{"lang":"ja"}}', "missing_lang"),
    ('{"text":"a","lang":null}', "lang_not_string"),
    ('{"text":5,"lang":"en"}', "text_not_string"),
    ('{"text":null,"lang":"en"}', "text_not_string"),
    ('{"lang":"en"}', "missing_text"),
    ('{"text":"a","text":"b","lang":"en"}', "duplicate_key"),
    ('[{"text":"a","lang":"en"}]', "not_object"),
    ("null", "not_object"),
    ("nope", "not_json"),
    ("", "not_json"),
    ("{'text': 'x', 'lang': 'en'}", "not_json"),
    ('{"text":"a","lang":"en"} trailing', "not_json"),
    ('{"text":"a","lang":"en"}{}', "not_json"),
    ('{"text":"a","lang":"en"', "not_json"),
    ('{"text":"\\ud83d\\ude00 x","lang":"en"}', None),
]


def _messages(spark, values):
    rows = [Row(message_id=i, publish_ts=T0, ordering_key=None, attributes=None, value=v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_validation_reasons(spark):
    msgs = _messages(spark, [v for v, _ in CASES])
    got = {r.message_id: r.reason for r in message_validity(msgs).collect()}
    assert [got[i] for i in range(len(CASES))] == [r for _, r in CASES]
    for i, (v, reason) in enumerate(CASES):
        assert model.classify(v)[1] == reason, v


def test_surrogate_pairs_decode_to_one_character(spark):
    posts = parse_posts(_messages(spark, ['{"text":"\\ud83d\\ude00 x","lang":"en"}'])).collect()
    assert posts[0].text == "\U0001F600 x"


def _sf(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_posts_tokens_and_trends_match_model(spark, data_dir, folder):
    root = _sf(data_dir, folder)
    feed = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/feed_messages.parquet")
    msgs = model.distinct_messages((r.message_id, r.publish_ts, r.value)
                                   for r in feed.select("message_id", "publish_ts", "value").collect())
    raw_lex = spark.read.parquet(f"{root}/tag_lexicon.parquet")
    lex = model.clean_tags((r.term, r.tag) for r in raw_lex.collect())

    posts = parse_posts(feed)
    expected_posts = {m: (d["text"], d["lang"]) for m, (_, d, r) in msgs.items() if r is None}
    assert {r.message_id: (r.text, r.lang) for r in posts.collect()} == expected_posts

    got_tokens = {(r.message_id, r.pos, r.token, r.tag, r.begin_offset)
                  for r in tag_tokens(posts, clean_tag_lexicon(raw_lex)).collect()}
    want_tokens = {(m, *t) for m, (text, _) in expected_posts.items() for t in model.tokens(text, lex)}
    assert got_tokens == want_tokens

    counts = collections.Counter()
    for m, (text, _) in expected_posts.items():
        date = model.seoul_window(msgs[m][0])
        for _, tok, tag, _ in model.tokens(text, lex):
            if tag == "NOUN" and tok != "#" and not tok.startswith("http"):
                counts[(date, "NOUN", tok)] += 1
            elif tag == "ADJ":
                counts[(date, "ADJ", tok)] += 1
    got = {(r.date, r.tag, r.term): r["count"] for r in trends.term_trend_rows(spark, root).collect()}
    assert got == dict(counts)


def test_seoul_dates_and_noun_cleaning(spark):
    # Made-up posts.  '#tag' tokenises as '#' and 'tag'; '#', the link and
    # 'httpd' leave the noun branch while 'tag' and 'HTTP' stay.
    msgs = _messages(spark, ['{"text":"# #tag http://x httpd HTTP beer beer","lang":"en"}'])
    msgs = msgs.unionByName(_messages(spark, ['{"text":"beer","lang":"en"}']).withColumn(
        "message_id", F.lit(7).cast("bigint")).withColumn("publish_ts", F.lit(T0 + dt.timedelta(seconds=12))))
    lex = spark.createDataFrame([("beer", "NOUN")], "term string, tag string")
    rows = trends.dated(trends.term_counts(parse_posts(msgs), lex)).collect()
    got = sorted((r.date.isoformat(), r.term, r["count"]) for r in rows)
    assert got == [("2024-03-04T14:03:00", "HTTP", 1), ("2024-03-04T14:03:00", "beer", 2),
                   ("2024-03-04T14:03:00", "tag", 1), ("2024-03-04T14:03:30", "beer", 1)]
