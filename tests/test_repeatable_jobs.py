"""Jobs that write tables run twice into the same place; odd payloads, names, threads and sessions.

All posts, names and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation

from textpulse.operators.graph import connected_components, pagerank, tree_roots
from textpulse.operators import language
from textpulse.operators.language import entity_mentions
from textpulse.plans import analysis, feed, incremental, trends, wordcount
from textpulse.sources.schemas import MESSAGE_SCHEMA
from textpulse.sources.tables import read_if_exists

START = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def post(text, **more):
    return json.dumps({"text": text, "lang": "en", "source": '<a href="x">My\nApp</a>', "user": {"id": 1}} | more)


@pytest.fixture
def root(spark, scratch):
    nested = '{"text":"good dog","lang":"en","source":"<a>My\\nApp</a>","user":{"id":7,"id":8}}'
    values = [post("good dog runs"), nested, '{"text":"a","lang":"en"}] junk', '{"text":"a","lang":"en"}} junk',
              post("bad cat", user={"id": 5.0}), '{"text":"a","text":"b","lang":"en"}', '{"text":"a","lang":"en"},{}']
    rows = [(i, START + dt.timedelta(minutes=i), None, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/feed_messages.parquet")
    tables = {"tag_lexicon": ([("good", "ADJ"), ("dog", "NOUN"), ("runs", "VERB")], "term string, tag string"),
              "sentiment_lexicon": ([("good", 1.0), ("bad", -1.0)], "term string, weight double"),
              "gazetteer": ([("Dog", "OTHER")], "name string, type string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_nested_repeated_keys_keep_a_posts_content(spark, root):
    records = {r.message_id: r for r in analysis.analyze_posts(spark, root).collect()}
    assert set(records) == {0, 1, 4}
    assert (records[1].nouns, records[1].adjs, records[1].sentiment) == (["dog"], ["good"], 1.0)
    assert {r.message_id: r.sentiment for r in analysis.score_sentiment(spark, root).collect()} == {0: 1.0, 1: 1.0, 4: -1.0}
    annotated = {r.message_id: r for r in analysis.annotate_posts(spark, root).collect()}
    assert [t.token for t in annotated[1].tokens] == ["good", "dog"]
    sources = feed.post_sources(spark, root).collect()
    assert [(r.client, r.posts, r.share) for r in sources] == [("My\nApp", 3, 1.0)]


def test_junk_after_a_payload_is_not_json(spark, root):
    reasons = {r.message_id: r.reason for r in feed.quarantine(spark, root).collect()}
    assert reasons == {2: "not_json", 3: "not_json", 5: "duplicate_key", 6: "not_json"}


def test_author_id_must_be_an_integer(spark, root):
    assert {r.author_id for r in feed.top_authors(spark, root).collect()} == {1, 8}


@pytest.mark.parametrize("job, table", [
    (trends.term_trends, None), (trends.noun_trends, "noun"), (trends.adjective_trends, "adj"), (feed.parse_posts, "posts"),
    (feed.dedupe_messages, "messages")])
def test_a_second_run_adds_to_the_table_and_returns_its_own_rows(spark, root, scratch, job, table):
    out = f"{scratch}/out"
    first, second = (job(spark, root, out_dir=out).count() for _ in range(2))
    assert first == second > 0
    if table:
        assert spark.read.parquet(f"{out}/{table}").count() == 2 * first


def test_word_jobs_read_files_and_report_metrics(spark, scratch):
    spark.createDataFrame([("stomach the",), ("",), ("the flour",)], "value string").coalesce(1).write.text(f"{scratch}/texts")
    files, lines, matches = f"{scratch}/texts/*.txt", Observation("lines"), Observation("matches")
    kept = wordcount.checked_word_count(spark, scratch, observation=lines, match_observation=matches, files=files)
    assert [tuple(r)[:2] for r in kept.collect()] == [("stomach", 1)]
    assert lines.get == {"emptyLines": 1}
    assert matches.get == {"matchedWords": 1, "unmatchedWords": 2}
    for _ in range(2):
        assert wordcount.word_count(spark, scratch, out_dir=f"{scratch}/counts", files=files).count() == 3
    shards = sorted(r.value for r in spark.read.text(f"{scratch}/counts/text").collect())
    assert shards == sorted(["stomach: 1", "the: 2", "flour: 1"] * 2)
    for _ in range(2):
        assert incremental.files_to_topic(spark, scratch, topic_dir=f"{scratch}/topic", files=files).count() == 2


def mentions_by_hand(text, names):
    """(offset in UTF-16 units, name) from left to right, the longest name at each place."""
    found, at = [], 0
    while at < len(text):
        fits = [n for n in names if text.startswith(n, at) and not text[at - 1:at].isalnum() and not text[at + len(n):][:1].isalnum()]
        if fits:
            name = max(fits, key=len)
            found.append((len(text[:at].encode("utf-16-le")) // 2, name))
        at += len(name) if fits else 1
    return found


@pytest.mark.parametrize("broadcast", [language.BROADCAST_NAMES, 0])
def test_names_of_any_length_and_spelling(spark, monkeypatch, broadcast):
    monkeypatch.setattr(language, "BROADCAST_NAMES", broadcast)
    names = ["Anna-Lena de la Cruz", "Cruz", "Yahoo!", "St. Ives", ".NET", "C++", "New York", "New York Times", "York Times Square",
             "!?", "\U0001f600", "a.b|c", "\\E", "Bo Li"]
    texts = ["Met Anna-Lena de la Cruz, then Yahoo! (not Yahoo) in St. Ives", "ASP.NET, .NET and Yahoo!x", "C++ \U0001f600 C++11 .NET",
             "New York Times Square New York Timeses", "no!? !? a.b|c axb|c \\E", "", None, "Bo  Li\nBo Li Bo LiBo Li",
             "\U0001d400Cruz \U0001f600Cruz Cruz" + " long" * 5000]
    found = entity_mentions(spark.createDataFrame(list(enumerate(texts)), "message_id long, text string"),
                            spark.createDataFrame([(n, n.lower()) for n in names], "name string, type string")).collect()
    assert all(r.type == r.name.lower() for r in found)
    assert sorted((r.message_id, r.begin_offset, r.name) for r in found) == [
        (i, *m) for i, text in enumerate(texts) for m in mentions_by_hand(text or "", names)]


def test_threads_end_on_cycles(spark):
    chain = [(i, i - 1 if i else None) for i in range(40)]
    rows = chain + [(100, 101), (101, 100), (102, 101)]
    roots = {r.id: (r.root, r.depth) for r in tree_roots(spark.createDataFrame(rows, "id long, parent long")).collect()}
    assert roots == {i: (0, i) for i in range(40)} | dict.fromkeys((100, 101, 102), (None, None))


def test_components_and_ranks_that_do_not_settle(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (9, 8), (5, 5), (None, 4), (3, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {1: 1, 2: 1, 3: 1, 7: 1, 9: 8, 8: 8}
    links = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    with pytest.raises(ValueError):
        pagerank(links, nodes, max_iter=2)


def test_sessions_cross_the_hour(spark, scratch):
    minutes = [50, 58, 61, 64, 80]
    rows = [(i, START + dt.timedelta(minutes=m), None, None, post("x")) for i, m in enumerate(minutes)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/feed_messages.parquet")
    sessions = feed.author_sessions(spark, scratch).orderBy("session_start").collect()
    assert [r.posts for r in sessions] == [1, 3, 1]


def test_only_a_missing_table_counts_as_none(spark, scratch):
    assert read_if_exists(spark, f"{scratch}/nothing") is None
    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/table")
    with pytest.raises(Exception) as error:
        read_if_exists(spark, f"{scratch}/table").count()
    assert not (isinstance(error.value, AnalysisException) and error.value.getCondition() == "PATH_NOT_FOUND")
