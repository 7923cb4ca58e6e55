"""Feed jobs against rows worked out by hand.  All posts, people and names here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from textpulse.operators.checks import differing_counts
from textpulse.plans import analysis, custom, feed, incremental, trends, wordcount
from textpulse.sources.schemas import MESSAGE_SCHEMA
from textpulse.sources.tables import SchemaMismatchError, checked_append

START = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def write_feed(spark, root, posts, table="feed_messages"):
    """``posts`` has (seconds after START, text, further payload fields)."""
    rows = [(i, START + dt.timedelta(seconds=s), None, {"ts_ms": "5"}, json.dumps({"text": text, "lang": "en"} | more))
            for i, (s, text, more) in enumerate(posts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/{table}.parquet")


@pytest.fixture
def root(spark, scratch):
    write_feed(spark, scratch, [
        (0, "Good dog. Bad cat!", {"user": {"id": 1, "screen_name": "one"}}),
        (10, "Hello Ann #a #b", {"user": {"id": 1, "screen_name": "uno"}}),
        (70, "Ann met Bo Li #a", {"user": {"id": 2, "screen_name": "two"}, "lang": "fr"}),
        (80, "", {"user": {"id": 1, "screen_name": "one"}})])
    tables = {"tag_lexicon": ([("good", "ADJ"), ("bad", "ADJ"), ("met", "VERB"), ("hello", "X")], "term string, tag string"),
              "sentiment_lexicon": ([("good", 1.0), ("bad", -0.5), ("awful", -1.0)], "term string, weight double"),
              "gazetteer": ([("Ann", "PERSON"), ("Bo Li", "PERSON")], "name string, type string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns[:2])).collect()]


def test_user_code_sees_rows_and_windows(spark, root):
    found = rows(custom.flat_map_rows(spark, root), "message_id", "sentence_no")
    assert [(r[0], r[2], r[3]) for r in found[:2]] == [(0, 0, "Good dog."), (0, 1, "Bad cat!")]
    assert {r[0] for r in found} == {0, 1, 2}
    scored = {r[0]: r[1:] for r in rows(custom.map_with_client(spark, root))}
    assert scored[0] == (pytest.approx(0.5 / 1.5), None) and scored[3] == (0.0, None)


def test_languages_and_tagged_terms(spark, root):
    assert [(r.message_id, r.text) for r in feed.filter_language(spark, root, "fr").collect()] == [(2, "ann met bo li #a")]
    terms = {(r.message_id, r.tag): r.terms for r in analysis.terms_by_tag(spark, root).collect()}
    assert (terms[0, "NOUN"], terms[0, "ADJ"]) == (["dog", "cat"], ["Good", "Bad"])
    assert (terms[3, "NOUN"], terms[3, "ADJ"]) == ([], [])


def test_annotations_hold_tokens_scores_and_names(spark, root):
    found = {r.message_id: r for r in analysis.annotate_posts(spark, root).collect()}
    assert [(e.begin_offset, e.name) for e in found[2].entities] == [(0, "Ann"), (8, "Bo Li")]
    assert [t.begin_offset for t in found[0].tokens] == [0, 5, 8, 10, 14, 17]
    assert (found[3].tokens, found[3].entities, found[3].sentiment, found[3].error) == ([], [], 0.0, None)


def test_authors(spark, root):
    activity = rows(feed.author_activity_per_window(spark, root), "window_start", "author_id")
    assert [r[1:] for r in activity] == [(1, 2, 1.0), (1, 1, 0.5), (2, 1, 0.5)]
    for _ in range(2):  # the same batch again changes nothing
        profiles = feed.latest_author_profiles(spark, root, store=f"{root}/profiles")
        assert {r.author_id: r.screen_name for r in profiles.collect()} == {1: "one", 2: "two"}


def test_pairs_within_a_post(spark, root):
    assert rows(feed.hashtag_pairs(spark, root)) == [("#a", "#b", 1)]
    assert rows(feed.entity_pairs(spark, root)) == [("Ann", "Bo Li", 1)]


def test_checked_append_refuses_another_layout(spark, scratch):
    table, path = "checked_append_test", f"{scratch}/table"
    one = spark.createDataFrame([("a", 1)], "noun string, n bigint")
    assert [checked_append(one, table, path).count() for _ in range(2)] == [1, 1]
    with pytest.raises(SchemaMismatchError):
        checked_append(one.withColumnRenamed("n", "m"), table, path)
    assert spark.table(table).count() == 2


def test_files_are_counted_once(spark, scratch):
    lines = [("c/x/1", 1, "a b a"), ("c/x/1", 2, ""), ("c/y/2", 1, "a it's")]
    spark.createDataFrame(lines, "path string, line_no bigint, line string").write.parquet(f"{scratch}/text_lines.parquet")
    for _ in range(2):
        counts = incremental.word_count_upsert(spark, scratch, store=f"{scratch}/words")
        assert {r["word"]: r["count"] for r in counts.collect()} == {"a": 3, "b": 1, "it's": 1}
    assert rows(wordcount.approx_distinct_words(spark, scratch)) == [("*", 3, 5), ("x", 2, 3), ("y", 2, 2)]


def test_entity_sentiment_reads_only_the_neighbourhood(spark, root):
    write_feed(spark, root, [
        (0, "awful x x good Ann x x x x x bad", {}),  # the last word is out of reach of Ann
        (1, "Bo Li good, bad bad Ann", {}),
        (2, "see http://x/Ann good", {})], "event_feed")
    found = rows(feed.entity_sentiment(spark, root), "name")
    # Ann: 0 (good and awful cancel out), then good, bad, bad cancel out too, then 1.
    assert found == [("Ann", 3, pytest.approx(1 / 3), 1, 0), ("Bo Li", 1, 0.0, 0, 0)]


def test_nouns_that_rise_together_are_one_topic(spark, root):
    write_feed(spark, root, [(i, text, {}) for i, text in enumerate(
        ["storm flood roof"] * 5 + ["storm"] * 3 + ["goal team"] * 5 + ["team"] * 6 + ["rare"])], "event_feed")
    found = rows(trends.trending_topics(spark, root), "topic")
    assert [r[1:] for r in found] == [("goal", ["goal"], 5), ("storm", ["storm", "flood", "roof"], 8), ("team", ["team"], 11)]


def test_differences_between_two_trend_tables(spark, root, scratch):
    write_feed(spark, f"{scratch}/retries", [(0, "dog dog good", {}), (5, "dog dog good", {}), (40, "dog dog good", {}), (41, "cat", {})])
    spark.read.parquet(f"{root}/tag_lexicon.parquet").write.parquet(f"{scratch}/retries/tag_lexicon.parquet")
    found = rows(trends.trend_table_diff(spark, f"{scratch}/retries"), "date", "noun")
    assert [(r[0].second, *r[1:]) for r in found] == [(0, "dog", 4, 2), (30, "dog", 2, None)]
    with pytest.raises(AssertionError):
        trends.trend_table_diff(spark, f"{scratch}/retries", fail=True)

    def table(*data):
        return spark.createDataFrame(data, "noun string, count bigint")

    old, new = table(("a", 1), ("b", 2), (None, 3), ("d", 1), ("d", 1)), table((None, 4), ("B", 2), ("a", 1), ("d", 2))
    assert set(rows(differing_counts(old, new, ["noun"]), "noun")) == {("b", 2, None), ("B", None, 2), (None, 3, 4)}
    assert set(rows(differing_counts(new, old, ["noun"]), "noun")) == {("b", None, 2), ("B", 2, None), (None, 4, 3)}
    assert differing_counts(old, old.repartition(3), ["noun"], fail=True).count() == 0
    with pytest.raises(SchemaMismatchError):
        differing_counts(old, new.withColumn("count", new["count"].cast("int")), ["noun"])


def test_words_per_window_of_any_message(spark, scratch):
    lines = [(1, 5, "x it's x"), (1, 5, "x it's x"), (2, 59, "x"), (3, 60, "x {"), (4, 61, "")]
    spark.createDataFrame([(i, START + dt.timedelta(seconds=s), None, None, line) for i, s, line in lines],
                          MESSAGE_SCHEMA).write.parquet(f"{scratch}/feed_messages.parquet")
    for run in (1, 2):
        found = rows(wordcount.windowed_word_count(spark, scratch, path=f"{scratch}/words"), "window_timestamp", "word")
        assert [(w, n, t.minute * 60 + t.second) for w, n, t in found] == [("it's", 1, 5), ("x", 3, 5), ("x", 1, 60)]
        assert spark.read.parquet(f"{scratch}/words").count() == 3 * run


def test_nouns_by_window_rank_rise_and_own_time(spark, root):
    made = {"created_at": "Mon Mar 04 09:00:31 +0900 2024"}
    write_feed(spark, f"{root}/more", [(0, "cat dog", {}), (1, "cat", made), *((30 + i, "dog", {}) for i in range(6)), (70, "cat", {})])
    spark.read.parquet(f"{root}/tag_lexicon.parquet").write.parquet(f"{root}/more/tag_lexicon.parquet")
    ranked = rows(trends.top_nouns_per_window(spark, f"{root}/more", k=1), "date")
    assert [(r[0].minute * 60 + r[0].second, *r[1:]) for r in ranked] == [(0, 1, "cat", 2), (30, 1, "dog", 6), (60, 1, "cat", 1)]
    assert [r[1:] for r in rows(trends.rising_terms(spark, f"{root}/more"))] == [("dog", 6, 1)]
    sliding = {(r.window_start.isoformat()[11:], r.noun): r["count"] for r in trends.sliding_term_trends(
        spark, f"{root}/more", "1 minute", "30 seconds").collect()}
    assert sliding == {("23:59:30", "cat"): 2, ("23:59:30", "dog"): 1, ("00:00:00", "cat"): 2, ("00:00:00", "dog"): 7,
                       ("00:00:30", "dog"): 6, ("00:00:30", "cat"): 1, ("00:01:00", "cat"): 1}
    own = rows(trends.term_trends_by_created_at(spark, f"{root}/more"))
    assert own == [(dt.datetime(2024, 3, 4, 9, 0, 30), "NOUN", "cat", 1)]
