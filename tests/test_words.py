"""Word counting: small inputs, line numbers, metrics, checks and DuckDB statements."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import Observation

from textpulse.operators.checks import RowMismatchError, assert_same_rows
from textpulse.operators.words import (
    count_words,
    extract_words,
    filter_full_match,
    format_counts,
    with_blank_line_metric,
    with_match_metrics,
)
from textpulse.plans import analysis, feed, wordcount


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_extract_words_keeps_ascii_runs_and_apostrophes(spark):
    words = [r.word for r in extract_words(_lines(spark, ["don't café a1b_c '"])).collect()]
    assert words == ["don't", "caf", "a", "b", "c", "'"]
    got = sorted(r.word for r in extract_words(_lines(spark, [" some  input  words ", " ", " some ", " input",
                                                                " words"])).collect())
    assert got == sorted(["some", "input", "words"] * 2)


def test_count_and_format_with_blank_lines(spark):
    obs = Observation("t")
    lines = with_blank_line_metric(_lines(spark, ["hi there", "hi", "hi sue bob", "hi sue", "", "bob hi", "\t",
                                                  " "]), obs)
    got = sorted(r.value for r in format_counts(count_words(lines)).collect())
    assert got == ["bob: 2", "hi: 5", "sue: 2", "there: 1"]
    assert obs.get["emptyLines"] == 2


def test_filtered_count_metrics_and_check(spark):
    counts = count_words(_lines(spark, ["stomach secret Flourish message Flourish here Flourish",
                                        "Flourishing stomachs"]))
    obs = Observation("m")
    kept = filter_full_match(with_match_metrics(counts, obs))
    expected = spark.createDataFrame([("Flourish", 3), ("stomach", 1)], "word string, count bigint")
    assert_same_rows(kept, expected)
    assert obs.get == {"matchedWords": 2, "unmatchedWords": 5}
    with pytest.raises(RowMismatchError):
        assert_same_rows(kept, expected.limit(1))


ORACLES = {
    "concordance": (wordcount.concordance, wordcount.CONCORDANCE_SQL),
    "word_count": (wordcount.word_count, wordcount.WORD_COUNT_SQL),
    "word_count_per_file": (wordcount.word_count_per_file, wordcount.WORD_COUNT_PER_FILE_SQL),
    "windowed_word_count_files": (wordcount.windowed_word_count_files, wordcount.WINDOWED_WORD_COUNT_FILES_SQL),
    "tf_idf_per_file": (wordcount.tf_idf_per_file, wordcount.TF_IDF_PER_FILE_SQL),
    "line_stats_per_file": (wordcount.line_stats_per_file, wordcount.LINE_STATS_PER_FILE_SQL),
    "clean_tag_lexicon": (analysis.clean_tag_lexicon, analysis.CLEAN_TAG_LEXICON_SQL),
    "clean_sentiment_lexicon": (analysis.clean_sentiment_lexicon, analysis.CLEAN_SENTIMENT_LEXICON_SQL),
    "clean_gazetteer": (analysis.clean_gazetteer, analysis.CLEAN_GAZETTEER_SQL),
    "post_event_times": (feed.post_event_times, feed.POST_EVENT_TIMES_SQL),
    "dedupe_messages": (feed.dedupe_messages, feed.DEDUPE_MESSAGES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_queries_equal_duckdb_statements(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["text_lines", "transcript_lines", "tag_lexicon", "sentiment_lexicon", "gazetteer", "feed_messages"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    fn, sql = ORACLES[name]
    got = sorted(tuple(_norm(x) for x in r) for r in fn(spark, root).collect())
    want = sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want
