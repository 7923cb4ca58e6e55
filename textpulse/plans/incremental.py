"""Incremental jobs over arriving text files: running word counts and bulk publishing.

The running word count is a store of two tables: ``words`` has one row per
word, ``files`` one per counted file.  Each run changes both in one commit, so a
file is counted once, however often a run is stopped and repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators.words import count_words
from textpulse.plans import common
from textpulse.plans.wordcount import input_lines
from textpulse.sources.merge import Merge, hash_part, merge, read_merged
from textpulse.sources.tables import materialize, work_path
from textpulse.sources.topics import publish_messages, text_messages

WORDS_SCHEMA = "word string, count bigint"
FILES_SCHEMA = "path string, lines bigint"


def counted_files(spark: SparkSession, store: str) -> DataFrame:
    """Files already counted, with their number of lines."""
    return read_merged(spark, store, "files", FILES_SCHEMA)


def running_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: one row per word with its count over all files so far."""
    return read_merged(spark, store, "words", WORDS_SCHEMA)


def upsert_word_counts(lines: DataFrame, store: str) -> None:
    """Add the word counts of files not yet counted to the stored table."""
    fresh = lines.join(counted_files(lines.sparkSession, store), "path", "left_anti")
    files = fresh.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    merge(lines.sparkSession, store, {
        "words": Merge(count_words(fresh), ["word"], [F.sum("count").alias("count")], hash_part("word")),
        "files": Merge(files, ["path"], [F.max("lines").alias("lines")], hash_part("path"))})


def word_count_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the text files of ``root`` into a running word-count table and return it; files counted before add nothing."""
    store = store or work_path(spark, "word_count_upsert")
    upsert_word_counts(common.text_lines(spark, root).select("path", "line"), store)
    return running_word_counts(spark, store)


def files_to_topic(spark: SparkSession, root: str, topic_dir: str | None = None,
                   label: str | None = None, ts_col: str | None = None, files: str | None = None) -> DataFrame:
    """Publish every non-empty line of the text files as one message; return what was published.

    Lines of spaces or tabs are published; only zero-length lines are
    skipped.  ``files`` is a path or glob of text files, instead of the table
    of lines in ``root``.  With ``label`` and an event-time column ``ts_col`` the
    attributes carry the event time in epoch milliseconds; plain text lines
    have no event time, so by default attributes are empty.
    """
    location = topic_dir or f"{work_path(spark, 'files_to_topic')}/topic"
    lines = input_lines(spark, root, files)
    msgs = text_messages(lines.select("line", *([ts_col] if ts_col else [])), "line", label=label, ts_col=ts_col)
    published = materialize(msgs.select("value", "attributes"))
    publish_messages(published, location)
    return published
