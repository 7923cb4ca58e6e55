"""Word counts over text files and over message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.patterns import DEFAULT_FILTER, WORD
from textpulse.operators.checks import assert_same_rows
from textpulse.operators.posts import distinct_messages
from textpulse.operators.words import (
    count_words,
    extract_words,
    filter_full_match,
    format_counts,
    is_blank,
    with_blank_line_metric,
    with_match_metrics,
)
from textpulse.operators.windows import WORD_WINDOW
from textpulse.plans import common
from textpulse.sources.schemas import WINDOWED_WORDS_TABLE
from textpulse.sources.tables import append_table, check_schema, existing_schema, load_table, materialize, work_path, write_text_shards
from textpulse.sources.topics import read_numbered_lines, read_text_lines


def word_count_rows(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """word, count, value over lines; ``emptyLines`` is reported through ``observation``."""
    if observation is not None:
        lines = with_blank_line_metric(lines, observation)
    return format_counts(count_words(lines))


def input_lines(spark: SparkSession, root: str, files: str | None) -> DataFrame:
    """Lines of the text files at a path or glob, or of the table of lines in ``root``."""
    return read_text_lines(spark, files) if files else common.text_lines(spark, root)


def word_count(spark: SparkSession, root: str, out_dir: str | None = None,
               observation: Observation | None = None, files: str | None = None) -> DataFrame:
    """Count every word of the text files and add ``word: count`` lines to a folder of text shards.

    ``files`` is a path or glob of text files, instead of the table of lines
    in ``root``.  The counts are computed once and returned; ``observation``
    reports emptyLines.
    """
    out = out_dir or work_path(spark, "word_count")
    obs = observation or Observation("word_count")
    staged = materialize(word_count_rows(input_lines(spark, root, files), obs))
    write_text_shards(staged, f"{out}/text")
    return staged


def checked_word_count(spark: SparkSession, root: str, expected: DataFrame | None = None,
                       pattern: str = DEFAULT_FILTER, observation: Observation | None = None,
                       match_observation: Observation | None = None, files: str | None = None) -> DataFrame:
    """Counts of words fully matching ``pattern``, with metrics and a check against ``expected``.

    ``observation`` reports emptyLines, ``match_observation`` matchedWords and
    unmatchedWords (over distinct words).  The words are counted once.
    When ``expected`` is given the job fails, naming differing rows, unless
    the kept rows equal it as multisets.
    """
    lines_obs = observation or Observation("checked_word_count")
    lines = with_blank_line_metric(input_lines(spark, root, files), lines_obs)
    counts = count_words(lines)
    match_obs = match_observation or Observation("checked_word_count_matches")
    kept = materialize(filter_full_match(with_match_metrics(counts, match_obs, pattern), pattern))
    if expected is not None:
        assert_same_rows(kept, expected)
    return kept


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per (path, word)."""
    return count_words(common.text_lines(spark, root), by=["path"])


def concordance(spark: SparkSession, root: str, files: str | None = None) -> DataFrame:
    """Where each word stands: word, path, lines (their numbers, ascending) and count (its occurrences in the file).

    ``files`` is a path or glob of text files, whose lines are numbered from 1,
    instead of the table of lines in ``root``.
    """
    lines = read_numbered_lines(spark, files) if files else common.text_lines(spark, root)
    return extract_words(lines, keep=["path", "line_no"]).groupBy("word", "path").agg(
        F.sort_array(F.collect_set("line_no")).alias("lines"), F.count(F.lit(1)).alias("count"))


def approx_distinct_words(spark: SparkSession, root: str, log_size: int = 15) -> DataFrame:
    """Estimated vocabulary and exact word occurrences per collection, and over all files as collection ``*``.

    A file's collection is the second part of its path, or the whole path if
    it has one part.  Each collection is read once into a sketch of 2 **
    ``log_size`` buckets (about 0.6 % error at 15); the total merges the sketches.
    """
    path = F.col("path")
    collection = F.when(F.contains(path, F.lit("/")), F.split_part(path, F.lit("/"), F.lit(2))).otherwise(path)
    words = common.text_lines(spark, root).select(
        collection.alias("collection"), F.explode_outer(F.regexp_extract_all("line", F.lit(WORD), 0)).alias("word"))
    sketches = words.groupBy("collection").agg(F.hll_sketch_agg("word", log_size).alias("sketch"), F.count("word").alias("n"))
    return sketches.select(F.explode(F.array("collection", F.lit("*"))).alias("collection"), "sketch", "n").groupBy(
        "collection").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("words_estimate"),
                          F.sum("n").alias("occurrences"))


def line_stats_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per path: lines, blank_lines, words, distinct_words, max_line_chars.

    Line statistics are one aggregation by path; distinct words are a
    second aggregation of (path, word) pairs, partially combined before the
    shuffle, joined back on path.
    """
    lines = common.text_lines(spark, root)
    per_line = lines.select(
        "path", F.col("line"), F.size(F.regexp_extract_all("line", F.lit("[A-Za-z']+"), 0)).alias("n_words")
    )
    stats = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(F.col("line"))).alias("blank_lines"),
        F.sum("n_words").cast("bigint").alias("words"),
        F.max(F.length("line")).cast("bigint").alias("max_line_chars"),
    )
    distinct = extract_words(lines, keep=["path"]).distinct().groupBy("path").agg(
        F.count(F.lit(1)).alias("distinct_words")
    )
    return stats.join(distinct, "path", "left").select(
        "path", "lines", "blank_lines", "words",
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"), "max_line_chars",
    )


def windowed_word_rows(messages: DataFrame, size: str = WORD_WINDOW,
                       observation: Observation | None = None) -> DataFrame:
    """Per (window, word): count and the earliest publish_ts of a counted message.

    Every distinct message's value is one line of text, valid JSON or not.
    """
    msgs = distinct_messages(messages.select("message_id", "publish_ts", "value"))
    if observation is not None:
        msgs = with_blank_line_metric(msgs, observation, line_col="value")
    return count_per_window(extract_words(msgs, "value", keep=["publish_ts"]), "publish_ts", size)


def count_per_window(words: DataFrame, time: str, size: str) -> DataFrame:
    """word, count and window_timestamp (the word's earliest time in the window) per tumbling window and word."""
    return (
        words.groupBy(F.window(time, size).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"), F.min(time).alias("window_timestamp"))
        .select("word", "count", "window_timestamp")
    )


def windowed_word_count(spark: SparkSession, root: str, minutes: int = 1, path: str | None = None,
                        observation: Observation | None = None) -> DataFrame:
    """Word counts per window of the message topic, appended to a schema-checked table; returns this run's rows."""
    location = path or f"{work_path(spark, 'windowed_word_count')}/words"
    check_schema(WINDOWED_WORDS_TABLE, existing_schema(spark, None, location), "windowed word table")
    rows = windowed_word_rows(common.feed(spark, root), f"{minutes} minutes",
                              observation or Observation("windowed_word_count"))
    rows = materialize(rows)
    append_table(rows, location)
    return rows


def windowed_word_count_files(spark: SparkSession, root: str, minutes: int = 1, path: str | None = None,
                              observation: Observation | None = None, files: str | None = None) -> DataFrame:
    """Word counts per window of each line's own time, appended to a schema-checked table; returns this run's rows.

    Lines come from the ``transcript_lines`` table, or with ``files`` (a path
    or glob) from text files, whose lines all have their file's time.
    """
    location = path or f"{work_path(spark, 'windowed_word_count_files')}/words"
    check_schema(WINDOWED_WORDS_TABLE, existing_schema(spark, None, location), "windowed word table")
    if files:
        lines = spark.read.text(files).select(
            F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("spoken_ts"))
    else:
        lines = load_table(spark, root, "transcript_lines").select("line", "spoken_ts")
    lines = with_blank_line_metric(lines, observation or Observation("windowed_word_count_files"))
    rows = materialize(count_per_window(extract_words(lines, keep=["spoken_ts"]), "spoken_ts", f"{minutes} minutes"))
    append_table(rows, location)
    return rows


def tf_idf_per_file(spark: SparkSession, root: str) -> DataFrame:
    """path, word, count and score: the word's share of its file times log(files / files that hold it).

    Only files with a word count.  Totals are sums over (path, word) counts,
    which are computed once.
    """
    counts = materialize(word_count_per_file(spark, root))
    per_file = counts.groupBy("path").agg(F.sum("count").alias("words"))
    per_word = counts.groupBy("word").agg(F.count("path").alias("holding"))
    files = per_file.select(F.count("path")).scalar()
    return counts.join(per_file, "path").join(per_word, "word").select(
        "path", "word", "count", (F.col("count") / F.col("words") * F.log(files / F.col("holding"))).alias("score"))


# DuckDB statements over tables registered under their own names; each states
# what the query of the same name returns.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count, word || ': ' || CAST(count(*) AS VARCHAR) AS value
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
"""

WINDOWED_WORD_COUNT_FILES_SQL = """
SELECT word, count(*) AS count, min(spoken_ts) AS window_timestamp
FROM (SELECT spoken_ts, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM transcript_lines)
GROUP BY date_trunc('minute', spoken_ts), word
"""

TF_IDF_PER_FILE_SQL = """
WITH counts AS (
  SELECT path, word, count(*) AS count
  FROM (SELECT path, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines) GROUP BY path, word
)
SELECT path, word, count, count / sum(count) OVER (PARTITION BY path)
       * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
FROM counts
"""

WORD_COUNT_PER_FILE_SQL = """
SELECT path, word, count(*) AS count
FROM (SELECT path, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY path, word
"""

CONCORDANCE_SQL = """
SELECT word, path, list_sort(list(DISTINCT line_no)) AS lines, count(*) AS count
FROM (SELECT path, line_no, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word, path
"""

LINE_STATS_PER_FILE_SQL = """
WITH words AS (
  SELECT path, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
)
SELECT l.path, l.lines, l.blank_lines, l.words, coalesce(d.distinct_words, 0) AS distinct_words, l.max_line_chars
FROM (
  SELECT path, count(*) AS lines,
         count(*) FILTER (WHERE regexp_full_match(line, '[\\x00-\\x20]*')) AS blank_lines,
         sum(len(regexp_extract_all(line, '[A-Za-z'']+'))) AS words,
         max(length(line)) AS max_line_chars
  FROM text_lines GROUP BY path
) l
LEFT JOIN (SELECT path, count(DISTINCT word) AS distinct_words FROM words GROUP BY path) d ON l.path = d.path
"""
