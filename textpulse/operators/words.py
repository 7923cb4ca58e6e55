"""Word counting over lines of text.

Words are maximal runs of ASCII letters and apostrophes, case kept.  The
count is one ``explode`` and a hash aggregation with map-side partial
aggregation, so frequent words are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from textpulse.functions.patterns import BLANK_LINE, DEFAULT_FILTER, WORD, full_match


def extract_words(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence (column ``word``); lines without words add nothing."""
    keep = keep or []
    return lines.select(*keep, F.explode(F.regexp_extract_all(F.col(line_col), F.lit(WORD), 0)).alias("word"))


def count_words(lines: DataFrame, line_col: str = "line", by: list[str] | None = None) -> DataFrame:
    """Occurrences per distinct word (and per ``by`` columns): *by, word, count."""
    by = by or []
    return extract_words(lines, line_col, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Add ``value``: the word, a colon, a space and the count."""
    return counts.withColumn("value", F.concat(F.col("word"), F.lit(": "), F.col("count").cast("string")))


def is_blank(line: Column) -> Column:
    """True for lines made only of characters U+0000..U+0020 (empty lines included)."""
    return line.rlike(BLANK_LINE)


def with_blank_line_metric(lines: DataFrame, observation: Observation, line_col: str = "line") -> DataFrame:
    """Attach the ``emptyLines`` metric, collected in the same pass as the main job."""
    return lines.observe(observation, F.count_if(is_blank(F.col(line_col))).alias("emptyLines"))


def full_match_expr(col: Column, pattern: str = DEFAULT_FILTER) -> Column:
    """True when the whole value matches ``pattern`` (case-sensitive)."""
    return col.rlike(full_match(pattern))


def with_match_metrics(counts: DataFrame, observation: Observation, pattern: str = DEFAULT_FILTER) -> DataFrame:
    """Attach matchedWords / unmatchedWords over distinct words."""
    m = full_match_expr(F.col("word"), pattern)
    return counts.observe(observation, F.count_if(m).alias("matchedWords"), F.count_if(~m).alias("unmatchedWords"))


def filter_full_match(counts: DataFrame, pattern: str = DEFAULT_FILTER) -> DataFrame:
    """Keep rows whose word matches ``pattern`` as a whole."""
    return counts.where(full_match_expr(F.col("word"), pattern))
