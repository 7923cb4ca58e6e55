"""Cleaning of the raw lookup tables into one row per key.

The raw lexicons repeat terms, mix letter case and carry stray blanks; a
lookup join against them as they are would multiply counts.  Each cleaner
returns a table with a unique key, built with one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.patterns import EDGE_CONTROL_OR_SPACE


def trim_control(col):
    """Strip characters U+0000..U+0020 from both ends of a string column."""
    return F.regexp_replace(col, EDGE_CONTROL_OR_SPACE, "")


def clean_tag_lexicon(raw: DataFrame) -> DataFrame:
    """One part-of-speech tag per trimmed, lower-cased term.

    Rows with a null tag or an empty term are dropped; a term with several
    tags keeps the smallest in code-point order, so repeated rows and case
    variants do not matter.
    """
    return (
        raw.where(F.col("tag").isNotNull())
        .select(F.lower(trim_control(F.col("term"))).alias("term"), F.col("tag"))
        .where(F.length("term") > 0)
        .groupBy("term")
        .agg(F.min("tag").alias("tag"))
    )


def clean_sentiment_lexicon(raw: DataFrame) -> DataFrame:
    """One weight per trimmed, lower-cased term: the mean of its non-null weights."""
    return (
        raw.where(F.col("weight").isNotNull())
        .select(F.lower(trim_control(F.col("term"))).alias("term"), F.col("weight"))
        .where(F.length("term") > 0)
        .groupBy("term")
        .agg(F.avg("weight").alias("weight"))
    )


def clean_gazetteer(raw: DataFrame) -> DataFrame:
    """One entity type per trimmed name (case kept): the smallest type in code-point order."""
    return (
        raw.select(trim_control(F.col("name")).alias("name"), F.col("type"))
        .where((F.length("name") > 0) & F.col("type").isNotNull())
        .groupBy("name")
        .agg(F.min("type").alias("type"))
    )
