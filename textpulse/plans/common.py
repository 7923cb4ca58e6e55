"""Inputs shared by the jobs: parsed posts and cleaned lexicons of a table folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators import lexicons
from textpulse.operators.posts import parse_posts
from textpulse.operators.windows import use_utc
from textpulse.sources.tables import load_messages, load_table


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread an input that arrives in too few splits over the cluster's cores.

    A table stored as one large row group is read by a single task, which
    would then parse every payload alone.  Only in that case the rows are
    redistributed (by ``keys`` when given, so a later aggregation on them
    needs no second shuffle); a table with enough splits is left as read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > cores:
        return df
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if keys else df.repartition(parts)


def feed(spark: SparkSession, root: str, table: str = "feed_messages") -> DataFrame:
    """A raw message feed of ``root`` (spread by message_id when stored in few splits)."""
    use_utc(spark)
    return spread(load_messages(spark, root, table), "message_id")


def posts(spark: SparkSession, root: str, extra: Mapping[str, Column] | None = None,
          table: str = "feed_messages") -> DataFrame:
    """Valid posts of a feed, one per message_id (see :func:`parse_posts`)."""
    return parse_posts(feed(spark, root, table), extra)


def unordered_pairs(items: Column) -> Column:
    """All unordered pairs (a < b) of a sorted distinct array column, as structs (a, b)."""
    return F.flatten(F.transform(
        items, lambda x, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda y: F.struct(x.alias("a"), y.alias("b")))
    ))


def tag_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned part-of-speech lexicon of ``root``."""
    return lexicons.clean_tag_lexicon(load_table(spark, root, "tag_lexicon"))


def sentiment_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned sentiment lexicon of ``root``."""
    return lexicons.clean_sentiment_lexicon(load_table(spark, root, "sentiment_lexicon"))


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned gazetteer of ``root``."""
    return lexicons.clean_gazetteer(load_table(spark, root, "gazetteer"))


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the text files of ``root``: path, line_no, line."""
    use_utc(spark)
    return spread(load_table(spark, root, "text_lines"))
