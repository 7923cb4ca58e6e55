"""Per-post and per-document language analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators import language
from textpulse.operators.context_tags import tag_in_context
from textpulse.plans import common
from textpulse.sources.tables import load_table, materialize


def clean_tag_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """One tag per lower-cased term (the lexicon every tagging job uses)."""
    return common.tag_lexicon(spark, root)


def clean_sentiment_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """One mean weight per lower-cased term."""
    return common.sentiment_lexicon(spark, root)


def clean_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """One entity type per trimmed name."""
    return common.gazetteer(spark, root)


def tag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every post: message_id, pos, token, tag, begin_offset (UTF-16)."""
    return language.tag_tokens(common.posts(spark, root), common.tag_lexicon(spark, root))


def tag_tokens_in_context(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every post, tagged by their sentence instead of the lexicon alone; ``model_path`` keeps the model for reuse."""
    return tag_in_context(common.posts(spark, root).select("message_id", "text"), load_table(spark, root, "tag_lexicon"),
                          model_path)


def terms_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per post: its NOUN list and its ADJ list (text order, duplicates kept)."""
    return language.terms_by_tag(common.posts(spark, root), common.tag_lexicon(spark, root))


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """One polarity score per post."""
    return language.score_sentiment(common.posts(spark, root), common.sentiment_lexicon(spark, root))


def analyze_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per post: nouns, adjs (text order) and polarity."""
    return language.analyze_texts(common.posts(spark, root), common.tag_lexicon(spark, root),
                                  common.sentiment_lexicon(spark, root))


def annotate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per post: tokens, polarity and entities in one record, with an error column."""
    # Three analyses read the texts, so the feed is parsed into a table first.
    posts = materialize(common.posts(spark, root).select("message_id", "text"))
    return language.annotate_texts(posts, common.tag_lexicon(spark, root),
                                   common.sentiment_lexicon(spark, root), common.gazetteer(spark, root))


def analyze_documents(spark: SparkSession, root: str) -> DataFrame:
    """The per-text analysis record over the document corpus (one row per document)."""
    docs = common.spread(load_table(spark, root, "documents").select("doc_id", "text"))
    return language.analyze_texts(docs, common.tag_lexicon(spark, root), common.sentiment_lexicon(spark, root),
                                  id_col="doc_id")


# DuckDB statements over the raw lexicon tables, stating what the cleaners return.
CLEAN_TAG_LEXICON_SQL = """
SELECT term, min(tag) AS tag
FROM (SELECT lower(regexp_replace(term, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS term, tag
      FROM tag_lexicon WHERE tag IS NOT NULL)
WHERE length(term) > 0
GROUP BY term
"""

CLEAN_SENTIMENT_LEXICON_SQL = """
SELECT term, avg(weight) AS weight
FROM (SELECT lower(regexp_replace(term, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS term, weight
      FROM sentiment_lexicon WHERE weight IS NOT NULL)
WHERE length(term) > 0
GROUP BY term
"""

CLEAN_GAZETTEER_SQL = """
SELECT name, min(type) AS type
FROM (SELECT regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name, type
      FROM gazetteer WHERE type IS NOT NULL)
WHERE length(name) > 0
GROUP BY name
"""
