"""Graph jobs over the feed: account influence, keyword centrality and reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators.graph import pagerank, tree_roots, undirected_pagerank
from textpulse.operators.language import entity_mentions, neighbours, tagged_arrays
from textpulse.operators.posts import parse_posts, payload_field
from textpulse.plans import common
from textpulse.plans.feed import mentions
from textpulse.plans.trends import is_trend_term
from textpulse.sources.tables import load_messages, materialize


def mention_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts over the directed, weighted mention graph.

    The posting account is the payload's user.screen_name (lower-cased);
    every @mention adds weight 1 from it to the mentioned handle, and
    self-mentions are ignored.  Every posting account and every mentioned
    handle is a node.
    """
    posts = common.posts(spark, root, extra={"source": payload_field("string", "$.user.screen_name")}).where(
        F.col("source").isNotNull()
    ).withColumn("source", F.lower("source"))
    edges = mentions(posts, "source")
    edges = edges.where(F.col("source") != F.col("handle")).groupBy(
        F.col("source").alias("src"), F.col("handle").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    nodes = posts.select(F.col("source").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    return pagerank(edges, nodes, damping).select(F.col("node").alias("handle"), "score")


def keyword_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of trend terms over their co-occurrence graph.

    Per post, the adjectives and cleaned nouns are kept in text order and
    lower-cased; each pair of consecutive kept tokens with different terms
    adds weight 1 to their undirected edge.
    """
    tokens = tagged_arrays(common.posts(spark, root), common.tag_lexicon(spark, root), "text", ["message_id"])
    kept = F.transform(F.filter("tokens", lambda t: is_trend_term(t["token"], t["tag"])), lambda t: F.lower(t["token"]))
    # Terms and links are counted apart, so the feed is parsed and tagged into a table first.
    terms, links = neighbours(materialize(tokens.select(kept.alias("words"))))
    return undirected_pagerank(links, terms.select(F.col("term").alias("node")), damping).select(F.col("node").alias("term"), "score")


def entity_cooccurrence_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of entities over the graph of names mentioned in one post of ``event_feed``: name, score.

    An edge weighs as many posts as mention both names; names that are never
    mentioned with another are nodes too.
    """
    posts = parse_posts(load_messages(spark, root, "event_feed"))
    named = entity_mentions(posts, common.gazetteer(spark, root)).select("message_id", "name").distinct()
    names = materialize(named.groupBy("message_id").agg(F.collect_set("name").alias("names")))
    pairs = names.select(F.explode("names").alias("src"), "names").select("src", F.explode("names").alias("dst"))
    edges = pairs.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count("src").cast("double").alias("weight"))
    return pagerank(edges, names.select(F.explode("names").alias("node")), damping).select(F.col("node").alias("name"), "score")


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Thread root and depth of every post, following in_reply_to_status_id links.

    Posts are identified by their payload id (JSON integer), one per id; a
    reply whose parent is not in the feed starts its own thread.
    """
    posts = common.posts(spark, root, extra={
        "post_id": payload_field("bigint", "$.id"),
        "reply_to": payload_field("bigint", "$.in_reply_to_status_id"),
    }).where(F.col("post_id").isNotNull())
    ids = posts.groupBy("post_id").agg(F.min("reply_to").alias("reply_to"))
    known = ids.select(F.col("post_id").alias("pid"))
    parents = ids.join(known, (F.col("reply_to") == F.col("pid")) & (F.col("reply_to") != F.col("post_id")), "left")
    forest = parents.select(F.col("post_id").alias("id"), F.col("pid").alias("parent"))
    return tree_roots(forest).select(F.col("id").alias("post_id"), F.col("root").alias("root_id"), "depth")
