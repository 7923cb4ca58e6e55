"""Jobs that plug user code into the feed: sentence flat map and a scoring client."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators.custom import flat_map_rows as flat_map, map_with_client as map_client
from textpulse.operators.language import analyze_texts
from textpulse.plans import common
from textpulse.sources.merge import Merge, hash_part, merge, read_merged
from textpulse.sources.tables import materialize, stored_table, work_path

# Sentence ends: '.', '!' or '?' runs followed by white space or the end.
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
# Analysis tokens, the same rule the Spark tokenizer applies.
TOKEN = re.compile(r"https?://[^\x00-\x20]*|[^\W_]+|[^\x00-\x20]")


def split_sentences(row: dict) -> list[dict]:
    """User code: one output row per non-blank sentence of a post, with its window."""
    text = row["text"] or ""
    parts = [p.strip() for p in SENTENCE_END.split(text)]
    return [
        {"message_id": row["message_id"], "window_start": row["window_start"], "sentence_no": i, "sentence": p}
        for i, p in enumerate(q for q in parts if q)
    ]


def flat_map_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split every post into sentences with user code that also sees the post's 30-second window."""
    posts = common.posts(spark, root).select("message_id", "publish_ts", "text")
    return flat_map(posts, split_sentences,
                    "message_id bigint, window_start timestamp, sentence_no int, sentence string",
                    ts_col="publish_ts", window="30 seconds")


class LexiconScoringClient:
    """A stand-in for a remote scoring service: polarity from a Parquet table of term and weight that it loads once."""

    def __init__(self, table: str):
        rows = stored_table(table)
        self.weights = dict(zip(rows["term"].to_pylist(), rows["weight"].to_pylist(), strict=True))

    def score(self, text: str) -> float:
        hits = [self.weights[t.lower()] for t in TOKEN.findall(text) if t.lower() in self.weights]
        scale = sum(abs(w) for w in hits)
        return sum(hits) / scale if scale else 0.0


def map_with_client(spark: SparkSession, root: str, max_in_flight: int = 20) -> DataFrame:
    """Score every post through a per-partition client, with bounded concurrency and captured errors.

    The clean sentiment lexicon is written to the shared folder, and each
    partition's client loads it from there; it never passes through the driver.
    """
    table = work_path(spark, "map_with_client", "weights")
    common.sentiment_lexicon(spark, root).select("term", "weight").write.parquet(table)
    posts = common.posts(spark, root).select("message_id", "text")
    scored = map_client(posts, lambda: LexiconScoringClient(table), lambda c, text: c.score(text),
                        input_col="text", keep=["message_id"], result_type="double",
                        max_in_flight=max_in_flight)
    return scored.select("message_id", F.col("result").alias("sentiment"), "error")


ANSWER = "struct<nouns:array<string>,adjs:array<string>,sentiment:float>"
ANSWERS_SCHEMA = "key string, text string, nouns array<string>, adjs array<string>, sentiment float, error string"


def annotate_new_texts(spark: SparkSession, root: str, store: str | None = None,
                       make_client: Callable[[], Any] | None = None, call: Callable[[Any, str], dict[str, Any]] | None = None,
                       max_in_flight: int = 20, attempts: int = 3, wait: float = 1.0) -> DataFrame:
    """Ask a language service about each distinct post text once, and keep its answers: one row per text.

    ``make_client`` and ``call`` are as in :func:`textpulse.operators.custom.map_with_client`;
    an answer is a dict with nouns, adjs and sentiment.  Without a client the
    lexicons answer.  The store keeps the answers, and which message holds which
    text, so later runs ask only about new texts and those whose call failed.
    """
    store = store or work_path(spark, "annotate_new_texts")
    key = F.sha2("text", 256).alias("key")
    # New texts and their holders are found apart, so the feed is parsed into a table first.
    posts = materialize(common.posts(spark, root).select("message_id", "text"))
    stored = read_merged(spark, store, "answers", ANSWERS_SCHEMA)
    new = posts.select("text").unionByName(stored.where(F.col("error").isNotNull()).select("text")).distinct().join(
        stored.where(F.col("error").isNull()).select("text"), "text", "left_anti")
    if make_client is None or call is None:
        answers = analyze_texts(new, common.tag_lexicon(spark, root), common.sentiment_lexicon(spark, root), "text").withColumn(
            "error", F.lit(None).cast("string"))
    else:
        asked = map_client(new.withColumn("asked", F.col("text")), make_client, call, "asked", ["text"], ANSWER, max_in_flight,
                           attempts=attempts, wait=wait)
        answers = asked.select("text", "result.*", "error")
    answered = F.col("error").isNull()
    merge(spark, store, {
        "answers": Merge(answers.select(key, "*"), ["key"], [
            F.max_by(c, answered).alias(c) for c in ("text", "nouns", "adjs", "sentiment", "error")], hash_part("key")),
        "posts": Merge(posts.select("message_id", key), ["message_id"], [F.min("key").alias("key")], hash_part("message_id"))})
    holders = read_merged(spark, store, "posts", "message_id bigint, key string").groupBy("key").agg(F.count(F.lit(1)).alias("posts"))
    return read_merged(spark, store, "answers", ANSWERS_SCHEMA).join(holders, "key").select(
        "text", "posts", "nouns", "adjs", "sentiment", "error")
