"""Jobs over the post feed: validation, volume, authors, hashtags, links and sentiment.

Every job starts from :func:`textpulse.plans.common.posts` (valid posts, one
per message_id) or from the distinct messages, and ends in one grouped
aggregation; shares use a second, small aggregation over the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions import payload as P
from textpulse.functions.patterns import EMOJI, HASHTAG, LINK_HOST, MENTION, SOURCE_CLIENT, TOKEN
from textpulse.operators.language import entity_mentions, mention_sentiment, score_sentiment, tag_tokens
from textpulse.operators.posts import (
    author_id,
    distinct_messages,
    filter_language as keep_language,
    invalid_messages,
    message_validity,
    parse_posts as parse_valid_posts,
    payload_field,
    post_event_times as event_times,
    validate_messages,
)
from textpulse.operators.windows import TREND_WINDOW
from textpulse.plans import common
from textpulse.sources.merge import Merge, commit_parts, hash_part, last_commit, merge, parts_of, read_merged
from textpulse.sources.tables import append_table, materialize, work_path
from textpulse.sources.topics import publish_messages, text_messages

# ---------------------------------------------------------------- messages


def parse_posts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid posts (message_id, publish_ts, text, lang); invalid messages go to a quarantine table.

    Validation runs once: the checked messages are staged in the shared
    folder, then split into the posts table and the quarantine table.
    """
    out = out_dir or work_path(spark, "parse_posts")
    checked = validate_messages(common.feed(spark, root)).select(
        "message_id", "publish_ts", "value", "reason",
        F.try_variant_get("payload", "$.text", "string").alias("text"),
        F.try_variant_get("payload", "$.lang", "string").alias("lang"),
    )
    staged = materialize(distinct_messages(checked))
    append_table(staged.where(F.col("reason").isNotNull()).select("message_id", "publish_ts", "value", "reason"),
                 f"{out}/quarantine")
    posts = staged.where(F.col("reason").isNull()).select("message_id", "publish_ts", "text", "lang")
    append_table(posts, f"{out}/posts")
    return posts


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid messages with their reason, one per message_id."""
    return invalid_messages(common.feed(spark, root))


def dedupe_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per message_id with all its columns, written to a table."""
    path = f"{out_dir or work_path(spark, 'dedupe_messages')}/messages"
    rows = materialize(distinct_messages(common.feed(spark, root)))
    append_table(rows, path)
    return rows


def post_event_times(spark: SparkSession, root: str, label: str = "ts_ms") -> DataFrame:
    """Event time per distinct message: the ``label`` attribute when usable, else publish_ts."""
    return event_times(common.feed(spark, root), label)


def filter_language(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Posts in one language with lower-cased text."""
    return keep_language(common.posts(spark, root), lang)


def posts_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts and invalid messages per 30-second window."""
    msgs = message_validity(common.feed(spark, root))
    return (
        msgs.groupBy(F.window("publish_ts", TREND_WINDOW).alias("w"))
        .agg(F.count_if(F.col("reason").isNull()).alias("valid_posts"),
             F.count_if(F.col("reason").isNotNull()).alias("invalid_messages"))
        .select(F.col("w.start").alias("window_start"), "valid_posts", "invalid_messages")
    )


def parse_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid messages per 30-second window and first failing reason."""
    msgs = message_validity(common.feed(spark, root)).where(F.col("reason").isNotNull())
    return (
        msgs.groupBy(F.window("publish_ts", TREND_WINDOW).alias("w"), "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), "reason", "messages")
    )


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Messages per (key path, JSON type) over payloads that are one JSON object.

    Repeated keys are allowed here (the last value counts), so the payload is
    parsed leniently.  Key paths are each top-level key and ``user.<key>``
    for the keys of a top-level ``user`` object.
    """
    msgs = distinct_messages(common.feed(spark, root).select("message_id", "value"))
    P.allow_duplicate_keys(spark)
    parsed = msgs.select(P.parse_value(F.col("value")).alias("v"), P.is_object_text(F.col("value")).alias("is_object"))
    objects = parsed.where(F.col("v").isNotNull() & F.col("is_object"))
    as_map = "map<string,variant>"
    top = objects.select(F.explode(F.try_variant_get("v", "$", as_map)).alias("key", "val"))
    user = objects.select(F.explode(F.try_variant_get("v", "$.user", as_map)).alias("key", "val"))
    keys = top.select("key", "val").unionByName(
        user.select(F.concat(F.lit("user."), F.col("key")).alias("key"), "val")
    )
    return keys.groupBy(F.col("key").alias("key_path"), P.json_type(F.col("val")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages")
    )


# ------------------------------------------------------------------- posts


def language_mix_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (30-second window, lang) and their share of the window's posts."""
    counts = (
        common.posts(spark, root)
        .groupBy(F.window("publish_ts", TREND_WINDOW).alias("w"), "lang")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("w.start").alias("window_start"), "lang", "posts")
    )
    total = F.sum("posts").over(Window.partitionBy("window_start"))
    return counts.withColumn("share", F.col("posts") / total)


def _window_counts(rows: DataFrame, key: str, out: str = "count") -> DataFrame:
    return (
        rows.groupBy(F.window("publish_ts", TREND_WINDOW).alias("w"), key)
        .agg(F.count(F.lit(1)).alias(out))
        .select(F.col("w.start").alias("window_start"), key, out)
    )


def hashtag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences per 30-second window (case and '#' kept)."""
    tags = common.posts(spark, root).select(
        "publish_ts", F.explode(F.regexp_extract_all("text", F.lit(HASHTAG), 0)).alias("hashtag")
    )
    return _window_counts(tags, "hashtag")


def emoji_trends(spark: SparkSession, root: str) -> DataFrame:
    """Emoji occurrences (U+1F300..U+1FAFF) per 30-second window."""
    emoji = common.posts(spark, root).select(
        "publish_ts", F.explode(F.regexp_extract_all("text", F.lit(EMOJI), 0)).alias("emoji")
    )
    return _window_counts(emoji, "emoji")


def link_domain_trends(spark: SparkSession, root: str) -> DataFrame:
    """Linked host names per 30-second window (the links the noun branch drops)."""
    tokens = common.posts(spark, root).select(
        "publish_ts", F.explode(F.regexp_extract_all("text", F.lit(TOKEN), 0)).alias("token")
    )
    links = tokens.where(F.col("token").startswith("http://") | F.col("token").startswith("https://"))
    hosts = links.select("publish_ts", F.lower(F.regexp_extract("token", LINK_HOST, 1)).alias("host")).where(
        F.length("host") > 0
    )
    return _window_counts(hosts, "host")


def mentions(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per @mention in each post: message_id, handle (lower-cased) and the columns ``keep``."""
    return posts.select(
        "message_id", *keep, F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("handle")
    ).withColumn("handle", F.lower("handle"))


def top_mentioned_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most mentioned handles (ties by handle), ranked from 1."""
    counts = mentions(common.posts(spark, root)).groupBy("handle").agg(F.count(F.lit(1)).alias("mentions"))
    return _top_k(counts, k, [F.col("mentions").desc(), F.col("handle")]).select("rank", "handle", "mentions")


def _top_k(rows: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top k and only those k rows per task reach the final merge.
    """
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def post_sources(spark: SparkSession, root: str) -> DataFrame:
    """Posts per posting client (from the payload's source link) and their share."""
    posts = common.posts(spark, root, extra={"source": payload_field("string", "$.source")})
    client = F.regexp_extract(F.col("source"), SOURCE_CLIENT, 1)
    has_shape = F.coalesce(F.col("source").rlike(SOURCE_CLIENT), F.lit(False))
    counts = posts.select(F.when(has_shape, client).otherwise(F.lit("(unknown)")).alias("client")).groupBy(
        "client"
    ).agg(F.count(F.lit(1)).alias("posts"))
    total = counts.select(F.sum("posts")).scalar()
    return counts.withColumn("share", F.col("posts") / total)


def duplicate_post_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts held by two or more posts: posts, first_publish_ts, distinct authors."""
    posts = common.posts(spark, root, extra={"author_id": author_id()}).where(F.length("text") > 0)
    return (
        posts.groupBy("text")
        .agg(F.count(F.lit(1)).alias("posts"), F.min("publish_ts").alias("first_publish_ts"),
             F.count_distinct("author_id").alias("authors"))
        .where(F.col("posts") >= 2)
    )


def publish_post_texts(spark: SparkSession, root: str, label: str = "ts_ms",
                       topic_dir: str | None = None) -> DataFrame:
    """Republish each non-empty post text with its publish time (epoch ms) as an attribute."""
    msgs = text_messages(common.posts(spark, root).select("message_id", "publish_ts", "text"), "text",
                         label=label, ts_col="publish_ts").select("message_id", "value", "attributes")
    location = topic_dir or f"{work_path(spark, 'publish_post_texts')}/topic"
    staged = materialize(msgs)
    publish_messages(staged, location)
    return staged


# ----------------------------------------------------------------- authors


def author_posts(spark: SparkSession, root: str, **extra) -> DataFrame:
    """Posts with a JSON-integer ``user.id`` as author_id (others are left out)."""
    return common.posts(spark, root, extra={"author_id": author_id(), **extra}).where(
        F.col("author_id").isNotNull()
    )


def author_activity_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (one-minute window, author) and share of the window's authored posts."""
    counts = (
        author_posts(spark, root)
        .groupBy(F.window("publish_ts", "1 minute").alias("w"), "author_id")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("w.start").alias("window_start"), "author_id", "posts")
    )
    totals = counts.groupBy("window_start").agg(F.sum("posts").alias("all_posts"))
    return counts.join(totals, "window_start").select("window_start", "author_id", "posts",
                                                      (F.col("posts") / F.col("all_posts")).alias("share"))


def approx_distinct_authors_per_window(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per one-minute window, with exact post counts."""
    return (
        author_posts(spark, root)
        .groupBy(F.window("publish_ts", "1 minute").alias("w"))
        .agg(F.approx_count_distinct("author_id", rsd).alias("authors_estimate"),
             F.count(F.lit(1)).alias("posts"))
        .select(F.col("w.start").alias("window_start"), "authors_estimate", "posts")
    )


def top_authors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k authors with most posts (ties by smaller id) and their latest screen name."""
    posts = author_posts(spark, root, screen_name=payload_field("string", "$.user.screen_name"))
    per_author = posts.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max_by("screen_name", F.struct("publish_ts", "message_id")).alias("screen_name"),
    )
    return _top_k(per_author, k, [F.col("posts").desc(), F.col("author_id")]).select(
        "rank", "author_id", "screen_name", "posts"
    )


def author_sessions(spark: SparkSession, root: str, gap: str = "5 minutes") -> DataFrame:
    """Activity sessions per author: a new one starts after a quiet gap of at least ``gap``.

    Posts are first grouped into sessions within each hour, so no task sorts
    all posts of a busy author; sessions that meet across the hour are then
    joined, which takes one row per session and hour.
    """
    posts = author_posts(spark, root).select(
        "author_id", F.date_trunc("hour", "publish_ts").alias("hour"), F.col("publish_ts").alias("first"),
        F.col("publish_ts").alias("last"), F.lit(1).alias("posts"))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("first", "last")
        quiet = F.col("first") >= F.lag("last").over(w) + F.expr(f"INTERVAL {gap}")
        numbered = rows.withColumn("start", F.coalesce(quiet, F.lit(False)).cast("int")).withColumn(
            "session", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return numbered.groupBy(*keys, "session").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts"))

    return joined(joined(posts, "author_id", "hour"), "author_id").select(
        "author_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "posts")


PROFILE_SCHEMA = ("author_id bigint, screen_name string, name string, followers_count bigint, verified boolean, "
                  "last_seen timestamp, last_message_id bigint")
PROFILE_FIELDS = ["screen_name", "name", "followers_count", "verified", "last_seen", "last_message_id"]


def upsert_profiles(posts: DataFrame, store: str) -> None:
    """Merge posts into the stored profiles, one row per author: the newest post wins, ties go to the larger message_id."""
    rows = posts.select("author_id", "screen_name", "name", "followers_count", "verified",
                        F.col("publish_ts").alias("last_seen"), F.col("message_id").alias("last_message_id"))
    newest = F.struct("last_seen", "last_message_id")
    merge(posts.sparkSession, store, {"profiles": Merge(
        rows, ["author_id"], [F.max_by(c, newest).alias(c) for c in PROFILE_FIELDS], hash_part("author_id"))})


def latest_author_profiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert each author's latest profile into a stored table and return the current profiles.

    An older post never replaces a newer profile, and the same batch again
    changes nothing.
    """
    posts = author_posts(
        spark, root,
        screen_name=payload_field("string", "$.user.screen_name"),
        name=payload_field("string", "$.user.name"),
        followers_count=payload_field("bigint", "$.user.followers_count"),
        verified=payload_field("boolean", "$.user.verified"),
    )
    store = store or work_path(spark, "author_profiles")
    upsert_profiles(posts, store)
    return read_merged(spark, store, "profiles", PROFILE_SCHEMA).drop("last_message_id")


def remaining_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the feed into a stored posts table without the posts that their authors withdrew, and return the table.

    A delete notice names the payload ``id`` of a post in ``delete.status.id``.
    The store keeps all notices, so a post is left out also when it arrives, or
    is retried, in a later run than its notice.  Posts and notices of one id are
    in parts of one number: a run reads and rewrites only the parts it touches.
    """
    store = store or work_path(spark, "remaining_posts")
    checked = validate_messages(common.feed(spark, root)).where(
        F.col("reason").isNull() | ~F.col("reason").isin("not_json", "not_object", "duplicate_key"))
    new = materialize(distinct_messages(checked.select(
        "message_id", payload_field("bigint", "$.id").alias("post_id"), "publish_ts",
        F.try_variant_get("payload", "$.text", "string").alias("text"),
        F.try_variant_get("payload", "$.lang", "string").alias("lang"),
        F.col("reason").isNull().alias("is_post"), payload_field("bigint", "$.delete.status.id").alias("withdrawn"))))
    posts = new.where("is_post").drop("is_post", "withdrawn")
    notices = new.where(F.col("withdrawn").isNotNull()).select(F.col("withdrawn").alias("post_id"))

    part = hash_part(F.coalesce("post_id", "message_id"))
    touched = parts_of(posts, part) | parts_of(notices, hash_part("post_id"))
    last = last_commit(spark, store)
    notices = read_merged(spark, store, "notices", notices.schema, touched, last).unionByName(notices).distinct()
    posts = distinct_messages(read_merged(spark, store, "posts", posts.schema, touched, last).unionByName(posts))
    # Posts without an id can't be withdrawn; they stay out of the join, where all of them would meet in one task.
    kept = posts.where(F.col("post_id").isNotNull()).join(notices, "post_id", "left_anti").select(posts.columns).unionByName(
        posts.where(F.col("post_id").isNull()))
    commit_parts(spark, store, {"posts": (kept, part, touched), "notices": (notices, hash_part("post_id"), touched)}, last)
    return read_merged(spark, store, "posts", posts.schema)


# --------------------------------------------------------------- sentiment


def post_sentiment(spark: SparkSession, root: str, posts: DataFrame | None = None) -> DataFrame:
    """Posts with their polarity score (0 without lexicon hits)."""
    posts = posts if posts is not None else common.posts(spark, root)
    keep = [c for c in posts.columns if c not in ("message_id", "text")]
    return score_sentiment(posts, common.sentiment_lexicon(spark, root), keep=keep)


def sentiment_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Posts, mean polarity and positive / negative post counts per 30-second window."""
    scored = post_sentiment(spark, root)
    return (
        scored.groupBy(F.window("publish_ts", TREND_WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg(F.col("sentiment").cast("double")).alias("mean_sentiment"),
             F.count_if(F.col("sentiment") > 0).alias("positive"),
             F.count_if(F.col("sentiment") < 0).alias("negative"))
        .select(F.col("w.start").alias("window_start"), "posts", "mean_sentiment", "positive", "negative")
    )


def author_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean polarity per author."""
    scored = post_sentiment(spark, root, author_posts(spark, root))
    return scored.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(F.col("sentiment").cast("double")).alias("mean_sentiment")
    )


# ------------------------------------------------------- hashtags, entities


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Posts holding both hashtags, per unordered pair of distinct hashtags."""
    tags = common.posts(spark, root).select(
        F.array_sort(F.array_distinct(F.regexp_extract_all("text", F.lit(HASHTAG), 0))).alias("tags")
    ).where(F.size("tags") >= 2)
    pairs = tags.select(F.explode(common.unordered_pairs(F.col("tags"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer mentions per post: message_id, begin_offset, name, type."""
    return entity_mentions(common.posts(spark, root), common.gazetteer(spark, root))


def entity_trends(spark: SparkSession, root: str) -> DataFrame:
    """Entity mentions per (30-second window, name, type)."""
    found = entity_mentions(common.posts(spark, root), common.gazetteer(spark, root), keep=["publish_ts"])
    return (
        found.groupBy(F.window("publish_ts", TREND_WINDOW).alias("w"), "name", "type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "name", "type", "count")
    )


def entity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Posts mentioning both entities, per unordered pair of distinct names."""
    found = entity_mentions(common.posts(spark, root), common.gazetteer(spark, root))
    names = found.groupBy("message_id").agg(F.array_sort(F.collect_set("name")).alias("names")).where(
        F.size("names") >= 2
    )
    pairs = names.select(F.explode(common.unordered_pairs(F.col("names"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("name_a"), F.col("p.b").alias("name_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def entity_sentiment(spark: SparkSession, root: str, reach: int = 5) -> DataFrame:
    """Polarity toward each entity of the event feed, from the ``reach`` tokens on either side of its mentions."""
    posts = materialize(common.posts(spark, root, table="event_feed").select("message_id", "text"))
    found = mention_sentiment(posts, common.gazetteer(spark, root), common.sentiment_lexicon(spark, root), reach)
    return found.groupBy("name").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("mean_sentiment"),
        F.count_if(F.col("sentiment") > 0).alias("positive"), F.count_if(F.col("sentiment") < 0).alias("negative"))


def tag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per (lang, tag) and their share of the language's tokens."""
    tokens = tag_tokens(common.posts(spark, root), common.tag_lexicon(spark, root), with_offsets=False,
                        keep=["lang"])
    counts = tokens.groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("tokens"))
    return counts.withColumn("share", F.col("tokens") / F.sum("tokens").over(Window.partitionBy("lang")))


def approx_post_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Exact post counts and approximate p50 / p90 / p99 of text length (code points) per lang."""
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    return common.posts(spark, root).groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "lang", "posts", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


# DuckDB statements over feed_messages, stating what the queries return.
POST_EVENT_TIMES_SQL = """
SELECT DISTINCT ON (message_id) message_id,
       CASE WHEN regexp_full_match(coalesce(attributes['ts_ms'], ''), '[0-9]{1,15}')
            THEN make_timestamp(CAST(attributes['ts_ms'] AS BIGINT) * 1000)
            ELSE CAST(publish_ts AS TIMESTAMP) END AS event_ts,
       CASE WHEN regexp_full_match(coalesce(attributes['ts_ms'], ''), '[0-9]{1,15}')
            THEN 'attribute' ELSE 'publish' END AS origin
FROM feed_messages
"""

DEDUPE_MESSAGES_SQL = """
SELECT DISTINCT ON (message_id) message_id, publish_ts, ordering_key, attributes, value
FROM feed_messages
"""
