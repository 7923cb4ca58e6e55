"""Trending nouns and adjectives of the post feed.

The flagship: posts -> tagged tokens -> cleaned nouns and all adjectives ->
counts per 30-second window -> a noun table and an adjective table.  The plan
has two shuffles: de-duplication of posts by message_id and the count by
(window, tag, term); the tag lexicon is a broadcast lookup and every other
step is fused into whole-stage code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.operators.checks import differing_counts
from textpulse.operators.graph import connected_components
from textpulse.operators.language import is_clean_noun, tag_tokens
from textpulse.operators.posts import payload_field
from textpulse.operators.windows import TREND_WINDOW, local_wall_clock
from textpulse.plans import common
from textpulse.sources.schemas import ADJ_TABLE, NOUN_TABLE
from textpulse.sources.tables import append_table, check_schema, checked_append as append_checked
from textpulse.sources.tables import existing_schema, materialize, work_path

# created_at text such as "Mon Mar 04 00:03:18 +0000 2024", read after the weekday.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def is_trend_term(token: Column, tag: Column) -> Column:
    """True for tokens the trend tables count: cleaned NOUN tokens and every ADJ token."""
    return ((tag == "NOUN") & is_clean_noun(token)) | (tag == "ADJ")


def trend_terms(tokens: DataFrame) -> DataFrame:
    """Tokens the trend tables count (see :func:`is_trend_term`)."""
    return tokens.where(is_trend_term(F.col("token"), F.col("tag")))


def term_counts(posts: DataFrame, tag_lexicon: DataFrame, ts_col: str = "publish_ts",
                size: str = TREND_WINDOW) -> DataFrame:
    """Occurrences per (window, tag, term): window_start, tag, term, count."""
    tokens = tag_tokens(posts, tag_lexicon, with_offsets=False, keep=[ts_col])
    return (
        trend_terms(tokens)
        .groupBy(F.window(ts_col, size).alias("w"), "tag", F.col("token").alias("term"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "tag", "term", "count")
    )


def dated(counts: DataFrame) -> DataFrame:
    """Trend rows keyed by Seoul wall-clock window start: date, tag, term, count."""
    return counts.select(local_wall_clock(F.col("window_start")).alias("date"), "tag", "term", "count")


def trend_table_rows(rows: DataFrame, tag: str) -> DataFrame:
    """Rows of one tag in its table layout: (date, noun, count) or (date, adj, count)."""
    name = "noun" if tag == "NOUN" else "adj"
    return rows.where(F.col("tag") == tag).select("date", F.col("term").alias(name), "count")


def write_trend_tables(rows: DataFrame, noun_path: str, adj_path: str,
                       noun_table: str | None = None, adj_table: str | None = None) -> None:
    """Append the NOUN rows to the noun table and the ADJ rows to the adj table.

    Both tables are created when missing; an existing table with another
    layout is rejected before anything is written.
    """
    spark = rows.sparkSession
    check_schema(NOUN_TABLE, existing_schema(spark, noun_table, noun_path), "noun table")
    check_schema(ADJ_TABLE, existing_schema(spark, adj_table, adj_path), "adj table")
    append_table(trend_table_rows(rows, "NOUN"), noun_path, noun_table)
    append_table(trend_table_rows(rows, "ADJ"), adj_path, adj_table)


def term_trend_rows(spark: SparkSession, root: str) -> DataFrame:
    """date, tag, term, count over the feed of ``root`` (no output written)."""
    return dated(term_counts(common.posts(spark, root), common.tag_lexicon(spark, root)))


def term_trends(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: count trend terms, append to the noun and adj tables, return all rows.

    The counts are computed once, staged in the shared folder, and both
    tables are filled from the staged rows.
    """
    out = out_dir or work_path(spark, "term_trends")
    rows = materialize(term_trend_rows(spark, root))
    write_trend_tables(rows, f"{out}/noun", f"{out}/adj")
    return rows


def noun_trend_rows(spark: SparkSession, root: str) -> DataFrame:
    """The noun table's rows (date, noun, count) over the feed of ``root``."""
    return trend_table_rows(term_trend_rows(spark, root).where(F.col("tag") == "NOUN"), "NOUN")


def noun_trends(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Noun branch alone, appended to a noun table (created when missing); returns this run's rows."""
    path = f"{out_dir or work_path(spark, 'noun_trends')}/noun"
    check_schema(NOUN_TABLE, existing_schema(spark, None, path), "noun table")
    rows = materialize(noun_trend_rows(spark, root))
    append_table(rows, path)
    return rows


def trend_table_diff(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """What changes in the noun table if publisher retries count once: date, noun, old_count, new_count.

    A retry is a post with exactly the payload of an earlier one under a new
    message_id.  Any two trend tables can be compared with
    :func:`textpulse.operators.checks.differing_counts`.
    """
    posts = materialize(common.posts(spark, root, extra={"payload_hash": F.sha2("value", 256)}).drop("lang"))
    first = F.min(F.struct("publish_ts", "message_id", "text")).alias("post")
    once = posts.groupBy("payload_hash").agg(first).select("post.*")
    lexicon = common.tag_lexicon(spark, root)
    old, new = (materialize(trend_table_rows(dated(term_counts(some, lexicon)), "NOUN")) for some in (posts, once))
    return differing_counts(old, new, ["date", "noun"], fail=fail)


def adjective_trends(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Adjective branch alone, appended to an adj table (created when missing); returns this run's rows."""
    path = f"{out_dir or work_path(spark, 'adjective_trends')}/adj"
    check_schema(ADJ_TABLE, existing_schema(spark, None, path), "adj table")
    rows = materialize(trend_table_rows(term_trend_rows(spark, root).where(F.col("tag") == "ADJ"), "ADJ"))
    append_table(rows, path)
    return rows


def checked_append(spark: SparkSession, root: str, table: str = "trends.noun",
                   path: str | None = None) -> DataFrame:
    """Append noun trend rows to a catalogued table after a schema check; return the rows added."""
    location = path or f"{work_path(spark, 'checked_append')}/{table.replace('.', '_')}"
    return append_checked(noun_trend_rows(spark, root), table, location)


def created_at_instant(text: Column) -> Column:
    """Instant of a created_at text (weekday skipped, offset honoured); NULL if unreadable."""
    rest = F.regexp_extract(text, r"^\S+ (.+)$", 1)
    return F.try_to_timestamp(rest, F.lit(CREATED_AT_FORMAT))


def term_trends_by_created_at(spark: SparkSession, root: str) -> DataFrame:
    """The flagship's counts windowed by each post's own created_at instead of publish time."""
    posts = common.posts(spark, root, extra={"created_at": payload_field("string", "$.created_at")})
    timed = posts.withColumn("created_ts", created_at_instant(F.col("created_at"))).where(
        F.col("created_ts").isNotNull()
    )
    return dated(term_counts(timed, common.tag_lexicon(spark, root), ts_col="created_ts"))


def noun_counts(spark: SparkSession, root: str) -> DataFrame:
    """Noun occurrences per 30-second window: window_start, noun, count."""
    counts = term_counts(common.posts(spark, root), common.tag_lexicon(spark, root))
    return counts.where(F.col("tag") == "NOUN").select("window_start", F.col("term").alias("noun"), "count")


def top_nouns_per_window(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent nouns of each window (ties by noun), ranked from 1."""
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("noun"))
    ranked = noun_counts(spark, root).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(local_wall_clock(F.col("window_start")).alias("date"), F.col("rank").cast("int"),
                         "noun", "count")


def rising_nouns(counts: DataFrame, min_count: int, factor: float) -> DataFrame:
    """Rows of 30-second noun counts that reach min_count and factor times the window before; adds previous_count."""
    previous = counts.select(
        (F.col("window_start") + F.expr("INTERVAL 30 SECONDS")).alias("window_start"), "noun",
        F.col("count").alias("previous"),
    )
    joined = counts.where(F.col("count") >= min_count).join(previous, ["window_start", "noun"], "left")
    rows = joined.withColumn("previous_count", F.coalesce("previous", F.lit(0)).cast("bigint")).drop("previous")
    return rows.where(F.col("count") >= F.lit(factor) * F.col("previous_count"))


def rising_terms(spark: SparkSession, root: str, min_count: int = 5, factor: float = 3) -> DataFrame:
    """Nouns whose window count is at least min_count and factor times the previous window's."""
    return rising_nouns(noun_counts(spark, root), min_count, factor).select(
        local_wall_clock(F.col("window_start")).alias("date"), "noun", "count", "previous_count")


def trending_topics(spark: SparkSession, root: str, min_count: int = 5, factor: float = 3, overlap: float = 0.5) -> DataFrame:
    """Rising nouns of the event feed that share their posts, as one topic: date, topic, nouns, posts.

    Two nouns belong together when the posts holding both are at least
    ``overlap`` of those holding either.  Nouns held by exactly the same posts
    are compared as one, so a long post full of rising words adds few pairs.
    """
    posts = common.posts(spark, root, table="event_feed")
    tokens = tag_tokens(posts, common.tag_lexicon(spark, root), with_offsets=False, keep=["publish_ts"])
    held = materialize(trend_terms(tokens).where(F.col("tag") == "NOUN").groupBy(
        F.window("publish_ts", TREND_WINDOW)["start"].alias("window_start"), F.col("token").alias("noun"), "message_id"
    ).agg(F.count(F.lit(1)).alias("n")))
    same_posts = ["holders", "hash_a", "hash_b"]
    counts = held.groupBy("window_start", "noun").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("holders"),
        F.bit_xor(F.xxhash64("message_id")).alias("hash_a"), F.bit_xor(F.xxhash64("message_id", F.lit(1))).alias("hash_b"))
    first = F.min("noun").over(Window.partitionBy("window_start", *same_posts))
    rising = materialize(rising_nouns(counts, min_count, factor).withColumn("first", first))

    firsts = rising.where(F.col("noun") == F.col("first")).select("window_start", "noun", "holders")
    together = held.join(firsts, ["window_start", "noun"]).groupBy("window_start", "message_id").agg(
        F.array_sort(F.collect_list(F.struct("noun", "holders"))).alias("nouns"))
    pairs = together.select("window_start", F.explode(common.unordered_pairs(F.col("nouns"))).alias("p")).groupBy(
        "window_start", "p").agg(F.count(F.lit(1)).alias("both"))
    linked = pairs.where(F.col("both") >= overlap * (F.col("p.a.holders") + F.col("p.b.holders") - F.col("both")))
    groups = connected_components(linked.select(*(
        F.struct("window_start", F.col(f"p.{end}.noun").alias("noun")).alias(end) for end in "ab"))).select(
        "node.window_start", F.col("node.noun").alias("first"), F.col("component.noun").alias("group"))
    topics = rising.join(groups, ["window_start", "first"], "left").select(
        "window_start", "noun", "count", F.coalesce("group", "first").alias("group"))
    sizes = held.join(topics, ["window_start", "noun"]).select("window_start", "group", "message_id").distinct().groupBy(
        "window_start", "group").agg(F.count(F.lit(1)).alias("posts"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("order"), "noun")))
    return topics.groupBy("window_start", "group").agg(ordered["noun"].alias("nouns")).join(
        sizes, ["window_start", "group"]).select(
        local_wall_clock(F.col("window_start")).alias("date"), F.col("nouns")[0].alias("topic"), "nouns", "posts")


def sliding_term_trends(spark: SparkSession, root: str, size: str = "5 minutes",
                        slide: str = "30 seconds") -> DataFrame:
    """Noun counts over sliding windows, built from the 30-second counts.

    Each 30-second count is fanned out to the windows that cover it, so the
    expansion happens after the first (large) aggregation instead of once
    per token.
    """
    counts = noun_counts(spark, root)
    return (
        counts.groupBy(F.window("window_start", size, slide).alias("w"), "noun")
        .agg(F.sum("count").alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "noun",
                F.col("count").cast("bigint").alias("count"))
    )


def noun_adjective_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Counts of an ADJ token directly followed by a cleaned NOUN token."""
    tokens = tag_tokens(common.posts(spark, root), common.tag_lexicon(spark, root), with_offsets=False)
    nxt = Window.partitionBy("message_id").orderBy("pos")
    pairs = tokens.select(
        "tag", "token", F.lead("tag").over(nxt).alias("next_tag"), F.lead("token").over(nxt).alias("next_token")
    ).where((F.col("tag") == "ADJ") & (F.col("next_tag") == "NOUN") & is_clean_noun(F.col("next_token")))
    return pairs.groupBy(F.col("token").alias("adj"), F.col("next_token").alias("noun")).agg(
        F.count(F.lit(1)).alias("count")
    )


def term_burst_scores(spark: SparkSession, root: str, alpha: float = 0.3,
                      horizon: int | None = None) -> DataFrame:
    """Burst of each noun per window against an exponentially weighted level of its history.

    For each noun, over consecutive 30-second windows (a window without the
    noun counts 0), level starts at 0 and becomes alpha * count + (1 - alpha)
    * level after each window; burst = (count - level before) / sqrt(level
    before + 1).  Unrolled, the level before window t is
    alpha * sum over earlier windows s of count_s * (1 - alpha)^(t - 1 - s).
    Terms older than ``horizon`` windows weigh less than 1e-16 of their count
    (below double precision), so each row sums the noun's counts within the
    horizon: a range-framed window per noun, evaluated in the JVM.
    """
    decay = 1.0 - alpha
    if horizon is None:
        horizon = int(math.ceil(math.log(1e-16) / math.log(decay))) if decay > 0 else 1
    counts = noun_counts(spark, root).withColumn("idx", F.floor(F.unix_seconds("window_start") / 30))
    history = Window.partitionBy("noun").orderBy("idx").rangeBetween(-horizon, -1)
    past = F.collect_list(F.struct("idx", "count")).over(history)
    level = F.aggregate(
        past, F.lit(0.0),
        lambda acc, p: acc + F.lit(alpha) * p["count"] * F.pow(F.lit(decay), F.col("idx") - 1 - p["idx"]),
    )
    scored = counts.withColumn("level", level)
    burst = (F.col("count") - F.col("level")) / F.sqrt(F.col("level") + 1.0)
    return scored.select(local_wall_clock(F.col("window_start")).alias("date"), "noun", "count",
                         burst.alias("burst"))


def approx_heavy_terms(spark: SparkSession, root: str, share: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Nouns holding at least ``share`` of all noun occurrences, with their counts.

    Counts are exact (a partial-then-final hash aggregation bounded per
    task by spilling), so every heavy noun is reported and no light one;
    the total N is a scalar subquery over the same counts.
    """
    counts = noun_counts(spark, root).groupBy("noun").agg(F.sum("count").alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total).select(
        "noun", F.col("count").cast("bigint").alias("count_estimate")
    )
