"""Feed messages: validation, de-duplication and post extraction.

A feed message is ``(message_id, publish_ts, ordering_key, attributes,
value)``; ``value`` should hold one post as a JSON object.  Redelivered copies
share a ``message_id`` and are identical, so every job keeps one row per id.
De-duplication is an aggregation on ``message_id`` (partial aggregation
collapses copies before the shuffle, so a hot id cannot flood one task), and
it runs *after* the payload has been reduced to the few columns a job needs,
so the shuffle never carries the full JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions import payload as P

MESSAGE_COLUMNS = ["message_id", "publish_ts", "ordering_key", "attributes", "value"]
POST_COLUMNS = ["message_id", "publish_ts", "text", "lang"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` and ``payload`` (the parsed JSON value as VARIANT).

    ``reason`` is NULL for a valid post, else the first failing check out of
    not_json, not_object, duplicate_key, missing_text, text_not_string,
    missing_lang, lang_not_string.  A valid post is exactly one strict JSON
    object with no repeated top-level key whose top-level ``text`` and
    ``lang`` are JSON strings.  ``payload`` is meaningful only where
    ``reason`` is NULL.
    """
    P.allow_duplicate_keys(messages.sparkSession)
    value = F.col("value")
    staged = messages.withColumn("_value1", P.parse_value(value))
    v = F.col("_value1")
    is_object = P.is_object_text(value)
    text = P.field(v, "$.text")
    lang = P.field(v, "$.lang")
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(P.has_top_level_duplicate(value), F.lit("duplicate_key"))
        .when(text.isNull(), F.lit("missing_text"))
        .when(~P.is_json_string(text), F.lit("text_not_string"))
        .when(lang.isNull(), F.lit("missing_lang"))
        .when(~P.is_json_string(lang), F.lit("lang_not_string"))
    )
    # The checks reference the parsed value many times.  Emitting them from
    # a one-element generator keeps the parse in the projection below it:
    # a filter on ``reason`` cannot be pushed beneath the generator, where
    # it would inline (and re-run) the parse once per reference.
    keep = [c for c in staged.columns if c != "_value1"]
    return staged.select(*keep, F.inline(F.array(F.struct(reason.alias("reason"), v.alias("payload")))))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``; copies of an id are identical, so any one serves."""
    return messages.dropDuplicates(["message_id"])


def parse_posts(messages: DataFrame, extra: Mapping[str, Column] | None = None,
                dedupe: bool = True) -> DataFrame:
    """Valid posts, one row per distinct message_id: message_id, publish_ts, text, lang.

    ``extra`` maps output names to expressions over the ``payload`` VARIANT
    column (see :mod:`textpulse.functions.payload`); they are evaluated
    before de-duplication so only their values cross the shuffle.  Streams
    pass ``dedupe=False`` and remove copies with watermarked state instead.
    """
    checked = validate_messages(messages).where(F.col("reason").isNull())
    cols = [
        F.col("message_id"),
        F.col("publish_ts"),
        F.try_variant_get(F.col("payload"), "$.text", "string").alias("text"),
        F.try_variant_get(F.col("payload"), "$.lang", "string").alias("lang"),
    ]
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    out = checked.select(*cols)
    return distinct_messages(out) if dedupe else out


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Quarantine rows: each invalid message_id once with its value and reason."""
    checked = validate_messages(messages).where(F.col("reason").isNotNull())
    return distinct_messages(checked.select("message_id", "publish_ts", "value", "reason"))


def message_validity(messages: DataFrame) -> DataFrame:
    """Each distinct message_id with publish_ts and reason (NULL when valid)."""
    checked = validate_messages(messages).select("message_id", "publish_ts", "reason")
    return distinct_messages(checked)


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Keep posts whose ``lang`` equals ``lang`` exactly and lower-case their text."""
    return posts.where(F.col("lang") == F.lit(lang)).withColumn("text", F.lower("text"))


def author_id(payload: Column | None = None) -> Column:
    """The payload's ``user.id`` when it is a JSON integer."""
    return P.integer_field(payload if payload is not None else F.col("payload"), "$.user.id")


def payload_field(kind: str, path: str) -> Column:
    """Typed payload field expression for :func:`parse_posts` ``extra``."""
    getter = {
        "bigint": P.integer_field,
        "string": P.string_field,
        "boolean": P.boolean_field,
    }[kind]
    return getter(F.col("payload"), path)


def post_event_times(messages: DataFrame, label: str = "ts_ms") -> DataFrame:
    """Event time per distinct message: a usable millisecond attribute, else publish_ts.

    The attribute is usable when ``attributes`` maps ``label`` to 1 to 15
    ASCII digits; any payload, valid or not, gets an event time.
    """
    raw = F.col("attributes").getItem(label)
    usable = F.coalesce(raw.rlike(r"\A[0-9]{1,15}\z"), F.lit(False))
    out = messages.select(
        "message_id",
        F.when(usable, F.timestamp_millis(raw.cast("bigint"))).otherwise(F.col("publish_ts")).alias("event_ts"),
        F.when(usable, F.lit("attribute")).otherwise(F.lit("publish")).alias("origin"),
    )
    return distinct_messages(out)
