"""Strict JSON checks of message payloads, evaluated as Spark expressions.

A payload is parsed once into a VARIANT.  ``try_parse_json`` alone accepts a
valid value followed by junk (``{"a":1} x``), so the payload is parsed as the
first element of an array whose second element is a hash of the payload: only
if the payload is exactly one JSON value does the hash stand where it should.

The parse keeps the last of repeated keys, as a session setting that stays on;
a repeated top-level key shows up in the payload's list of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.patterns import JSON_OBJECT_START

# Reasons a message fails validation, in the order they are tested.
REASONS = (
    "not_json",
    "not_object",
    "duplicate_key",
    "missing_text",
    "text_not_string",
    "missing_lang",
    "lang_not_string",
)

_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let this session's JSON parsing keep the last of repeated keys.

    Spark may build a plan's parse anew whenever the plan is used again, so the
    setting must not change back in between.
    """
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")


def parse_value(value: Column) -> Column:
    """VARIANT of a payload that is exactly one JSON value, else NULL."""
    mark = F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def is_object_text(value: Column) -> Column:
    """True when the first non-white-space character of valid JSON opens an object."""
    return value.rlike(JSON_OBJECT_START)


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_json_string(field: Column) -> Column:
    """True when a VARIANT field exists and holds a JSON string."""
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))


def has_top_level_duplicate(value: Column) -> Column:
    """True when an object payload repeats a top-level key (needs a second scan)."""
    keys = F.json_object_keys(value)
    return F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False))


def field(obj: Column, path: str) -> Column:
    """A VARIANT field of a payload object, NULL when missing."""
    return F.try_variant_get(obj, path, "variant")


def integer_field(obj: Column, path: str) -> Column:
    """A field as BIGINT when it is a JSON integer, else NULL."""
    f = field(obj, path)
    return F.when(
        F.schema_of_variant(f).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        F.try_variant_get(f, "$", "bigint"),
    )


def string_field(obj: Column, path: str) -> Column:
    """A field as STRING when it is a JSON string, else NULL."""
    f = field(obj, path)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def boolean_field(obj: Column, path: str) -> Column:
    """A field as BOOLEAN when it is a JSON boolean, else NULL."""
    f = field(obj, path)
    return F.when(F.schema_of_variant(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
