"""Fixed schemas of inputs and output tables (schemas are declared, never inferred)."""

from pyspark.sql.types import (
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType([
    StructField("message_id", LongType()),
    StructField("publish_ts", TimestampType()),
    StructField("ordering_key", StringType()),
    StructField("attributes", MapType(StringType(), StringType())),
    StructField("value", StringType()),
])

TEXT_LINE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

TOPIC_SCHEMA = StructType([
    StructField("value", StringType()),
    StructField("attributes", MapType(StringType(), StringType())),
])

NOUN_TABLE = StructType([
    StructField("date", TimestampNTZType()),
    StructField("noun", StringType()),
    StructField("count", LongType()),
])

ADJ_TABLE = StructType([
    StructField("date", TimestampNTZType()),
    StructField("adj", StringType()),
    StructField("count", LongType()),
])

WINDOWED_WORDS_TABLE = StructType([
    StructField("word", StringType()),
    StructField("count", LongType()),
    StructField("window_timestamp", TimestampType()),
])
