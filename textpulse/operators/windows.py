"""Event-time windows and the rows the trend tables store.

Windows are Spark's epoch-aligned ``window()`` buckets (start inclusive, end
exclusive); the same expressions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TREND_WINDOW = "30 seconds"
WORD_WINDOW = "1 minute"
TREND_ZONE = "Asia/Seoul"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamp_ntz casts mean UTC wall-clock time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def local_wall_clock(instant: Column, zone: str = TREND_ZONE) -> Column:
    """An instant as wall-clock time in ``zone``, typed timestamp_ntz (no offset kept)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant.cast("timestamp_ntz"))
