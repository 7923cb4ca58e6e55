"""Result checks that run as distributed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.sources.tables import check_schema


class RowMismatchError(AssertionError):
    """Raised when a result differs from the expected multiset of rows."""


def row_differences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows present in one side more often than in the other, with a ``side`` column."""
    cols = actual.columns
    expected = expected.select(*cols)
    extra = actual.exceptAll(expected).withColumn("side", F.lit("unexpected"))
    missing = expected.exceptAll(actual).withColumn("side", F.lit("missing"))
    return extra.unionByName(missing)


def assert_same_rows(actual: DataFrame, expected: DataFrame, show: int = 20) -> None:
    """Fail unless ``actual`` equals ``expected`` as multisets, naming differing rows."""
    diff = row_differences(actual, expected)
    sample = diff.limit(show).collect()
    if sample:
        listed = "; ".join(str(r.asDict()) for r in sample)
        raise RowMismatchError(f"result differs from the expected rows: {listed}")


def differing_counts(old: DataFrame, new: DataFrame, keys: list[str], value: str = "count", fail: bool = False,
                     buckets: int = 4096) -> DataFrame:
    """Where two tables of counts differ: keys, old_<value>, new_<value> (NULL where a table lacks the keys).

    Both tables must have the same columns in the same order and of the same
    types.  First, rows are summed up in order-free fingerprints, one per bucket of keys;
    only buckets whose fingerprints differ are compared row by row, so
    equal tables are read once and hardly shuffled.  A fingerprint has 128 bits of
    hashes and a row count.  Rows that repeat their keys count together.  ``fail`` raises if
    any row differs.
    """
    check_schema(old.schema, new.schema, "the new table")
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))

    def prints(table: DataFrame, sign: int) -> DataFrame:
        return table.groupBy(bucket.alias("bucket")).agg(
            (sign * F.count(F.lit(1))).alias("rows"), F.bit_xor(F.xxhash64(*table.columns)).alias("mix"),
            (sign * F.sum(F.xxhash64(F.lit(1), *table.columns).cast("decimal(20,0)"))).alias("total"))

    both = prints(old, 1).unionByName(prints(new, -1)).groupBy("bucket").agg(
        F.sum("rows").alias("rows"), F.bit_xor("mix").alias("mix"), F.sum("total").alias("total"))
    differ = [row.bucket for row in both.where("rows != 0 OR mix != 0 OR total != 0").select("bucket").collect()]

    def side(table: DataFrame, name: str) -> DataFrame:
        other = {"old": "new", "new": "old"}[name]
        return table.where(bucket.isin(differ)).select(
            *keys, F.col(value).alias(f"{name}_{value}"), F.lit(None).cast(table.schema[value].dataType).alias(f"{other}_{value}"))

    kind = old.schema[value].dataType
    counts = side(old, "old").unionByName(side(new, "new")).groupBy(*keys).agg(
        *(F.sum(f"{name}_{value}").cast(kind).alias(f"{name}_{value}") for name in ("old", "new")))
    found = counts.where(~F.col(f"old_{value}").eqNullSafe(F.col(f"new_{value}")))
    if fail and not found.isEmpty():
        raise RowMismatchError(f"the tables differ, for example in {found.first()}")
    return found
