"""Vector search in shards: rows are dealt out by hash, every query visits every shard, the best of all shards win."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096
# (ids and vectors of a shard, ids and vectors of queries, k) -> (query number, row id, score) of at least the shard's k best
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_sound(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def search_shards(rows: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str,
                  shard_rows: int) -> DataFrame:
    """The ``k`` best rows of each query: query_id, rank (from 1), vec_id, score; ties go to the smaller id.

    Both inputs are (id, vector).  Only vectors of equal length meet, and a
    query never finds its own id.  A task holds one shard of some
    ``shard_rows`` rows and one block of queries.
    """
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    keys = ["shard", "block", "width"]
    dealt_rows = rows.select("id", "vector", one_of(shards).alias("shard"), every(blocks).alias("block"), F.size("vector").alias("width"))
    dealt_queries = queries.select("id", "vector", every(shards).alias("shard"), one_of(blocks).alias("block"),
                                   F.size("vector").alias("width"))

    def best(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if shard.empty or asked.empty:
            return pd.DataFrame(columns=names)
        shard, query_ids = shard.sort_values("id"), asked["id"].to_numpy()
        query, found, score = search(shard["id"].to_numpy(), np.stack(shard["vector"]), query_ids, np.stack(asked["vector"]), k)
        out = pd.DataFrame({"query_id": query_ids[query], "vec_id": found, "score": score})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)

    found = dealt_rows.groupBy(*keys).cogroup(dealt_queries.groupBy(*keys)).applyInPandas(
        best, f"query_id bigint, vec_id bigint, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
