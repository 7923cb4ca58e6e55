"""Graph jobs move values to links, and not the links themselves."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from textpulse.operators.graph import checkpoint_by, undirected_pagerank


def plan(df):
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_links_stay_in_place_when_values_join_them(spark):
    links = checkpoint_by(spark.range(100).select("id", (F.col("id") % 7).alias("b")), "id")
    values = spark.range(100).withColumn("v", F.lit(1.0)).hint("merge")
    assert plan(links.join(values, "id")).count("Exchange") == 1


def test_undirected_ranks_solve_the_equations(spark):
    links = [("a", "b", 3), ("b", "c", 1), ("c", "d", 2), ("a", "d", 1), ("b", "e", 5)]
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    ranks = dict(map(tuple, undirected_pagerank(spark.createDataFrame(links, "a string, b string, n bigint"), nodes).collect()))
    both = links + [(b, a, n) for a, b, n in links]
    total = {v: sum(n for a, _, n in both if a == v) for v in "abcdefg"}
    alone = sum(ranks[v] for v in "fg")
    for v in "abcdefg":
        given = sum(ranks[a] * n / total[a] for a, b, n in both if b == v)
        assert ranks[v] == pytest.approx(0.15 / 7 + 0.85 * (given + alone / 7), abs=2e-9)
    assert sum(ranks.values()) == pytest.approx(1, abs=2e-9)
