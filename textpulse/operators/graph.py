"""Graph algorithms as iterated DataFrame joins.

All algorithms keep the graph in DataFrames.  Each iteration is a few joins and
aggregations, and ends with a reliable ``checkpoint()`` in the session's
checkpoint folder, so a lost executor recomputes at most one iteration.  Only a per-iteration scalar (the
change of the ranks, or the number of unresolved rows) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.sources.tables import materialize, shared_dir


def checkpoint_by(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint rows dealt out and sorted by a key, so that no later join on the key moves or sorts them again.

    Spark remembers how rows lie only if their plan is fixed beforehand, so
    adaptive planning pauses while the finished rows are dealt out.
    """
    spark = df.sparkSession
    shared_dir(spark)
    rows = materialize(df)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return rows.repartition(key).sortWithinPartitions(key).checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 200) -> DataFrame:
    """Weighted PageRank: node, score (scores sum to 1).

    ``edges`` has (src, dst, weight) with positive weights, ``nodes`` a
    ``node`` column holding every node (edge endpoints included).  A node
    without out-edges spreads its mass evenly over all nodes.  Iterates
    until the L1 change of the scores is below ``tol``, and raises if that takes
    more than ``max_iter`` steps.
    """
    nodes = nodes.select("node").distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = (edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
             .join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    links = checkpoint_by(links, "src")
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score")
    )
    base = (1.0 - damping) / n
    ranks = ranks.checkpoint(eager=True)
    dangling = ranks.where(~F.col("has_out")).select(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for i in range(1, max_iter + 1):
        contrib = links.join(ranks.select(F.col("node").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("c")
        )
        new = ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("score"),
            F.col("score").alias("old"),
        )
        # A reliable checkpoint per iteration: the next iteration reads the
        # written ranks, the plan stays one iteration deep, and a lost
        # executor replays at most one iteration.
        new = new.checkpoint(eager=True)
        stats = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)).alias("dangling"),
                        ).first()
        ranks = new.drop("old")
        dangling = stats["dangling"]
        if stats["delta"] is None or stats["delta"] < tol:
            return ranks.select("node", "score")
    raise ValueError(f"the ranks still move by {stats['delta']} after {max_iter} iterations")


def undirected_pagerank(links: DataFrame, nodes: DataFrame, damping: float = 0.85, error: float = 5e-10) -> DataFrame:
    """Weighted PageRank over an undirected graph: node, score (scores sum to 1, and all errors to at most ``error``).

    ``links`` has (a, b, n) as in :func:`spread_weights`, ``nodes`` each node
    once.  The mass of nodes without links is spread evenly over all nodes, so
    every node gets the same base.  Beyond it, a score divided by the strength of
    the node's links is the damped mean of its neighbours' such values, which
    takes a third of the steps of :func:`pagerank`.
    """
    links = materialize(links)
    totals = materialize(links.select(F.explode(F.array("a", "b")).alias("node"), "n").groupBy("node").agg(F.sum("n").alias("total")))
    linked, strength = totals.agg(F.count("node"), F.sum("total")).first()
    n = nodes.count()
    base = (1 - damping) / (n - damping * (n - linked)) if n else 0.0
    if not linked:
        return nodes.select("node", F.lit(base).alias("score"))
    wanted = totals.select("node", F.struct((base / F.col("total")).alias("base"), F.lit(damping).alias("pull")).alias("share"))
    shares = damped_means(links, wanted, damping, error / strength)
    return nodes.join(totals.join(shares, "node"), "node", "left").select(
        "node", F.coalesce(F.col("share") * F.col("total"), F.lit(base)).alias("score"))


def spread_weights(links: DataFrame, seeds: DataFrame, damping: float = 0.85, error: float = 5e-7) -> DataFrame:
    """Give every node of an undirected graph the damped mean weight of its neighbours, around nodes of known weight.

    ``links`` has (a, b, n): each pair of different nodes once, with a
    positive strength.  ``seeds`` has a ``node`` column, each node once, and one
    or more columns of known weights; where one is NULL or a node is missing,
    the weight is wanted.  It is ``damping`` times the mean of the neighbours'
    weights, each counted by its link's strength.  Returns node and the seeds'
    columns for every linked node, each weight within ``error`` of the solution.
    """
    links = materialize(links)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(seeds, "node", "left").select("node", *[
        F.struct(F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias("base"),
                 F.when(F.col(c).isNull(), damping).otherwise(0.0).alias("pull")).alias(c) for c in seeds.columns if c != "node"])
    return damped_means(links, wanted, damping, error)


def damped_means(links: DataFrame, wanted: DataFrame, damping: float, error: float) -> DataFrame:
    """Solve value = base + pull * mean value of the neighbours, for all nodes of an undirected graph at once.

    ``links`` has (a, b, n) as in :func:`spread_weights`.  ``wanted`` has every
    linked node once (``node``) and one or more columns of structs (base, pull),
    where pull is 0 or ``damping``.  Returns node and these columns as numbers,
    each within ``error`` of the solution.

    The columns are solved together.  Plain averaging would take about three
    times the steps: each step also goes on in the direction of the last one, by
    Chebyshev's factors for a symmetric graph.  One number a step reaches the
    driver: by how much the equations are still missed.  Links stay where they
    are; a step moves only values.
    """
    names = [c for c in wanted.columns if c != "node"]
    both = links.select("a", "b", "n").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    totals = both.groupBy("a").agg(F.sum("n").alias("total"))
    shares = checkpoint_by(both.join(totals, "a").select(
        "a", F.col("b").alias("node"), (F.col("n") / F.col("total")).alias("share")), "node")
    state = wanted.select("node", *[
        F.struct(F.col(c)["base"].alias("base"), F.col(c)["pull"].alias("pull"),
                 *[F.col(c)["base"].alias(k) for k in ("mean", "now", "before")]).alias(c) for c in names])
    state = state.checkpoint(eager=True)
    factor = 1.0
    while True:
        values = state.select("node", *[F.col(c)["now"].alias(f"now_{i}") for i, c in enumerate(names)])
        means = shares.join(values, "node").groupBy("a").agg(*[
            F.sum(F.col("share") * F.col(f"now_{i}")).alias(f"mean_{i}") for i in range(len(names))])
        stepped = []
        for i, c in enumerate(names):
            old = F.col(c)
            mean = old["base"] + old["pull"] * F.col(f"mean_{i}")
            stepped.append(F.struct(old["base"].alias("base"), old["pull"].alias("pull"), mean.alias("mean"),
                                    (factor * (mean - old["before"]) + old["before"]).alias("now"),
                                    old["now"].alias("before")).alias(c))
        state = state.join(means, state["node"] == means["a"]).select("node", *stepped).checkpoint(eager=True)
        missed = state.agg(F.max(F.greatest(*[F.abs(F.col(c)["mean"] - F.col(c)["before"]) for c in names], F.lit(0.0)))).first()[0]
        if missed is None or missed * damping <= error * (1 - damping):
            return state.select("node", *[F.col(c)["mean"].alias(c) for c in names])
        factor = 1 / (1 - damping ** 2 * factor / (2 if factor == 1.0 else 4))


def tree_roots(parents: DataFrame) -> DataFrame:
    """Root and depth of every node of a forest given as (id, parent).

    ``parent`` is NULL for a root and must name another id otherwise.
    Pointer jumping: every row points at an ancestor at a known distance
    and each iteration replaces the pointer by the pointer's pointer, so a
    chain of depth d resolves in about log2(d) joins.  Nodes on a cycle, and
    those below one, have no root: both columns are NULL.  They are known for
    what they are once a chain through all nodes would have ended.
    """
    shared_dir(parents.sparkSession)
    state = parents.select(
        "id", F.coalesce("parent", "id").alias("ptr"), F.col("parent").isNotNull().cast("bigint").alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint(eager=True)
    steps = state.count().bit_length()
    while steps and not state.where(~F.col("done")).isEmpty():
        target = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("tptr"), F.col("dist").alias("tdist"),
                              F.col("done").alias("tdone"))
        # What is done stays; the rest moves on by as far as its pointer has got.
        moved = state.where(~F.col("done")).join(target, "ptr").select(
            "id", F.col("tptr").alias("ptr"), (F.col("dist") + F.col("tdist")).alias("dist"), F.col("tdone").alias("done"))
        state = state.where("done").unionByName(moved).checkpoint(eager=True)
        steps -= 1
    return state.select("id", F.when(F.col("done"), F.col("ptr")).alias("root"),
                        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from every node of an undirected graph: node, component.

    ``edges`` has (a, b) of one orderable type; loops and NULL ends are
    ignored, so a node without a link to another node is not returned.
    Alternates the large-star and small-star steps: every node links its
    neighbours to the smallest node it knows, until each component is one
    star around its smallest node.  Each step is a pre-aggregated minimum and
    a join, never a collected neighbour list, so a hub with a third of all
    links is split like any skewed join.  One round is checkpointed at a time
    and two scalars of it reach the driver.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint(eager=True)
    mark = None
    while True:
        stats = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if tuple(stats) == mark or not stats[0]:
            return links.select(a.alias("node"), b.alias("component")).unionByName(
                links.select(b.alias("node"), b.alias("component"))).distinct()
        mark = tuple(stats)
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Larger neighbours move to the smallest node known here.
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours, and the node itself, do the same.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where(a != b)
        own = least.select("a", F.col("m").alias("b"))
        links = small.unionByName(own).distinct().checkpoint(eager=True)
