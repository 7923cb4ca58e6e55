"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate (expected copies) that stays as close as possible,
in entropy, to one copy each, while the words of each source add up to its
target.  The solution is an exponential tilt by document size, and its one
parameter per source is the optimum of a convex dual, found by Newton steps
whose sums Spark computes over the histogram of document sizes.  Rates are then rounded
to whole copies so that the rounding errors cancel within each source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.sources.tables import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_CELL = 512
STARTS = 16


def word_count(text: Column) -> Column:
    """Number of words split by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
                   max_copies: int = 2) -> DataFrame:
    """Target words per source: source, n, source_size, target.

    ``sizes`` has (source, size, n).  Sources, ordered by code point with NULL
    last, take the weights in turn and share ``total`` times all words; no
    target exceeds ``max_copies`` times its source's size, and the excess is
    shared by weight among the rest until none does.  The two windows without
    a partition run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("n").alias("n"), F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights)) + 1)
    ranked = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    # Sources reach their cap in the order of cap per weight: a source is capped
    # if the words left by those before it would give it its cap or more.
    ahead = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * float(total) - F.coalesce(F.sum("most").over(ahead), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))
    level = ranked.withColumn("left", left).withColumn("level", F.col("left") / weight_left)
    capped = F.col("level") * F.col("weight") >= F.col("most")
    # The first source that isn't capped sets the level for all after it.
    final = F.min(F.when(~capped, F.struct(F.col("most") / F.col("weight"), "level"))).over(every)["level"]
    return level.withColumn("final", final).select(
        "source", "n", "source_size", F.when(capped, F.col("most")).otherwise(F.col("final") * F.col("weight")).alias("target"))


def tilted_rates(sizes: DataFrame, targets: DataFrame, max_copies: int = 2, tolerance: float = 1e-9, max_steps: int = 60) -> DataFrame:
    """Rate of each (source, size): the columns of ``sizes`` and ``rate``, from 0 to ``max_copies``.

    rate = max_copies * sigmoid(a + b * size / mean size).  Without a tilt
    (b = 0) it is one copy; b per source comes from Newton's method on the
    dual, which nears it from one side.  A source at its cap needs no
    tilt and is taken ``max_copies`` times; one without words is taken once.
    Raises if a source's target isn't met within ``max_steps``.
    """
    shared_dir(sizes.sparkSession)
    share = F.col("target") / F.col("source_size")
    free = targets.where((F.col("source_size") > 0) & (share < max_copies) & (share > 0)).select(
        F.col("source").alias("s"), "n", share.alias("share"), (F.col("source_size") / F.col("n")).alias("mean"),
        F.lit(0.0).alias("b"), F.lit(1.0).alias("gap")).checkpoint(eager=True)
    x = F.col("size") / F.col("mean")
    a = -math.log(max_copies - 1) if max_copies > 1 else 0.0  # with one copy at most, rates start at a half
    q = F.lit(float(max_copies)) / (1 + F.exp(-(F.lit(a) + F.col("b") * x)))
    state = free
    for _ in range(max_steps):
        cells = sizes.withColumnRenamed("n", "docs").join(state, F.col("source").eqNullSafe(F.col("s"))).select(
            *state.columns, x.alias("x"), (F.col("docs") * q).alias("q"), (F.col("docs") * q * (1 - q / max_copies)).alias("h"))
        sums = cells.groupBy("s", "n", "share", "mean", "b").agg(
            (F.sum(F.col("q") * F.col("x")) - F.first("n") * F.first("share")).alias("off"),
            F.sum(F.col("h") * F.col("x") ** 2).alias("slope"))
        gap = F.abs("off") / (F.col("n") * F.col("share"))
        state = sums.select("s", "n", "share", "mean", F.when(gap < tolerance, F.col("b")).otherwise(
            F.col("b") - F.col("off") / F.col("slope")).alias("b"), gap.alias("gap")).checkpoint(eager=True)
        if (state.agg(F.max("gap")).first()[0] or 0.0) < tolerance:
            break
    else:
        raise ValueError(f"no tilt meets the targets within {max_steps} steps")
    fixed = F.when(F.col("source_size") > 0, F.when(F.col("target") > 0, float(max_copies)).otherwise(0.0)).otherwise(1.0)
    tilt = state.select(F.col("s"), "mean", "b")
    return sizes.join(targets.select(F.col("source").alias("t"), "source_size", "target"), F.col("source").eqNullSafe(
        F.col("t"))).join(tilt, F.col("source").eqNullSafe(F.col("s")), "left").select(
        *sizes.columns, "source_size", "target", F.when(F.col("b").isNull(), fixed).otherwise(q).alias("rate"))


def extra_copies(rates: DataFrame) -> DataFrame:
    """Add ``extra``: how many of a (source, size)'s ``n`` documents get one copy more than the whole part of ``rate``.

    Of the possible starts of a source's running sum, the one whose words come
    nearest to the source's target is used.
    """
    starts = F.explode(F.array(*(F.lit((2 * i + 1) / (2 * STARTS)) for i in range(STARTS)))).alias("start")
    line = Window.partitionBy("source", "start").orderBy("size")
    part = (F.col("rate") - F.floor("rate")) * F.col("n")
    due = F.floor(F.sum(part).over(line.rowsBetween(Window.unboundedPreceding, 0)) + F.col("start"))
    cells = rates.select("*", starts).withColumn("due", due).withColumn(
        "extra", F.col("due") - F.coalesce(F.lag("due").over(line), F.lit(0)))
    words = F.sum(F.col("size") * (F.col("extra") + F.floor("rate") * F.col("n")))
    best = cells.groupBy("source", "start", "target").agg(F.abs(words - F.col("target")).alias("off")).groupBy("source").agg(
        F.min_by("start", F.struct("off", "start")).alias("best")).withColumnRenamed("source", "s")
    return cells.join(best, F.col("source").eqNullSafe(F.col("s")) & (F.col("start") == F.col("best"))).select(
        *rates.columns, "extra")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, max_copies: int = 2,
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Decide how often the mix takes each document.

    Adds size (words), source_size and target (words of its source), copies
    and taken (size * copies) to every row; columns of these names are
    replaced.  NULL sources are one source, a NULL or empty text has size 0,
    repeated rows count as documents, an empty table gives no rows.  Equal
    input gives equal copies, wherever its rows lie.

    Rounding: sizes of a source are lined up, and an extra copy falls due
    whenever the summed fractions pass a whole number, so neighbours in size
    make up for each other.  Documents of one size are drawn in hash order in
    cells of some hundred rows, so no size or source meets in one task.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    base = docs.drop(*added)
    sized = base.withColumn("size", word_count(F.col(text)))
    shared_dir(docs.sparkSession)
    sizes = sized.groupBy(F.col(source).alias("source"), "size").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    rates = tilted_rates(sizes, source_targets(sizes, weights, total, max_copies).checkpoint(eager=True), max_copies)
    cells = extra_copies(rates)
    cells = cells.select(F.col("source").alias("_s"), F.col("size").alias("_size"), F.col("n").alias("_n"), "source_size",
                         "target", F.floor("rate").alias("_whole"), F.col("extra").alias("_extra"))
    draw = F.xxhash64(F.col(doc_id))
    rows = sized.join(cells, F.col(source).eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_size"))).withColumn(
        "_cell", F.pmod(draw, F.ceil(F.col("_n") / ROWS_PER_CELL)))
    in_cell = Window.partitionBy("_s", "_size", "_cell").orderBy(draw, F.col(doc_id))
    at = F.row_number().over(in_cell) + F.pmod(F.col("_cell") * 7919, F.col("_n"))

    def passed(i: Column) -> Column:
        return F.floor(i * F.col("_extra") / F.col("_n"))

    copies = F.col("_whole") + passed(F.col("_at")) - passed(F.col("_at") - 1)
    return rows.withColumn("_at", at).withColumn("copies", copies.cast("int")).select(
        *base.columns, "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
