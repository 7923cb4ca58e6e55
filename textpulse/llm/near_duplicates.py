"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

1. Each document becomes its set of word shingles, as 64-bit hashes.  Equal
   sets are one class from here on.
2. Banded MinHash finds candidates.  A band's members link to its smallest
   one, so a band of n classes costs n rows and never n * n.
3. Connected candidates form families, and every pair of similar classes lies
   in one family.  Within a family, odd sketches (MinHash samples folded into
   parity bitmaps; the population count of two sketches' XOR tells how many
   samples differ) rule out pairs that are clearly too far apart, and the full
   sets decide on the rest.  A class that got a link to a group needs no
   further comparison with it, so tight families take few comparisons.
   Large families are dealt out as pairs of blocks, none too big for a task.
4. Components over the confirmed links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.operators.graph import connected_components
from textpulse.sources.tables import materialize, work_path

SAMPLES = 320  # MinHash samples of a set
MISSED = 3e-5  # accepted chance that the bands miss a pair just similar enough
SKETCH_WORDS = 16  # 64-bit words of an odd sketch
BLOCK_CLASSES, BLOCK_SHINGLES = 128, 1_000_000  # size of a family's blocks
MULTIPLIERS = np.random.default_rng(20).integers(1, 2 ** 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = np.random.default_rng(21).integers(0, 2 ** 32, SAMPLES, dtype=np.uint32)


def rows_per_band(percent: int) -> int:
    """Most samples per band with which similar pairs still share a band."""
    return next(r for r in range(20, 0, -1) if (1 - (percent / 100) ** r) ** (SAMPLES // r) <= MISSED or r == 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """SAMPLES minimum hashes of each (non-empty) set of 64-bit hashes."""
    out = np.empty((len(sets), len(MULTIPLIERS)), np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    for i, (a, b) in enumerate(zip(MULTIPLIERS, OFFSETS, strict=True)):
        out[:, i] = np.minimum.reduceat((items ^ b) * a, starts)
    return out


def band_hashes(samples: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash per band, which also tells the bands apart."""
    bands = samples.shape[1] // rows
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(samples), 1))
    for i in range(rows):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + samples[:, i:bands * rows:rows])
    return out.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples: each (position, value) flips one bit."""
    bits = SKETCH_WORDS * 64
    at = _mixed(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    counts = np.bincount((np.arange(len(samples))[:, None] * bits + at.astype(np.int64)).ravel(), minlength=len(samples) * bits)
    return np.packbits((counts % 2).astype(np.uint8).reshape(len(samples), bits), axis=1).view(np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a set with others, estimated from their odd sketches."""
    bits = SKETCH_WORDS * 64
    differ = np.bitwise_count(one ^ others).sum(axis=1, dtype=np.int64)
    return 1 + bits / (4 * len(MULTIPLIERS)) * np.log(np.maximum(1 - 2 * differ / bits, 1e-9))


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (larger id, smaller id) that connect what similar sets connect, each confirmed on the full sets.

    Walks from class to class.  What is reached leaves the comparison, so
    every class is compared only with those not yet connected to anything.
    """
    sketches = odd_sketches(min_hashes(sets))
    sizes = np.array([len(s) for s in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(np.r_[0, sizes])
    marked = np.zeros(places.max(initial=0) + 1, np.int64)
    left = np.arange(len(sets))
    links = []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = (estimated_similarity(sketches[one], sketches[left]) > percent / 100 - 0.12) & (
                100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one]))
            if not near.any():
                continue
            own = places[starts[one]:starts[one + 1]]
            marked[own] = 1
            shared = np.array([marked[places[starts[i]:starts[i + 1]]].sum() for i in left[near]])
            marked[own] = 0
            similar = np.flatnonzero(near)[100 * shared >= percent * (sizes[one] + sizes[left[near]] - shared)]
            links += [(max(ids[one], ids[i]), min(ids[one], ids[i])) for i in left[similar]]
            reached += list(left[similar])
            left = np.delete(left, similar)
    return links


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z lower-cased; of all words if there are fewer."""
    # bytes.split() and bytes.lower() know ASCII only.
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(codes))
    runs = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(runs)])
    return np.unique(runs)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """id, n_shingles, digest of the set and band hashes for each (id, text); the last two are NULL without words."""
    rows = rows_per_band(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Slices keep few texts and sets in memory beside the batch.
        for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            sets = [shingles(t, words) for t in part["text"].to_pylist()]
            full = [s for s in sets if len(s)]
            bands = iter(band_hashes(min_hashes(full), rows) if full else ())
            yield pa.RecordBatch.from_arrays([
                part["id"], pa.array(map(len, sets), pa.int64()),
                pa.array([_mixed(s).sum().tobytes() + s[:1].tobytes() if len(s) else None for s in sets], pa.binary()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def family_blocks(docs: DataFrame, families: DataFrame, words: int) -> DataFrame:
    """Shingle sets of all classes with candidates, once for each pair of blocks to compare: family, one, other, id, shingles.

    ``docs`` has (id, text), ``families`` (id, family, n_shingles).  A family
    of one block is compared with itself; otherwise each block meets every
    other one.
    """
    sizes = families.groupBy("family").agg(F.greatest(
        F.ceil(F.count("id") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    # As a table, its size is known before the join with the texts, so they are shuffled only if it is large.
    places = materialize(families.join(sizes, "family").select(
        "id", "family", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("own")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Slices keep few sets in memory beside the batch.
        for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            sets = pa.array([shingles(t, words).tobytes() for t in part["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part[c] for c in ("id", "family", "blocks", "own")), sets],
                                             ["id", "family", "blocks", "own", "shingles"])

    members = docs.join(places, "id").select("id", "family", "blocks", "own", "text").mapInArrow(
        read, "id bigint, family bigint, blocks bigint, own bigint, shingles binary")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), F.col("own")))
    return members.select("family", "own", "id", "shingles", F.explode(others).alias("with")).select(
        "family", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "id", "shingles")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Group of each document: doc_id, n_shingles, component_id (smallest id of its group), kept.

    Documents are linked when their shingle sets share at least ``percent``
    percent of their union, and grouped with all they reach over links.  A
    NULL or empty text, or one of white space, has no shingles and no links.
    Ids are integers and name one document; rows that repeat an id repeat its
    result.  Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    path = work_path(spark, "signatures")
    signatures(texts, words, percent).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.where(F.col("digest").isNotNull()).groupBy("digest", "n_shingles").agg(F.min("id").alias("class"))
    first = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    banded = first.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("id").alias("n")).where("n > 1")
    candidates = banded.join(hubs, "band").where(F.col("id") != F.col("hub")).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    families = connected_components(candidates).select(F.col("node").alias("id"), F.col("component").alias("family")).join(
        first.select("id", "n_shingles").distinct(), "id")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        return pd.DataFrame(links_within(rows["id"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")

    blocks = family_blocks(texts, families, words)
    groups = connected_components(blocks.groupBy("family", "one", "other").applyInPandas(link, "a bigint, b bigint"))
    own_class = F.coalesce("class", "id")
    joined = signed.join(classes, ["digest", "n_shingles"], "left").withColumn("class", own_class).join(
        groups, F.col("class") == F.col("node"), "left")
    return joined.select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "class").alias("component_id")).withColumn(
        "kept", F.col(doc_id) == F.col("component_id"))
