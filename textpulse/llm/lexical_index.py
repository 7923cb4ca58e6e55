"""Ranked full-text search over a sharded inverted index with block maxima.

Every partition indexes its own documents in shards.  A shard's posting lists
are cut into blocks; a block is stored as differences of document numbers,
beside its largest term frequency and its shortest document, which bound what
any of its postings can score.

A query splits its terms by what each can add at most.  Only lists needed to
reach the best scores so far are essential and read in full.  Documents found
there are carried to the other lists, where the bound of the block they would
be in rejects most of them before the block is unpacked.  The best of all
shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.sources.tables import materialize, work_path

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII bytes outside terms become spaces, A-Z lower-case; bytes of other characters stay.
PLAIN = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
BLOCK = 64
BLOCK_TYPE = np.dtype([("first", "<u4"), ("last", "<u4"), ("most", "<u4"), ("shortest", "<u4")])
SHARD_DOCS, SHARD_TERMS = 65_536, 2_000_000
ITEMS_PER_BLOCK = 512
DOCUMENTS = ""  # no term is empty; this row of a shard holds its document ids and lengths
NO_ID = np.iinfo(np.int64).min
INDEX_SCHEMA = "shard string, term string, docs bigint, occurrences bigint, steps binary, times binary, blocks binary"


class _Numbers(dict):
    """Numbers new keys in order."""

    def __missing__(self, key: bytes) -> int:
        self[key] = len(self)
        return self[key]


def narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest unsigned type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary column whose i-th value holds ``values[starts[i]:starts[i + 1]]``."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def index_shard(name: str, ids: np.ndarray, texts: list[np.ndarray], terms: list[bytes]) -> pa.RecordBatch:
    """Index rows of one shard; ``texts`` has the term numbers of each document, ``terms`` the terms by number."""
    lengths, n = np.array([len(t) for t in texts]), len(texts)
    keys = np.concatenate(texts) * n + np.repeat(np.arange(n), lengths)
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    times = np.diff(np.r_[first, len(keys)])
    term, doc = np.divmod(keys[first], n)
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    block_starts = np.flatnonzero((np.arange(len(term)) - starts[term]) % BLOCK == 0)
    blocks = np.zeros(len(block_starts), BLOCK_TYPE)
    steps = np.diff(doc, prepend=0)
    steps[block_starts] = 0
    if len(term):
        blocks["first"], blocks["last"] = doc[block_starts], doc[np.r_[block_starts[1:], len(doc)] - 1]
        blocks["most"] = np.maximum.reduceat(times, block_starts)
        blocks["shortest"] = np.minimum.reduceat(lengths[doc], block_starts)
    rows = pa.RecordBatch.from_pydict({
        "shard": pa.array([name]).take(pa.array(np.zeros(len(terms), np.int32))),
        "term": pa.array(terms, pa.binary()).cast(pa.string()),
        "docs": pa.array(np.diff(starts)),
        "occurrences": pa.array(np.diff(np.r_[0, np.cumsum(times)][starts])),
        "steps": _cut(narrow(steps), starts), "times": _cut(narrow(times), starts),
        "blocks": _cut(blocks, np.searchsorted(block_starts, starts))})
    own = pa.RecordBatch.from_pydict({
        "shard": [name], "term": [DOCUMENTS], "docs": [int((lengths > 0).sum())], "occurrences": [int(lengths.sum())],
        "steps": [ids.tobytes()], "times": [lengths.astype("<i8").tobytes()], "blocks": [b""]}, schema=rows.schema)
    return pa.Table.from_batches([own, rows]).combine_chunks().to_batches()[0]


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index all whole texts; the table (see INDEX_SCHEMA) is written to the shared folder and serves any number of searches.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A shard ends at SHARD_TERMS terms or SHARD_DOCS documents; a
    longer text is a shard of its own.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard, size = TaskContext.get().partitionId(), 0, 0
        number, ids, texts = _Numbers(), [], []
        for batch in batches:
            for key, value in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                found = (value.as_py() or "").encode("utf-8", "replace").translate(PLAIN).split()
                if texts and (size + len(found) > SHARD_TERMS or len(texts) == SHARD_DOCS):
                    yield index_shard(f"{part}-{shard}", np.array(ids, np.int64), texts, list(number))
                    number, ids, texts, size, shard = _Numbers(), [], [], 0, shard + 1
                ids.append(NO_ID if key is None else key)
                texts.append(np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
                size += len(found)
        if texts:
            yield index_shard(f"{part}-{shard}", np.array(ids, np.int64), texts, list(number))

    path = work_path(docs.sparkSession, "lexical-index")
    docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        index, INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Scale:
    """Corpus statistics that turn a frequency and a document length into a term's share of the score."""

    def __init__(self, docs: int, occurrences: int):
        self.docs, self.occurrences = docs, occurrences

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return 8 * (25 + 75 * lengths.astype(np.int64) * self.docs // max(self.occurrences, 1))

    @staticmethod
    def part(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + damping)


class PostingList:
    """One term's postings in a shard, unpacked block by block as needed."""

    def __init__(self, steps: bytes, times: bytes, blocks: bytes, count: int, weight: int, scale: Scale, damping: np.ndarray):
        self.steps = np.frombuffer(steps, f"<u{len(steps) // count}")
        self.times = np.frombuffer(times, f"<u{len(times) // count}")
        self.blocks, self.weight, self.damping = np.frombuffer(blocks, BLOCK_TYPE), weight, damping
        self.bounds = weight * scale.part(self.blocks["most"], scale.damping(self.blocks["shortest"]))
        self.most = int(self.bounds.max())

    def unpack(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of some blocks."""
        at = (which[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        at = at[at < len(self.steps)]
        run = np.cumsum(self.steps[at], dtype=np.int64)
        block = at // BLOCK
        docs = self.blocks["first"][block] + run - run[np.searchsorted(block, block)]
        return docs, self.weight * Scale.part(self.times[at], self.damping[docs])

    @cached_property
    def all(self) -> tuple[np.ndarray, np.ndarray]:
        return self.unpack(np.arange(len(self.blocks)))


def best_of_shard(lists: list[PostingList], repeats: np.ndarray, docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best (all that tie included), with their exact scores."""
    most = np.array([x.most for x in lists]) * repeats
    order = np.argsort(most, kind="stable")
    rest = np.r_[0, np.cumsum(most[order])]  # what the i lists of least effect can add together
    scores, goal, i = np.zeros(docs, np.int64), 1, len(order)
    while i and rest[i] >= goal:  # essential: without this list, a document could still reach the goal
        i -= 1
        found, score = lists[order[i]].all
        scores[found] += score * repeats[order[i]]
        if docs >= k:
            goal = max(1, int(np.partition(scores, docs - k)[docs - k]))
    left = np.flatnonzero(scores + rest[i] >= goal)
    while i and len(left):
        i -= 1
        one, times = lists[order[i]], repeats[order[i]]
        block = np.minimum(np.searchsorted(one.blocks["last"], left), len(one.blocks) - 1)
        inside = (one.blocks["first"][block] <= left) & (left <= one.blocks["last"][block])
        bound = np.where(inside, one.bounds[block], 0) * times
        keep = scores[left] + bound + rest[i] >= goal
        left, block, inside = left[keep], block[keep], inside[keep]
        if inside.any():
            found, score = one.unpack(np.unique(block[inside]))
            wanted = np.isin(found, left, assume_unique=True)
            scores[found[wanted]] += score[wanted] * times
        if len(left) > k:
            goal = max(goal, int(np.partition(scores[left], len(left) - k)[len(left) - k]))
            left = left[scores[left] + rest[i] >= goal]
    return left, scores[left]


def search(index: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id, score.

    With N documents that hold a term, L terms in them, n terms in a document
    and df documents holding a term, the term weighs
    floor(1000 * ln((2 N + 2) / (2 df + 1))).  A document scores that weight
    times 10^9 tf / (1000 tf + 8 m), where m = 25 + 75 n N / L, summed over the
    item's terms, repeats included; all divisions are whole.

    Equal scores go by ascending id.  Items are numbered by integers; one
    without an id or without a term has no result, a repeated row counts once,
    and different texts of one id are taken together.  A document without an id
    is ranked like any other and has doc_id NULL.
    """
    spark = index.sparkSession
    asked = items.select(F.col(item_id).cast("bigint").alias("item"), F.col(text).alias("text")).where("item IS NOT NULL").distinct()
    blocks = max(1, -(-asked.count() // ITEMS_PER_BLOCK))
    words = asked.select("item", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), 0)).alias("term"))
    terms = words.groupBy("item", "term").agg(F.count("term").alias("repeats")).groupBy(
        F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), "term").agg(
        F.collect_list(F.struct("item", "repeats")).alias("by")).select(
        "block", "term", F.col("by.item").alias("items"), F.col("by.repeats").alias("repeats"))
    total = index.where(F.col("term") == DOCUMENTS).agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("n")).first()
    scale = Scale(total.docs or 0, total.n or 0)
    weight = F.floor(1000 * F.log((2.0 * scale.docs + 2) / (2.0 * F.col("df") + 1)))
    weights = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(
        F.sum("docs").alias("df")).select("term", weight.alias("weight"))
    # Every block of items also gets the row that describes a shard's documents.
    nobody = F.array().cast("array<bigint>")
    frames = spark.range(blocks).select(
        F.col("id").alias("block"), F.lit(DOCUMENTS).alias("term"), nobody.alias("items"), nobody.alias("repeats"),
        F.lit(0).cast("bigint").alias("weight"))
    # Stored, so that Spark knows its size and need not shuffle the index when it is small.
    wanted = index.join(materialize(terms.join(weights, "term").unionByName(frames)), "term")

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["term"] == DOCUMENTS
        frame = rows[own].iloc[0]
        ids, damping = np.frombuffer(frame["steps"], np.int64), scale.damping(np.frombuffer(frame["times"], np.int64))
        lists: dict[int, list[tuple[PostingList, int]]] = {}
        for row in rows[~own].itertuples(index=False):
            one = PostingList(row.steps, row.times, row.blocks, row.docs, row.weight, scale, damping)
            for item, times in zip(row.items, row.repeats, strict=True):
                lists.setdefault(item, []).append((one, times))
        out = []
        for item, found in lists.items():
            docs, scores = best_of_shard([x for x, _ in found], np.array([n for _, n in found]), len(ids), k)
            first = np.lexsort((ids[docs], -scores))[:k]
            out.append(pd.DataFrame({"item_id": item, "id": ids[docs[first]], "score": scores[first]}))
        return pd.concat(out) if out else pd.DataFrame({"item_id": [], "id": [], "score": []})

    found = wanted.groupBy("shard", "block").applyInPandas(best, "item_id bigint, id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("id", F.lit(int(NO_ID))).alias("doc_id"), "score")
