"""From raw documents to training tokens: drop toxic texts, keep one of each near-duplicate group, mix sources, encode.

Each stage takes (spark, docs, root), where ``docs`` has the columns of the
``documents`` table and ``root`` is the folder of input tables, and works on
all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.bpe import encode_texts
from textpulse.llm.mixing import mix_sources
from textpulse.llm.near_duplicates import near_duplicate_groups
from textpulse.llm.toxicity import fit_toxicity, score_toxicity
from textpulse.sources.tables import load_table, materialize, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model trained on the ``labels`` table doesn't take for toxic."""
    model = fit_toxicity(docs, load_table(spark, root, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles.

    Documents without an id can't stand for a group or be told apart, so all of
    them stay.  Rows that repeat an id stay or go together.
    """
    known = docs.where("doc_id IS NOT NULL")
    # As a table, its size is known before the join, so documents are shuffled only if it is large.
    kept = materialize(near_duplicate_groups(known, words=5, percent=80).where("kept").select("doc_id"))
    return known.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, from not at all to twice."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mix_sources(docs).select(*docs.columns, copies.alias("copy")).drop("copy")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text under the vocabulary ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; each result is written to the shared folder and read again."""
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
