"""Ready-made jobs over a folder of ``<table>.parquet`` inputs, one function per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.bpe import encode_texts
from textpulse.llm.graph_index import nearest_by_graph
from textpulse.llm.html_text import extract_pages
from textpulse.llm.impact_index import exact_top_k
from textpulse.llm.language_filters import fit_languages, identify_language
from textpulse.llm.lexical_index import build_index, search
from textpulse.llm.mixing import mix_sources
from textpulse.llm.near_duplicates import near_duplicate_groups
from textpulse.llm.recurrent_lm import score_documents
from textpulse.llm.toxicity import fit_toxicity, score_toxicity
from textpulse.llm.urls import judge_urls
from textpulse.llm.whitening import whiten
from textpulse.sources.tables import load_table

# Rules of the URL job: action, host (with its subdomains), start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = load_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the URL rules and its aliases."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return judge_urls(load_table(spark, root, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def encode_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document under a byte-level BPE vocabulary.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder named by
    the environment variable TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, keep_ids=False, keep_text=False)


def learned_from(parts: int, key: str = "doc_id") -> Column:
    """Whether a row is for learning: all but those whose crc32 of the id leaves 2 when divided by ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts != 2


def score_documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels of three quarters of the ids."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    labels = load_table(spark, root, "labels").where(learned_from(4))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", (~learned_from(4)).alias("held_out"), "score", "predicted")


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every web page."""
    return extract_pages(load_table(spark, root, "pages").select("page_id", "url", "html")).drop("html")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(load_table(spark, root, "documents"), words=3, percent=85)


def score_documents_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document, learned from six sevenths of the ids."""
    scores = score_documents(load_table(spark, root, "documents").select("doc_id", "text"), learned_from(7))
    return scores.withColumn("held_out", ~learned_from(7))


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by a graph index."""
    vectors = _vectors(spark, root)
    return nearest_by_graph(vectors, vectors.where(F.col("id") % 20 == 0), 20)


def best_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest-scoring embeddings of every hundredth one, in whole numbers and exactly."""
    vectors = _vectors(spark, root)
    return exact_top_k(vectors, vectors.where(F.col("id") % 100 == 0), 10)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding, whose entries become whole numbers: 64 steps per unit."""
    sound = _vectors(spark, root).where(F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    steps = F.transform("vector", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    return whiten(sound.select("id", steps.alias("vector"))).withColumnRenamed("id", "vec_id")


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the declared languages of four fifths of the ids."""
    docs = load_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify_language(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return search(build_index(load_table(spark, root, "documents")), load_table(spark, root, "benchmark"), 10)
