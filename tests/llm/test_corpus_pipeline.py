"""The corpus pipeline from documents to tokens, on a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture
def corpus(spark, scratch):
    """Made-up documents: clean ones, toxic ones with an invented insult, copies, and rows without id or text."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:
        texts[i] += " zzgrobkwaz " + rng.choice(words)
    texts[301], texts[302] = texts[1], texts[2] + " end"  # an exact copy and a near one
    rows = [(i, t, "en", f"source{i % 3}") for i, t in texts.items()] + [(None, texts[3], None, None), (400, None, "en", "source0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    return docs, scratch, toxic


def test_filters_drop_toxic_texts_and_copies_only(spark, corpus):
    docs, root, toxic = corpus
    clean = corpus_pipeline.drop_toxic(spark, docs, root)
    assert clean.columns == docs.columns
    ids = {r.doc_id for r in clean.select("doc_id").collect()}
    assert ids == {*range(200), 301, 302, 400, None} - toxic
    kept = corpus_pipeline.drop_near_duplicates(spark, clean, root)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == ids - {301, 302}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_whole_run_encodes_the_mix(spark, corpus):
    _, root, toxic = corpus
    rows = corpus_pipeline.run(spark, root).collect()
    ids = [r.doc_id for r in rows]
    assert ids and not toxic.intersection(ids) and not {301, 302}.intersection(ids)
    assert max(map(ids.count, set(ids))) <= 2
