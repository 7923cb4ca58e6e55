"""The language model reads the raw feed once."""

import json

from textpulse.plans.learning import language_identifier
from textpulse.sources.schemas import MESSAGE_SCHEMA


def test_predictions_are_read_from_a_parsed_feed(spark, scratch):
    # Posts made up for this test.
    texts = {"en": "the weather here is fine", "de": "das wetter ist schön hier"}
    posts = [{"text": text, "lang": lang} for lang, text in texts.items() for _ in range(15)] + [{"text": "das wetter"}]
    rows = [(i, None, None, None, json.dumps(post)) for i, post in enumerate(posts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/feed_messages.parquet")
    found = language_identifier(spark, scratch)
    assert not any("feed_messages" in file for file in found.inputFiles())
    assert {(r.lang, r.lang_filled) for r in found.collect()} == {("en", "en"), ("de", "de"), (None, "de")}
