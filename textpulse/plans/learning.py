"""Learned from the feed: tags and polarity of unknown words, and the language of posts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions import payload as P
from textpulse.operators.graph import spread_weights
from textpulse.operators.language import tag_tokens, word_neighbours
from textpulse.operators.learn import (
    accuracy,
    char_ngram_features,
    naive_bayes_pipeline,
    with_predicted_label,
    word_shape_features,
)
from textpulse.operators.posts import distinct_messages, validate_messages
from textpulse.plans import common
from textpulse.sources.tables import materialize, work_path

OPEN_CLASS_TAGS = ["NOUN", "ADJ", "VERB", "ADV"]


def held_out(term) -> F.Column:
    """Deterministic hold-out split: CRC-32 of the UTF-8 bytes divisible by 5."""
    return (F.crc32(term.cast("binary")) % 5) == 0


def train_word_tagger(lexicon: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, float]:
    """Fit the word-shape tagger on the open-class lexicon terms; return it and held-out accuracy.

    ``lexicon`` is the clean tag lexicon.  The model is fitted on terms
    outside the hold-out split, scored on the rest, and saved to
    ``model_path`` for reuse when given.
    """
    data = lexicon.where(F.col("tag").isin(OPEN_CLASS_TAGS)).select(
        "term", F.col("tag").alias("label"), word_shape_features(F.col("term")).alias("features_raw")
    )
    train = data.where(~held_out(F.col("term")))
    test = data.where(held_out(F.col("term")))
    model = naive_bayes_pipeline().fit(train)
    score = accuracy(with_predicted_label(model, test))
    if model_path is not None:
        model.write().save(model_path)
    return model, score


def unknown_word_tagger(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Tag feed words missing from the lexicon with a model learned from word forms.

    Candidates are the distinct lower-cased tokens made only of letters
    that the clean lexicon lacks.  The held-out accuracy is written beside the
    saved model, in the folder ``accuracy``.
    """
    out = model_dir or work_path(spark, "unknown_word_tagger")
    lexicon = common.tag_lexicon(spark, root)
    model, score = train_word_tagger(lexicon, f"{out}/model")
    spark.createDataFrame([(float(score),)], "held_out_accuracy double").write.parquet(
        f"{out}/accuracy")
    tokens = tag_tokens(common.posts(spark, root), lexicon, with_offsets=False)
    words = tokens.select(F.lower("token").alias("term")).where(F.col("term").rlike(r"\A\p{L}+\z")).distinct()
    unknown = words.join(lexicon.select("term"), "term", "left_anti").select(
        "term", word_shape_features(F.col("term")).alias("features_raw"))
    return with_predicted_label(model, unknown).select("term", F.col("predicted").alias("tag"))


def language_identifier(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fill in missing or undetermined post languages with a character n-gram model.

    Training data are valid posts whose ``lang`` is a non-empty code other
    than ``und``; the model reads only the text.  Every message whose text
    is a JSON string gets a row: message_id, declared lang (NULL when
    missing or not a string), predicted lang, and ``lang_filled`` (the
    declared one when usable, else the prediction).  Held-out accuracy (a
    CRC-32 split of message ids) is saved next to the model.
    """
    out = model_dir or work_path(spark, "language_identifier")
    checked = validate_messages(common.feed(spark, root)).where(
        F.col("reason").isNull() | F.col("reason").isin("missing_lang", "lang_not_string")
    )
    v = F.when(F.col("reason").isNull(), F.col("payload"))
    # Learning and predicting read the texts several times, so the feed is parsed into a table first.
    texts = materialize(distinct_messages(checked.select(
        "message_id",
        F.coalesce(F.try_variant_get("payload", "$.text", "string"),
                   F.try_variant_get(P.parse_value(F.col("value")), "$.text", "string")).alias("text"),
        F.try_variant_get(v, "$.lang", "string").alias("lang"),
    )).where(F.col("text").isNotNull()))
    usable = F.col("lang").isNotNull() & (F.length("lang") > 0) & (F.col("lang") != "und")
    featured = char_ngram_features(texts, "text")
    labelled = featured.where(usable).withColumn("label", F.col("lang"))
    test_split = held_out(F.col("message_id").cast("string"))
    model = naive_bayes_pipeline(num_features=1 << 14).fit(labelled.where(~test_split))
    scored = materialize(with_predicted_label(model, featured).select("message_id", "lang", "predicted"))
    score = accuracy(scored.where(usable & test_split), "lang")
    model.write().save(f"{out}/model")
    spark.createDataFrame([(float(score),)], "held_out_accuracy double").write.parquet(
        f"{out}/accuracy")
    return scored.select("message_id", "lang", F.col("predicted").alias("predicted_lang"),
                         F.when(usable, F.col("lang")).otherwise(F.col("predicted")).alias("lang_filled"))


def expand_sentiment_lexicon(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Give words that the sentiment lexicon lacks a weight from the words beside them: term, occurrences, weight.

    A word's weight is 0.85 times the mean weight of its neighbours, so it
    fades with the distance from known words.  A second set of weights, solved
    along with the first, does without a fifth of the lexicon: how many of those
    words have neighbours, and which share of them gets the right sign, is
    written to the folder ``held_out``.
    """
    out = out_dir or work_path(spark, "expand_sentiment_lexicon")
    lexicon = common.sentiment_lexicon(spark, root).select("term", "weight")
    terms, links = word_neighbours(materialize(common.posts(spark, root).select("text")))
    seeds = lexicon.select(F.col("term").alias("node"), "weight", F.when(~held_out(F.col("term")), F.col("weight")).alias("blind"))
    weights = spread_weights(links, seeds)
    tested = weights.join(lexicon.where(held_out(F.col("term")) & (F.col("weight") != 0)).select(
        F.col("term").alias("node"), F.signum("weight").alias("sign")), "node")
    tested.agg(F.count(F.lit(1)).alias("words"), F.avg((F.signum("blind") == F.col("sign")).cast("double")).alias("right_sign")
               ).write.parquet(f"{out}/held_out")
    return terms.join(lexicon, "term", "left_anti").join(weights.withColumnRenamed("node", "term"), "term", "left").select(
        "term", "occurrences", F.coalesce("weight", F.lit(0.0)).alias("weight"))
