"""Small supervised models trained and applied with Spark ML.

Features are built with SQL expressions (character suffixes and n-grams),
hashed with ``HashingTF`` and fed to a multinomial naive Bayes classifier,
so training is a distributed aggregation of feature counts per class and
prediction is a map over rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def word_shape_features(term: Column) -> Column:
    """Features of a word from its characters: suffixes and prefixes of length 1-4, and its length."""
    feats = [F.concat(F.lit("len:"), F.least(F.length(term), F.lit(12)).cast("string"))]
    for k in range(1, 5):
        feats.append(F.concat(F.lit(f"s{k}:"), F.expr(f"substring({_sql(term)}, -{k}, {k})")))
        feats.append(F.concat(F.lit(f"p{k}:"), F.substring(term, 1, k)))
    return F.array(*feats)


def _sql(term: Column) -> str:
    return term._jc.toString()


def char_ngram_features(df: DataFrame, text_col: str, out_col: str = "features_raw", max_n: int = 3) -> DataFrame:
    """Add the overlapping character n-grams (1..max_n) of the lower-cased, space-padded text.

    Each n-gram list is one regular-expression pass: an empty match with a
    look-ahead capture at every position yields all overlapping n-grams.
    """
    padded = F.concat(F.lit(" "), F.lower(F.col(text_col)), F.lit(" "))
    grams = [F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in range(1, max_n + 1)]
    return df.withColumn(out_col, F.flatten(F.array(*grams)))


def naive_bayes_pipeline(features_col: str = "features_raw", label_col: str = "label",
                         smoothing: float = 0.5, num_features: int = NUM_FEATURES) -> Pipeline:
    """String labels -> index, hashed features, naive Bayes, index -> predicted label.

    Training aggregates one dense vector of ``num_features`` counts per
    class in every task, so the hash space is sized to the feature kind.
    """
    indexer = StringIndexer(inputCol=label_col, outputCol="label_idx", handleInvalid="skip")
    tf = HashingTF(inputCol=features_col, outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb])


def with_predicted_label(model: PipelineModel, df: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Apply a fitted :func:`naive_bayes_pipeline` and decode the predicted label."""
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(df)
    return IndexToString(inputCol="prediction", outputCol=out_col, labels=labels).transform(scored)


def accuracy(predictions: DataFrame, label_col: str = "label", predicted_col: str = "predicted") -> float:
    """Share of rows whose predicted label equals the true one."""
    row = predictions.agg(F.avg((F.col(label_col) == F.col(predicted_col)).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0
