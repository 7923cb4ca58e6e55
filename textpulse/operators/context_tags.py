"""Part-of-speech tags that depend on the sentence, by a hidden Markov model learned without tagged text.

The lexicon limits each token to its candidate tags.  How tags follow each other
and how often each stands behind a set of candidates is learned by expectation
maximisation.  A token with a single candidate cuts its text in two independent
stretches, so the learning data are the distinct stretches with their counts:
one pass over the texts collects them, and each step after that reads only them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.patterns import TOKEN
from textpulse.operators.language import fallback_tag, find_matches, lower_tokens
from textpulse.operators.lexicons import trim_control
from textpulse.operators.token_arrays import look_up
from textpulse.sources.tables import materialize, read_if_exists

OPEN_TAGS = ["ADJ", "ADV", "NOUN", "VERB"]  # what a word outside the lexicon may be
EDGE = ""  # stands before the first and after the last token of a text
COUNTS = "kind string, tag string, other string, n double"
SMOOTHING = 0.01
CELLS = 1_000_000  # numbers in one array of stretches computed at once


def candidate_tags(raw_lexicon: DataFrame) -> DataFrame:
    """All tags of each trimmed, lower-cased term, sorted and joined by tabs: term, tags."""
    term = F.lower(trim_control(F.col("term"))).alias("term")
    return raw_lexicon.where(F.col("tag").isNotNull()).select(term, "tag").where(F.length("term") > 0).groupBy("term").agg(
        F.array_join(F.array_sort(F.collect_set("tag")), "\t").alias("tags"))


def token_candidates(texts: DataFrame, raw_lexicon: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The tokens of each text in one array: id, tokens (pos, token, begin_offset, tags)."""
    found = find_matches(texts, id_col, text_col, TOKEN)
    known = found.withColumn("_known", look_up(lower_tokens(), candidate_tags(raw_lexicon)))

    def guess(token: Column) -> Column:
        fixed = (fallback_tag(token) != "NOUN") | token.rlike("^https?://") | (token == "#")
        return F.when(fixed, fallback_tag(token)).otherwise("\t".join(OPEN_TAGS))

    return known.select(id_col, F.transform("matches", lambda m, i: F.struct(
        i.alias("pos"), m["token"].alias("token"), m["begin_offset"].alias("begin_offset"),
        F.coalesce(F.get("_known", i)["tags"], guess(m["token"])).alias("tags"))).alias("tokens"))


def stretches(tags: Iterable[str]) -> Iterator[tuple[str, ...]]:
    """Cut a text's candidates at each token with a single one; the stretches share these tokens."""
    part = [EDGE]
    for one in (*tags, EDGE):
        part.append(one)
        if "\t" not in one:
            yield tuple(part)
            part = [one]


def count_stretches(texts: DataFrame) -> DataFrame:
    """Distinct stretches over all texts (an array column ``tags``): stretch (joined by new lines), n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter("\n".join(s) for tags in batch["tags"] for s in stretches(tags))
            yield pd.DataFrame({"stretch": list(found), "n": list(found.values())})

    return texts.mapInPandas(count, "stretch string, n bigint").groupBy("stretch").agg(F.sum("n").alias("n"))


class TagModel:
    """Probabilities of the next tag, and of each set of candidates behind a tag, from (expected) counts.

    ``counts`` has rows (kind, tag, other, n): ``next`` counts tag pairs, ``set`` counts candidates
    per tag.  Without counts everything is equally likely.
    """

    def __init__(self, counts: list[tuple[str, str, str, float]], tags: Iterable[str] = ()):
        self.tags = sorted({EDGE, *OPEN_TAGS, *tags} | {t for _, t, _, _ in counts} | {o for k, _, o, _ in counts if k == "next"})
        self.number = {tag: i for i, tag in enumerate(self.tags)}
        follow = np.full((len(self.tags), len(self.tags)), SMOOTHING)
        total, self.sets = np.full(len(self.tags), SMOOTHING), {}
        for kind, tag, other, n in counts:
            if kind == "next":
                follow[self.number[tag], self.number[other]] += n
            else:
                self.sets.setdefault(other, {})[tag] = n
                total[self.number[tag]] += n
        self.follow = follow / follow.sum(axis=1, keepdims=True)
        self.total = total
        self.rows: dict[str, np.ndarray] = {}

    def behind(self, candidates: str) -> np.ndarray:
        """How likely each tag is to stand behind a set of candidates: 0 for all others."""
        if candidates not in self.rows:
            row, known = np.zeros(len(self.tags)), self.sets.get(candidates)
            for tag in candidates.split("\t"):
                i = self.number[tag]
                row[i] = (known.get(tag, 0.0) + SMOOTHING) / self.total[i] if known else 1.0
            self.rows[candidates] = row
        return self.rows[candidates]

    def expected(self, parts: list[list[str]], n: np.ndarray) -> tuple[np.ndarray, Counter]:
        """Expected tag pairs, and tags per set of candidates, over stretches of one length that occur ``n`` times."""
        emit = np.array([[self.behind(c) for c in part] for part in parts])
        forward, scale = np.empty_like(emit), np.ones(emit.shape[:2])
        forward[:, 0] = emit[:, 0] > 0
        for t in range(1, emit.shape[1]):
            step = forward[:, t - 1] @ self.follow * emit[:, t]
            scale[:, t] = step.sum(axis=1)
            forward[:, t] = step / scale[:, t, None]
        pairs, sets, back = np.zeros_like(self.follow), Counter(), np.ones_like(emit[:, 0])
        for t in range(emit.shape[1] - 1, 0, -1):
            chance = forward[:, t] * back * n[:, None]
            for part, row in zip(parts, chance):
                for i in np.flatnonzero(row):
                    sets[self.tags[i], part[t]] += row[i]
            ahead = emit[:, t] * back / scale[:, t, None]
            pairs += (forward[:, t - 1] * n[:, None]).T @ ahead * self.follow
            back = ahead @ self.follow.T
        return pairs, sets

    def best(self, part: tuple[str, ...]) -> list[str]:
        """The likeliest tags of a stretch (the first in code-point order of equal ones)."""
        with np.errstate(divide="ignore"):
            follow, emit = np.log(self.follow), np.log([self.behind(c) for c in part])
        score, before = np.where(emit[0] > -np.inf, 0.0, -np.inf), []
        for row in emit[1:]:
            ways = score[:, None] + follow
            before.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + row
        path = [int(score.argmax())]
        for came in reversed(before):
            path.append(int(came[path[-1]]))
        return [self.tags[i] for i in reversed(path)]


def fit_context_tags(texts: DataFrame, rounds: int = 10) -> DataFrame:
    """Learn from texts with an array column ``tags`` (candidates of each token); returns the model's counts.

    They are a small table, COUNTS: the square of the tags and a row per tag and
    set of candidates.  Write it to keep the model.
    """
    spark = texts.sparkSession
    data = materialize(count_stretches(texts))
    sets = data.select(F.explode(F.split("stretch", "\n")).alias("set")).distinct()
    tags = [row[0] for row in sets.select(F.explode(F.split("set", "\t"))).distinct().collect()]
    counts: list = []
    for _ in range(rounds):
        model = TagModel(counts, tags)

        def expect(batches: Iterator[pd.DataFrame], model: TagModel = model) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = batch["stretch"].str.split("\n")
                pairs, sets = np.zeros_like(model.follow), Counter()
                for length, rows in parts.groupby(parts.str.len()):
                    size = max(1, CELLS // (length * len(model.tags)))
                    for at in range(0, len(rows), size):
                        some = rows.iloc[at:at + size]
                        more, found = model.expected(some.tolist(), batch["n"].loc[some.index].to_numpy(float))
                        pairs += more
                        sets.update(found)
                yield pd.DataFrame([("next", model.tags[i], model.tags[j], pairs[i, j]) for i, j in np.argwhere(pairs)]
                                   + [("set", tag, other, n) for (tag, other), n in sets.items()],
                                   columns=["kind", "tag", "other", "n"])

        summed = data.mapInPandas(expect, COUNTS).groupBy("kind", "tag", "other").agg(F.sum("n").alias("n"))
        counts = [tuple(row) for row in summed.collect()]
    return spark.createDataFrame(counts, COUNTS)


def choose_tags(tags: Column, counts: DataFrame) -> Column:
    """The likeliest tag of every token, from an array of candidates and a model's counts."""
    rows = sorted(tuple(row) for row in counts.collect())

    def choose(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = TagModel(rows)
        for batch in batches:
            known: dict[tuple[str, ...], list[str]] = {}
            out = []
            for text in batch:
                chosen: list[str] = []
                for part in stretches(text):
                    if part not in known:
                        known[part] = model.best(part)
                    chosen += known[part][1:]
                out.append(chosen[:-1])
            yield pd.Series(out, dtype=object)

    # Spark reads the types of a pandas function from its annotations, which are texts in this module.
    choose.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(choose, "array<string>")(tags)


def tag_in_context(texts: DataFrame, raw_lexicon: DataFrame, model_path: str | None = None, id_col: str = "message_id",
                   text_col: str = "text") -> DataFrame:
    """Tokens with the tags their sentence gives them: id, pos, token, tag, begin_offset.

    A tag is always one of the token's candidates: its tags in the lexicon, else
    what its form says, else any of OPEN_TAGS.  The model at ``model_path`` is
    used if it exists, else learned from the texts and written there.
    """
    spark: SparkSession = texts.sparkSession
    tokens = materialize(token_candidates(texts, raw_lexicon, id_col, text_col)).where(F.size("tokens") > 0)
    tags = F.col("tokens.tags")
    counts = read_if_exists(spark, model_path, COUNTS) if model_path else None
    if counts is None:
        counts = fit_context_tags(tokens.select(tags.alias("tags")))
        if model_path:
            counts.write.parquet(model_path)
    chosen = tokens.select(id_col, "tokens", choose_tags(tags, counts).alias("chosen"))
    return chosen.select(id_col, F.explode(F.arrays_zip("tokens", "chosen")).alias("t")).select(
        id_col, "t.tokens.pos", "t.tokens.token", F.col("t.chosen").alias("tag"), "t.tokens.begin_offset")
