"""Language of whole texts by bit-sliced Bloom filters of letter triples.

Every language has a Bloom filter of the letter triples common in it.  The
filters share their hash functions and lie side by side: a slot holds one bit
per language, so reading a triple's few slots and joining them by AND returns
all languages that hold it.  A text's triples are looked up, and the bits are
counted per language.  A filter also answers yes by chance, more often the
fuller it is; that share is taken off before the counts are compared.

A triple belongs to a language in which it makes up at least MIN_SHARE of all
triples, so a language has at most 1 / MIN_SHARE of them, and the filters are
small enough for every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 1e-5
LEAST_OF_BEST = 0.25  # a language also needs this part of the triple's share in the language where it is most common
SLOTS_PER_TRIPLE = 16
HASHES = 3
SLICE_CHARS = 2_000_000  # characters looked up at once
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other code points."""
    out = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            out[code] = ord(char.lower()[0])
    return out


def triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One key per letter, made of the letter and its neighbours (0: none), and the number of its text."""
    lengths = [len(t or "") + 1 for t in texts]
    joined = "\0".join([*(t or "" for t in texts), ""])
    codes = letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.flatnonzero(codes)
    before, after = np.where(at > 0, codes[at - 1], 0), codes[at + 1]  # a text ends in \0, so there is a next one
    return before << np.uint64(42) | codes[at] << np.uint64(21) | after, np.searchsorted(np.cumsum(lengths), at, "right")


def slices(texts: pd.Series) -> Iterator[slice]:
    """Parts of a batch whose texts have some SLICE_CHARS characters in all; a longer text is a part of its own."""
    start = size = 0
    for end, text in enumerate(texts):
        if size and size + len(text or "") > SLICE_CHARS:
            yield slice(start, end)
            start, size = end, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


@dataclass
class LanguageFilters:
    """Bloom filters of all languages; ``slots`` has one row per slot and 64 languages per word."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray  # per language, share of unknown triples that its filter takes for known

    @staticmethod
    def build(languages: list[str], keys: np.ndarray, members: list[list[int]]) -> LanguageFilters:
        """``members`` lists the numbers of the languages of each key."""
        slots = np.zeros((1 << max(6, (SLOTS_PER_TRIPLE * len(keys)).bit_length()), len(languages) // 64 + 1), np.uint64)
        rows = np.zeros((len(keys), slots.shape[1]), np.uint64)
        for row, found in zip(rows, members, strict=True):
            for language in found:
                row[language // 64] |= np.uint64(1 << language % 64)
        filters = LanguageFilters(languages, slots, np.zeros(len(languages)))
        for place in filters.places(keys):
            np.bitwise_or.at(slots, place, rows)
        filled = np.array([(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))])
        filters.chance = filled ** HASHES
        return filters

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Slots of each key, one array per hash function."""
        mixed = (keys ^ keys >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        for i in range(HASHES):
            yield mixed >> np.uint64(21 * i) & np.uint64(len(self.slots) - 1)

    def holders(self, keys: np.ndarray) -> np.ndarray:
        """Bit mask of the languages that hold each key."""
        one, *others = self.places(keys)
        found = self.slots[one]
        for place in others:
            found &= self.slots[place]
        return found

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of triples of each text, and the share of them that each language holds, less what chance adds."""
        keys, owner = triples(texts)
        n, masks = np.bincount(owner, minlength=len(texts)), self.holders(keys)
        known = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            held = masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
            known[:, i] = np.bincount(owner, held, len(texts))
        return n, np.maximum(known / np.maximum(n, 1)[:, None] - self.chance, 0) / (1 - np.minimum(self.chance, 0.999))

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of what it and the runner-up hold (0 where there is no letter)."""
        n, shares = self.shares(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = shares.argmax(axis=1)
        ranked = np.sort(np.hstack([shares, np.zeros((len(shares), 1))]), axis=1)[:, -2:]
        total = ranked.sum(axis=1)
        score = np.where(n > 0, np.where(total > 0, ranked[:, 1] / np.maximum(total, 1e-12), 1 / len(self.languages)), 0.0)
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, n, strict=True)], score


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Learn the triples of every language from all rows with a text and a language.

    The driver gets the triples common in some language (at most 1 / MIN_SHARE
    per language) and one total per language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[s] for s in slices(batch["text"])):
                for language, rows in part.groupby("lang"):
                    key, n = np.unique(triples(list(rows["text"]))[0], return_counts=True)
                    yield pd.DataFrame({"lang": language, "key": key.astype(np.int64), "n": n})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = known.mapInPandas(count, "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("key", F.struct("lang", (F.col("n") / F.col("total")).alias("share")).alias("in"))
    held = shares.groupBy("key").agg(F.collect_list("in").alias("all")).select("key", F.array_sort(F.transform(F.filter(
        "all", lambda x: (x["share"] >= MIN_SHARE) & (x["share"] >= LEAST_OF_BEST * F.array_max("all.share"))),
        lambda x: x["lang"])).alias("langs")).where(F.size("langs") > 0).toPandas().sort_values("key")
    languages = sorted({lang for langs in held["langs"] for lang in langs})
    number = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilters.build(languages, held["key"].to_numpy(np.uint64), [[number[x] for x in langs] for langs in held["langs"]])


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0.5: undecided, 1: sure) to every row; whole texts are read.

    A text that is NULL or has no letter is ``und`` with score 0.  If several
    languages hold equally many triples, the first by name wins.  Columns of
    these names are replaced; the rest pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def decide(texts: pd.Series) -> pd.DataFrame:
        parts = [shared.value.decide(list(texts.iloc[s])) for s in slices(texts)]
        return pd.DataFrame({"lang_pred": [x for found, _ in parts for x in found],
                             "score": np.concatenate([score for _, score in parts]) if parts else []})

    found: Column = F.pandas_udf(decide, "lang_pred string, score double")(F.col(text))
    return docs.drop("lang_pred", "score").withColumn("_found", found).select(
        *(F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c not in ("lang_pred", "score")),
        "_found.lang_pred", "_found.score")
