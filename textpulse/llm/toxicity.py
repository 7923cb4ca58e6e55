"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares two words by the triples of letters they share in order,
not necessarily side by side; each skipped letter lowers a triple's weight, so
a word with inserted or missing letters stays close to the plain one.  The
machine works on Nystroem features: the kernel against landmark words, drawn
from labelled texts.  A sentence is as toxic as its worst word, and a text as
its worst sentence; training therefore looks for the word that makes a toxic
text toxic, starting with the one most typical of toxic texts and moving to
the one that the machine itself rates worst.

A decision is linear in the kernel, so the landmarks are summed up as one
weight per triple: scoring a word costs a few table lookups whatever the
number of landmarks, and each distinct word is scored once per Python worker.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP_DECAY = 0.5
SPAN = 6  # letters that a triple may span
STEPS = [(a, b, GAP_DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]
CODES = 64  # letter classes; 0 pads, 1 and 2 mark a word's start and end
PIECE = 40
MAX_CACHED_WORDS = 500_000
BLOCK_WORDS = 3000  # rated at once; their triples take some 40 MB
# Single characters set apart, as in "w o r d" or "w.o.r.d".
SPELLED = re.compile(r"(?<!\w)\w(?:[\s.*_-]{1,2}\w(?!\w)){2,}")
END_OF_WORD = "\xff"


class _LetterClasses(dict):
    """Class of each character for str.translate: letters a-z, digits, 25 classes of other letters; the rest goes."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        plain = "abcdefghijklmnopqrstuvwxyz0123456789".find(char)
        self[code] = chr(3 + plain if plain >= 0 else 39 + code % 25) if char.isalnum() else None
        return self[code]


LETTERS = _LetterClasses({ord("\n"): END_OF_WORD})


def units(text: str) -> set[str]:
    """Distinct lower-cased words of a whole text, and words spelled out with gaps put together."""
    text = text.lower()
    return set(text.split()).union("".join(filter(str.isalnum, hit)) for hit in SPELLED.findall(text))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Padded rows of letter classes, and the word each row belongs to.

    Only letters and digits count.  A word too long for one row goes on in
    further rows that overlap by half, so none of it is left out.
    """
    pieces, owner = [], []
    classes = "\n".join(words).translate(LETTERS).encode("latin-1").split(END_OF_WORD.encode("latin-1")) if words else []
    for i, word in enumerate(classes):
        codes = b"\1" + word + b"\2"
        for at in range(0, max(1, len(codes) - PIECE // 2), PIECE // 2) if len(codes) > PIECE else (0,):
            pieces.append(codes[at:at + PIECE])
            owner.append(i)
    width = max(map(len, pieces), default=0) + SPAN
    rows = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(len(pieces), width)
    return rows.astype(np.int32), np.array(owner, np.int64)


def triples(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(key, weight) of the letter triples of each row, for one pair of steps at a time; weight 0 beyond a word's end."""
    width = rows.shape[1] - SPAN
    for a, b, weight in STEPS:
        last = rows[:, b:b + width]
        yield (rows[:, :width] * CODES + rows[:, a:a + width]) * CODES + last, np.float32(weight) * (last > 0)


def norms(rows: np.ndarray) -> np.ndarray:
    """Length of each row in the kernel's feature space, where a repeated triple adds up before it is squared."""
    keys, weights = (np.concatenate(x, axis=1) for x in zip(*triples(rows), strict=True))
    order = np.argsort(keys, axis=1)
    keys, weights = np.take_along_axis(keys, order, 1).ravel(), np.take_along_axis(weights, order, 1).ravel()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]] | (np.arange(len(keys)) % order.shape[1] == 0))
    sums = np.add.reduceat(weights, starts) ** 2
    return np.sqrt(np.maximum(np.bincount(starts // order.shape[1], sums, len(rows)), 1e-9)).astype(np.float32)


class Landmarks:
    """Normalised kernel between any words and a few landmark words of one row each."""

    def __init__(self, words: list[str]):
        rows, _ = letter_codes(words)
        found = [(key, np.broadcast_to(np.arange(len(rows))[:, None], key.shape), weight) for key, weight in triples(rows)]
        self.keys, at = np.unique(np.concatenate([key.ravel() for key, _, _ in found]), return_inverse=True)
        self.features = np.zeros((len(self.keys) + 1, len(words)), np.float32)  # the last row is for all other triples
        np.add.at(self.features, (at, np.concatenate([i.ravel() for _, i, _ in found])),
                  np.concatenate([weight.ravel() for _, _, weight in found]))
        self.features /= norms(rows)

    def kernel(self, words: list[str]) -> np.ndarray:
        """Kernel of each word (one row each) with each landmark."""
        place = np.full(CODES ** 3, len(self.keys), np.int32)
        place[self.keys] = np.arange(len(self.keys))
        out = []
        for i in range(0, len(words), 1000):
            rows, _ = letter_codes(words[i:i + 1000])
            total = sum(np.einsum("np,npm->nm", weight, self.features[place[key]]) for key, weight in triples(rows))
            out.append(total / norms(rows)[:, None])
        return np.vstack(out)

    def triple_weights(self, by_landmark: np.ndarray) -> np.ndarray:
        """One weight per triple that gives the same sum as one weight per landmark."""
        out = np.zeros(CODES ** 3, np.float32)
        out[self.keys] = self.features[:-1] @ by_landmark
        return out


@dataclass
class ToxicityModel:
    """One weight per letter triple, and the line that turns the worst word's value into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def rate_words(self, words: list[str]) -> np.ndarray:
        """Decision value of each word, -1 at least: above 0 for insults."""
        out = np.full(len(words), -1.0, np.float32)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))  # little padding within a block
        for block in (order[i:i + BLOCK_WORDS] for i in range(0, len(order), BLOCK_WORDS)):
            rows, owner = letter_codes([words[i] for i in block])
            value, least = np.zeros(len(rows), np.float32), np.zeros(len(rows), np.float32)
            for key, weight in triples(rows):
                value += (self.weights[key] * weight).sum(axis=1)
                least += (weight * weight).sum(axis=1)
            # Without repeated triples a row's norm is least; most rows stay below the floor even so.
            high = np.flatnonzero(value / np.sqrt(np.maximum(least, 1e-9)) + self.bias > -1)
            if len(high):
                np.maximum.at(out, np.array(block)[owner[high]], value[high] / norms(rows[high]) + self.bias)
        return out

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -50, 50)))


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, c: float = 10.0, steps: int = 30) -> np.ndarray:
    """Linear SVM with squared hinge loss by Newton steps on the examples inside the margin; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        a, k = x[inside], c * weight[inside]
        ridge = np.eye(len(w))
        ridge[-1, -1] = 1e-3
        new = np.linalg.solve(ridge + (a.T * k) @ a, (a.T * k) @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def train_toxicity(examples: Iterable[tuple[Iterable[str], int]], landmarks: int = 300, rounds: int = 4) -> ToxicityModel:
    """Fit the model to (words of a text, label) pairs.

    Each round takes one word of every toxic text and the clean words rated
    worst so far, picks landmarks among them and fits the machine anew.
    Without both labels, every text gets the share of toxic ones.
    """
    index: dict[str, int] = defaultdict(lambda: len(index))
    texts, labels = [], []
    for words, label in examples:
        texts.append(np.array([index[w] for w in words], np.int64))
        labels.append(int(label))
    y = np.array(labels, int)
    share = (y.sum() + 0.5) / (len(y) + 1)
    constant = ToxicityModel(np.zeros(CODES ** 3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    if not (0 < y.sum() < len(y)):
        return constant
    words = list(index)
    short = np.array([len(w) <= PIECE - 3 for w in words])
    toxic = [t for t, label in zip(texts, y, strict=True) if label and len(t)]
    seen = [np.bincount(np.concatenate([t for t, label in zip(texts, y, strict=True) if label == k]), minlength=len(words))
            for k in (0, 1)]
    value = typical_of_toxic(words, texts, y)
    clean = np.flatnonzero((seen[0] > 0) & short)
    hard = np.random.default_rng(0).choice(clean, min(len(clean), 3000), replace=False)
    model = None
    for _ in range(rounds):
        chosen, times = np.unique([t[np.argmax(value[t])] for t in toxic], return_counts=True)
        keep = short[chosen] & (seen[0][chosen] <= 0.1 * seen[1][chosen])
        chosen, times = chosen[keep], times[keep]
        hard = np.setdiff1d(hard, chosen)
        if not len(chosen) or not len(hard):
            break
        rows = np.concatenate([chosen, hard])
        picked = np.concatenate([chosen[np.argsort(-times, kind="stable")][:landmarks // 2],
                                 hard[np.argsort(-value[hard], kind="stable")][:landmarks // 2]])
        basis = Landmarks([words[i] for i in picked])
        vals, vecs = np.linalg.eigh(basis.kernel([words[i] for i in picked]).astype(float))
        root = vecs[:, vals > 1e-4] / np.sqrt(vals[vals > 1e-4])
        altered = with_inserted_letters([words[i] for i in chosen])
        features = basis.kernel([*(words[i] for i in rows), *altered]) @ root
        target = np.repeat([1.0, -1.0, 1.0], [len(chosen), len(hard), len(altered)])
        weight = times / times.mean() * len(hard) / len(chosen)
        svm = _fit_svm(features, target, np.concatenate([weight, np.ones(len(hard)), np.tile(weight * 0.2, 2)]))
        model = ToxicityModel(basis.triple_weights(root @ svm[:-1]), float(svm[-1]), 1.0, 0.0)
        value = model.rate_words(words)
        worst = clean[np.argsort(-value[clean], kind="stable")[:2000]]
        hard = np.union1d(hard, worst[value[worst] > -1])
    if model is None:
        return constant
    worst = np.array([value[t].max(initial=-1.0) for t in texts], float)
    model.slope, model.shift = _fit_curve(worst, y)
    return model


def with_inserted_letters(words: list[str]) -> list[str]:
    """Two disguised forms of each word: one more letter after the second, and one before the last."""
    return [f"{w[:2]}x{w[2:]}" for w in words] + [f"{w[:-1]}e{w[-1:]}" for w in words]


def typical_of_toxic(words: list[str], texts: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """First guess of each word's toxicity: mean log odds of its neighbouring letter triples, by texts that hold them."""
    rows, owner = letter_codes(words)
    keys = (rows[:, :-2] * CODES + rows[:, 1:-1]) * CODES + rows[:, 2:]
    real = rows[:, 2:] > 0
    first = np.searchsorted(owner, np.arange(len(words) + 1))
    seen = np.zeros((2, CODES ** 3))
    for text, label in zip(texts, y, strict=True):
        if len(text):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in text]) if len(owner) > len(words) else text
            seen[label, np.unique(keys[at][real[at]])] += 1
    share = (seen + 0.5) / (np.bincount(y, minlength=2)[:, None] + 1)
    odds = np.log(share[1] / share[0])
    out = np.full(len(words), -np.inf)
    np.maximum.at(out, owner, (odds[keys] * real).sum(axis=1) / np.maximum(real.sum(axis=1), 3))
    return out


def _fit_curve(value: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve through decision values, with smoothed labels so that separable data stay finite."""
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    x, w = np.stack([value, np.ones_like(value)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        h = (x.T * np.maximum(p * (1 - p), 1e-6)) @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(h, x.T @ (p - goal))
        w -= step * min(1, 2 / np.abs(step).max(initial=1e-9))
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_clean: int = 5000,
                 doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of labelled texts, chosen by hash of their id.

    At most ``max_toxic`` and ``max_clean`` texts reach the driver, each as its
    distinct words; ids without a text or label are left out.
    """
    draw = F.xxhash64(F.col(doc_id))
    sample = None
    for value, most in ((1, max_toxic), (0, max_clean)):
        part = labels.where(F.col(label) == value).select(F.col(doc_id).alias("_id"), F.lit(value).alias("_toxic")).orderBy(
            F.xxhash64("_id"), "_id").limit(most)
        sample = part if sample is None else sample.unionByName(part)
    # The sample is bounded by the two limits, so it can go to every executor.
    rows = docs.join(F.broadcast(sample), F.col(doc_id) == F.col("_id")).orderBy(draw, doc_id).select(text, "_toxic")
    words = rows.mapInPandas(
        lambda batches: (pd.DataFrame({"words": [sorted(units(t or "")) for t in b[text]], "toxic": b["_toxic"]})
                         for b in batches), "words array<string>, toxic int")
    return train_toxicity((row.words, row.toxic) for row in words.toLocalIterator())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of a toxic text) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are read; NULL and empty texts hold no word and score as the
    mildest.  Columns of these names are replaced; the rest pass unchanged.
    """
    base = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    cache: dict[str, float] = {}

    def rate(texts: pd.Series) -> pd.Series:
        worst = []
        for value in texts:
            found = units(value or "")
            if new := list(found.difference(cache)):
                if len(cache) > MAX_CACHED_WORDS:
                    cache.clear()
                    new = list(found)
                cache.update(zip(new, shared.value.rate_words(new).tolist(), strict=True))
            worst.append(max(map(cache.__getitem__, found), default=-1.0))
        return pd.Series(shared.value.probability(np.array(worst, float)))

    score: Column = F.pandas_udf(rate, "double")(F.col(text))
    return base.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
