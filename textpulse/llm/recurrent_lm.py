"""Log-likelihood of whole documents under a gated recurrent language model with a class-factored output.

A word's probability is that of its class given everything before it, times
its share of the class.  Classes are the most frequent words, each on its own,
and groups of the other words by their last letters.  The recurrent network
(numpy, trained by truncated backpropagation) predicts the classes; the shares
come from word counts over the whole training corpus, so what the model knows
grows with the corpus, down to the rarest word.

Training starts on a few texts, then every partition trains on all texts of its
own part and the parameters are averaged.  Documents run through the network side by
side in lanes; a window of tokens passes its last state on to the next, so a
document's likelihood covers it from the first word to the end token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.sources.tables import work_path

OWN, ENDINGS = 128, 63  # classes of one frequent word each (the end token is class 0), and classes by last letters
HIDDEN, WINDOW = 24, 24
LANES = 48  # texts side by side; a window of so many stays in the processor's cache
HEAD_WORDS = 100_000  # most frequent words, whose counts every task holds
WARM_UP_TEXTS = 1500  # texts of the first training, before every partition trains on all of its own
MAX_CACHED_WORDS = 500_000
SLICE_ROWS = 1500  # texts scored at once
END = 0  # code of the end token
NO_ID = -2 ** 63  # stands for a missing id inside Python, where NULL would turn ids into floats
Parameters = dict[str, np.ndarray]


class WordCodes(dict):
    """64-bit code of each word (bytes); its last six bits tell the class by last letters."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word) & 0x7FFFFFFFFFFFFFC0 | zlib.crc32(word[-3:]) % ENDINGS
        if len(self) < MAX_CACHED_WORDS:
            self[word] = code
        return code

    def of_text(self, text: str | None) -> np.ndarray:
        """Codes of all words, A-Z lower-cased and split by ASCII white space, and of one end token."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter((*map(self.__getitem__, words), END), np.int64, len(words) + 1)


def new_parameters(classes: int) -> Parameters:
    """Small random weights: X (per previous class: three gates), U (state to gates), O and o (state to classes)."""
    rng = np.random.default_rng(0)
    shapes = {"X": (classes, 3 * HIDDEN), "U": (HIDDEN, 3 * HIDDEN), "O": (HIDDEN, classes), "o": (classes,)}
    return {k: rng.normal(0, 0.2 if k in "XU" else 0.05, shape).astype(np.float32) for k, shape in shapes.items()}


def in_lanes(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay class sequences end to end in lanes of similar length: classes and text numbers (-1: empty), time first, longest lane first."""
    lanes = min(lanes, len(texts))
    filled, rows = np.zeros(lanes, np.int64), [[] for _ in range(lanes)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        lane = int(np.argmin(filled))
        rows[lane].append(i)
        filled[lane] += len(texts[i])
    classes, owner = np.zeros((filled.max(), lanes), np.int16), np.full((filled.max(), lanes), -1, np.int32)
    order = np.argsort(-filled, kind="stable")
    filled, rows = filled[order], [rows[lane] for lane in order]
    for lane, members in enumerate(rows):
        classes[:filled[lane], lane] = np.concatenate([texts[i] for i in members])
        owner[:filled[lane], lane] = np.repeat(members, [len(texts[i]) for i in members])
    return classes, owner


def by_gate(weights: np.ndarray) -> np.ndarray:
    """Weights to all three gates as one matrix per gate."""
    return weights.reshape(len(weights), 3, HIDDEN).transpose(1, 0, 2)


def windows(p: Parameters, texts: list[np.ndarray], lanes: int, length: int) -> Iterator[tuple]:
    """Run the network over all texts, window by window.

    Yields classes, owners, previous classes, starts of texts and steps, time
    first, and for the same tokens in a row: new states (and a 1, for the
    bias), weights of all classes, their sums and the log probability of the
    token's own class.  ``steps`` has the incoming states, gates, candidate
    states and the state's share in these.  Each text starts from a zero
    state, after an end token.
    """
    classes, owner = in_lanes(texts, lanes)
    starts = np.vstack([np.ones((1, owner.shape[1]), bool), owner[1:] != owner[:-1]])
    before = np.where(starts, np.int16(END), np.roll(classes, 1, axis=0))
    h = np.zeros((classes.shape[1], HIDDEN), np.float32)
    for at in range(0, len(classes), length):
        busy = int((owner[at] >= 0).sum())  # lanes that are not over yet
        part, h = (slice(at, at + length), slice(busy)), h[:busy]
        shape = classes[part].shape
        # sigmoid(x) is 1 / (exp(-x) + 1), so the gates' inputs are negated, all at once.
        sign = np.float32([-1, -1, 1])[:, None, None]
        inputs = np.take(by_gate(p["X"]) * sign, before[part], axis=1)
        recurrent, output = by_gate(p["U"]) * sign, np.vstack([p["O"], p["o"]])
        states, candidates, from_state = (np.empty((*shape, HIDDEN), np.float32) for _ in range(3))
        gates, after = np.empty((2, *shape, HIDDEN), np.float32), np.ones((*shape, HIDDEN + 1), np.float32)
        for t, (start, new_text) in enumerate(zip(starts[part], starts[part].any(axis=1), strict=True)):
            if new_text:
                h = np.where(start[:, None], np.float32(0), h)
            states[t] = h
            u = h @ recurrent
            from_state[t] = u[2]
            gate = u[:2]
            gate += inputs[:2, t]
            np.exp(gate, out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            gates[:, t] = gate
            n = gate[1] * u[2]
            n += inputs[2, t]
            np.tanh(n, out=n)
            candidates[t] = n
            h = h - n
            h *= gate[0]
            h += n
            after[t, :, :HIDDEN] = h
        after = after.reshape(-1, HIDDEN + 1)
        weights = after @ output
        if np.abs(output).sum(axis=0).max() > 60:  # states lie within 1, so smaller weights can't overflow
            weights -= weights.max(axis=1, keepdims=True)
        own = weights[np.arange(len(weights)), classes[part].ravel()]
        np.exp(weights, out=weights)
        sums = weights @ np.ones(weights.shape[1], np.float32)
        yield (classes[part], owner[part], before[part], starts[part], (states, gates, candidates, from_state),
               after, weights, sums, own - np.log(sums))


def log_likelihoods(p: Parameters, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each class sequence."""
    out = np.zeros(len(texts) + 1)  # the last one takes what empty places add
    # States pass from window to window, so without training many lanes and short windows give the same, sooner.
    for _, owner, *_, own in windows(p, texts, 4 * LANES, WINDOW // 4) if texts else ():
        out += np.bincount(np.where(owner < 0, len(texts), owner).ravel(), own, len(out))
    return out[:-1]


def train(p: Parameters, texts: list[np.ndarray], rate: float, lanes: int = LANES) -> Parameters:
    """One pass of truncated backpropagation with Adam; gradients stop at a window's start, states don't."""
    flat = np.concatenate([v.ravel() for v in p.values()])
    gradient, mean, square, step = np.zeros_like(flat), np.zeros_like(flat), np.zeros_like(flat), 0
    ends = np.cumsum([v.size for v in p.values()])[:-1]
    places = np.arange(p["X"].size).reshape(p["X"].shape)
    # Both share memory with the flat arrays.
    p, g = ({k: part.reshape(p[k].shape) for k, part in zip(p, np.split(x, ends), strict=True)} for x in (flat, gradient))
    for classes, owner, before, starts, steps, after, weights, sums, _ in windows(p, texts, lanes, WINDOW) if texts else ():
        real = (owner >= 0).ravel()
        share = real / np.float32(max(1, real.sum()))
        error = np.multiply(weights, (share / sums)[:, None], out=weights)
        error[np.arange(len(error)), classes.ravel()] -= share
        to_output = after.T @ error
        g["O"][:], g["o"][:] = to_output[:-1], to_output[-1]
        h, gates, n, u = steps
        z, r = gates
        # How a change of the new state reaches the inputs of both gates and the candidate state, for the whole window.
        slope = (1 - z) * (1 - n * n)
        slopes = np.stack([(h - n) * z * (1 - z), slope * u * r * (1 - r), slope * r], axis=2)
        from_output = (error @ p["O"].T).reshape(h.shape)
        to_state, back, recurrent, new_texts = np.empty_like(slopes), np.float32(0), p["U"].T.copy(), starts.any(axis=1)
        for t in range(len(h) - 1, -1, -1):
            from_output[t] += back
            np.multiply(from_output[t][:, None], slopes[t], out=to_state[t])
            back = to_state[t].reshape(-1, 3 * HIDDEN) @ recurrent
            back += from_output[t] * z[t]
            if new_texts[t]:
                back[starts[t]] = 0
        changes = to_state.reshape(-1, 3 * HIDDEN)
        g["U"][:] = h.reshape(-1, HIDDEN).T @ changes
        changes[:, 2 * HIDDEN:] = (from_output * slope).reshape(-1, HIDDEN)  # the input reaches the candidate state past the gate
        g["X"][:] = np.bincount(np.take(places, before, axis=0).ravel(), changes.ravel(), g["X"].size).reshape(g["X"].shape)
        step += 1
        gradient *= min(1, 1 / max(float(np.sqrt(gradient @ gradient)), 1e-9))
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient * gradient - square)
        flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return p


@dataclass
class LanguageModel:
    """Network, counts of the most frequent words, and totals of the training corpus."""

    codes: np.ndarray  # sorted
    counts: np.ndarray
    own_class: np.ndarray  # class of frequent words, 0 for those classed by ending
    class_size: np.ndarray  # tokens + distinct words + 1, per ending
    tokens: int
    words: int
    network: Parameters

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class, count and whether the count is known here, per code."""
        at = np.minimum(np.searchsorted(self.codes, codes), max(0, len(self.codes) - 1))
        found = self.codes[at] == codes if len(self.codes) else np.zeros(len(codes), bool)
        own = np.where(found, self.own_class[at], 0) if len(self.codes) else np.zeros(len(codes), np.int64)
        by_ending = np.where(codes == END, 0, OWN + (codes & 63))
        return np.where(own > 0, own, by_ending), np.where(found, self.counts[at], 0) if len(self.codes) else own, found

    def classes(self, texts: Iterable[str | None], words: WordCodes) -> list[np.ndarray]:
        """Class of every token of each text, looked up among the few words with a class of their own."""
        own = self.own_class > 0
        frequent, numbers = np.append(self.codes[own], 2 ** 63 - 1), np.append(self.own_class[own], 0)  # no word's code ends in 63
        out = []
        for codes in map(words.of_text, texts):
            at = np.searchsorted(frequent, codes)
            out.append(np.where(frequent[at] == codes, numbers[at], np.where(codes == END, 0, OWN + (codes & 63))))
        return out


def count_words(texts: DataFrame) -> DataFrame:
    """Code and number of occurrences of every word of ``text``, and of the end tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordCodes()
        for batch in batches:
            code, n = np.unique(np.concatenate([words.of_text(t) for t in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"code": code, "n": n})

    return texts.select("text").mapInPandas(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def fit_language_model(texts: DataFrame, counts: DataFrame) -> LanguageModel:
    """Learn from all ``texts`` (id, text), whose :func:`count_words` are ``counts``.

    The driver gets the HEAD_WORDS most frequent words, one sum per class, the
    warm-up texts (chosen by hash) and the averaged parameters.
    """
    spark = texts.sparkSession
    head = counts.orderBy(F.desc("n"), "code").limit(HEAD_WORDS).toPandas()
    own = head["code"][head["code"] != END].to_numpy()[:OWN - 1]
    endings = counts.where(F.col("code") != END).groupBy((F.col("code") % 64).alias("ending")).agg(
        F.sum("n").alias("n"), F.count("n").alias("words")).toPandas()
    size, tokens = np.ones(ENDINGS), int(endings["n"].sum() + head["n"][head["code"] == END].sum())
    size[endings["ending"]] += endings["n"] + endings["words"]
    frequent = head[head["code"].isin(own)]
    np.subtract.at(size, frequent["code"].to_numpy() % 64, frequent["n"].to_numpy() + 1)
    head = head.sort_values("code")
    own_class = np.zeros(len(head), np.int64)
    own_class[np.searchsorted(head["code"], own)] = np.arange(1, len(own) + 1)
    model = LanguageModel(head["code"].to_numpy(), head["n"].to_numpy(), own_class, size, tokens,
                          int(endings["words"].sum() + (head["code"] == END).sum()), new_parameters(OWN + ENDINGS))
    # Ids are chosen alone, so no task sends texts that aren't taken; the few chosen go to every executor.
    chosen = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(WARM_UP_TEXTS)
    warm_up = texts.join(F.broadcast(chosen), "id", "left_semi").orderBy(F.xxhash64("id"), "id").select("text")
    first = model.classes((row.text for row in warm_up.toLocalIterator()), WordCodes())
    for rate in (0.02, 0.01):
        model.network = train(model.network, first, rate)
    shared = spark.sparkContext.broadcast(model)

    def train_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, network, n = WordCodes(), shared.value.network, 0
        for batch in batches:
            part = shared.value.classes(batch["text"], words)
            network = train(network, part, 0.005)
            n += sum(map(len, part))
        if n:
            flat = np.concatenate([network[k].ravel() for k in sorted(network)]).astype(float)
            yield pd.DataFrame({"at": np.arange(len(flat)), "value": flat * n, "n": n})

    sums = texts.select("text").mapInPandas(train_part, "at int, value double, n bigint").groupBy("at").agg(
        (F.sum("value") / F.sum("n")).alias("value")).orderBy("at").toPandas()["value"].to_numpy(np.float32)
    at = 0
    for k in sorted(model.network) if len(sums) else ():
        shape = model.network[k].shape
        model.network[k] = sums[at:at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return model


def score_documents(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where ``learn`` holds.

    Returns doc_id, n_tokens (words and one end token), n_known (tokens that
    occur in the training texts), train_tokens, base_score (log10 probability
    under add-one word frequencies) and score (log10 probability under the
    language model).  NULL and empty texts are an end token alone.  Ids are
    integers; rows that repeat an id, or have none, add up in one result.  Other columns are
    ignored; without training texts all words are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"), learn.alias("learn"))
    training = texts.where("learn").select("id", "text")
    path = work_path(spark, "word-counts")
    count_words(training).write.parquet(path)
    counts = spark.read.parquet(path)
    model = fit_language_model(training, counts)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, lm = WordCodes(), shared.value
        # Slices keep few codes in memory beside the batch.
        for rows in (batch.iloc[at:at + SLICE_ROWS] for batch in batches for at in range(0, len(batch), SLICE_ROWS)):
            ids, texts = rows["id"].to_numpy(), [words.of_text(t) for t in rows["text"]]
            lengths, codes = np.array([len(t) for t in texts]), np.concatenate(texts)
            owner = np.repeat(np.arange(len(texts)), lengths)
            classes, n, found = lm.look_up(codes)
            logs, by_ending = np.log10(n + 1.0), classes >= OWN
            in_class = np.where(by_ending, logs - np.log10(lm.class_size[np.where(by_ending, classes - OWN, 0)]), 0)
            network = log_likelihoods(lm.network, np.split(classes, np.cumsum(lengths)[:-1])) / np.log(10)
            yield pd.DataFrame({
                # Spread over the tasks of the join; no word's code ends in 63, so this row meets no count.
                "id": ids, "code": ids * 64 | 63, "times": 1, "n_tokens": lengths,
                "n_known": np.bincount(owner, n > 0, len(texts)).astype(np.int64),
                "base": np.bincount(owner, logs, len(texts)), "score": np.bincount(owner, in_class, len(texts)) + network})
            rare = pd.DataFrame({"id": ids[owner[~found]], "code": codes[~found], "times": 1})
            yield rare.groupby(["id", "code"], as_index=False)["times"].sum().assign(n_tokens=0, n_known=0, base=0.0, score=0.0)

    parts = texts.select("id", "text").mapInPandas(
        score, "id bigint, code bigint, times bigint, n_tokens bigint, n_known bigint, base double, score double")
    rare_log = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    joined = parts.join(counts, "code", "left").groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare_log).alias("base"), F.sum(F.col("score") + rare_log).alias("score"))
    return joined.select(
        F.nullif("id", F.lit(NO_ID)).alias(doc_id), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"), "score")
