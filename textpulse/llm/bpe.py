"""Byte-pair encoding by a prefix-sharing trie walk, and decoding.

The encoding of a prefix is fixed by its last token: ``encode(p)`` is
``encode(p without its last token) + [last token]``, and a token ``t`` is the
last one exactly when it follows the last token of the rest without the pair
merging differently.  So the state of a prefix is one token, and all words
that start with the prefix share it.  Each batch lays its distinct new words
out as a trie in depth-first order (the sorted list), walks it with a stack of
states and computes each shared prefix once.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TOUCHING = regex.compile(r"\s\s")
# Bounds of the memory of one Python worker: words kept with their ids (see Recent), and characters encoded by one trie walk.
RECENT_WORDS = 125_000
KNOWN_PAIRS = 250_000  # pairs of tokens with their answer (see Neighbours)
WALK_CHARS = 1_000_000
SLICE_ROWS = 1000


def _byte_letters() -> dict[str, int]:
    """Byte of each letter that stands for it in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Recent:
    """Ids of texts met lately: the last RECENT_WORDS stay, and at most four times as many in both caches of an encoder."""

    def __init__(self):
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, texts: set[str]) -> set[str]:
        """The texts without ids; until the next call, ``ids`` holds all others."""
        if len(self.ids) > RECENT_WORDS:
            self.older, self.ids = self.ids, {}
        unknown = texts.difference(self.ids)
        self.ids.update((text, self.older[text]) for text in unknown & self.older.keys())
        return unknown.difference(self.ids)


class Neighbours(dict):
    """Whether BPE keeps two adjacent tokens apart, by one whole number per pair, which takes far less memory than the tokens."""

    def __init__(self, decide: Callable[[int], bool]):
        self.decide = decide

    def __missing__(self, pair: int) -> bool:
        answer = self.decide(pair)
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        self[pair] = answer
        return answer


class TrieBpe:
    """Encoder and decoder of one byte-level BPE vocabulary (a ``tokenizers`` JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        # Tokens are numbered from 1; 0 stands for a word's start.
        self.tokens = [b"", *vocab]
        self.packed = [b"", *(i.to_bytes(4, "little") for i in vocab.values())]
        self.texts = {i: token for token, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {tuple(bytes(letters[c] for c in part) for part in m): r for r, m in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in self.ranks}
        # Every ending of a token, with its number if it is a token itself, or else 0.
        self.tails = {token[i:]: 0 for token in vocab for i in range(len(token))}
        self.tails.update((token, number) for number, token in enumerate(self.tokens) if number)
        self.words = Recent()
        self.spaced = Recent()  # what stood after a space, up to the next
        self.apart = Neighbours(lambda pair: self._follows(*map(self.tokens.__getitem__, divmod(pair, len(self.tokens)))))
        self.first_pieces = lru_cache(maxsize=None)(lambda token: self._grown(token, 0))
        self.last_pieces = lru_cache(maxsize=None)(lambda token: self._grown(token, 1))
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def merged(self, text: bytes) -> list[bytes]:
        """Plain BPE of a short byte string: merge the lowest-ranked pair, leftmost first, while there is one."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _grown(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The pieces that hold the first (side 0) or last (side 1) byte of a token while BPE builds it.

        Each comes with the rank of the merge that ends it; the whole token is
        last and never ends.
        """
        pieces = [(token, float("inf"))]
        while pair := self.parts.get(pieces[-1][0]):
            pieces.append((pair[side], self.ranks[pair]))
        return pieces[::-1]

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether BPE keeps two adjacent tokens apart (``before`` empty: whether it yields ``token`` as one).

        Replays both tokens' merges by rank and looks for a merge across the
        boundary that would come first.
        """
        if not before:
            return self.merged(token) == [token]
        left, right = self.last_pieces(before), self.first_pieces(token)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            across = self.ranks.get((x, y))
            if across is not None and across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == float("inf"):
                return self.apart[self.tails[token]]
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids (little-endian 32-bit) of distinct words, by one walk over their trie."""
        out = {}
        packed, apart, tails, size = self.packed, self.apart, self.tails, len(self.tokens)
        last, starts = [0], [0]  # last token of each prefix on the path from the root, and where it starts
        path = b""
        for raw, word in sorted((w.encode("utf-8", "replace"), w) for w in words):
            shared = 0
            for a, b in zip(path, raw, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(raw) + 1):
                # Only one token fits, so the likeliest are tried first: the last one grown by a byte, then short ones.
                start = starts[-1]
                token = tails.get(raw[start:end])
                if not (token and apart[last[start] * size + token]):
                    start = end - 1
                    while not ((token := tails[raw[start:end]]) and apart[last[start] * size + token]):
                        start -= 1
                last.append(token)
                starts.append(start)
            path, end, found = raw, len(raw), []
            while end:
                found.append(packed[last[end]])
                end = starts[end]
            out[word] = b"".join(found[::-1])
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; special tokens' strings are those tokens."""
        out: list[bytes] = []
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size > WALK_CHARS or end == len(texts):
                out += self._encode_together(texts[start:end])
                start, size = end, 0
        return out

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        """Encode texts whose new words share one trie.

        Where no white-space characters touch, the pattern never matches
        across a space, so what stands between two spaces is looked up whole.
        """
        split = [None if self._special.search(t) or TOUCHING.search(t) else t.split(" ") for t in texts]
        heads = [self._words(t) if parts is None else WORDS.findall(parts[0])
                 for t, parts in zip(texts, split, strict=True)]
        spaced = self.spaced.missing(set().union(*(parts[1:] for parts in split if parts)))
        plain = {" " + part for part in spaced if part.isalpha()}  # one word each
        mixed = {part: WORDS.findall(" " + part) for part in spaced if not part.isalpha()}
        words = self.words.missing(set().union(*heads, *mixed.values()))
        # No word that the pattern splits off equals a special token's string.
        known = {w: self.special[w].to_bytes(4, "little") if w in self.special else self.spaced.ids[w[1:]]
                 for w in words if w in self.special or w[0] == " " and w[1:] in self.spaced.ids}
        known |= self.encode_words(plain.union(words).difference(known))
        self.words.ids.update((w, known[w]) for w in words)
        self.spaced.ids.update((w[1:], known[w]) for w in plain)
        word_ids, spaced_ids = self.words.ids.__getitem__, self.spaced.ids.__getitem__
        self.spaced.ids.update((part, b"".join(map(word_ids, found))) for part, found in mixed.items())
        return [b"".join([*map(word_ids, head), *map(spaced_ids, (parts or [])[1:])])
                for head, parts in zip(heads, split, strict=True)]

    def _words(self, text: str) -> list[str]:
        words, at = [], 0
        for hit in self._special.finditer(text):
            words += [*WORDS.findall(text[at:hit.start()]), hit[0]]
            at = hit.end()
        return words + WORDS.findall(text[at:])

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(name: str) -> TrieBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        codec = TrieBpe(file.read())
    gc.freeze()  # the tables stay; later collections need not walk them
    return codec


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", keep_ids: bool = True, keep_text: bool = True) -> DataFrame:
    """Encode every whole text and decode it again, in one pass without a shuffle.

    Adds to the columns of ``docs``: ``n_tokens``, ``token_ids`` (array; left
    out unless ``keep_ids``), ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8).
    Columns of these names are replaced, the text itself is left out unless
    ``keep_text``, and all others pass unchanged.  A NULL text counts as empty
    and has no tokens; an empty table gives an empty result.  ``vocabulary`` is
    the path of a ``tokenizers`` JSON file of a byte-level BPE; its few MB are
    shipped to the executors once.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    added = {"n_tokens": "bigint", **({"token_ids": "array<int>"} if keep_ids else {}),
             "ids_sha256": "string", "decoded_sha256": "string"}
    base = docs.drop(*(c for c in added if c != text))
    kept = [f for f in base.schema.fields if keep_text or f.name != text]
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept),
                        *(f"{k} {v}" for k, v in added.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        # Slices keep few ids in memory beside the batch.
        for rows in (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS)):
            ids = codec.encode([t or "" for t in rows.column(text).to_pylist()])
            sizes = np.array([len(x) // 4 for x in ids])
            columns = {f.name: rows.column(f.name) for f in kept} | {"n_tokens": pa.array(sizes)}
            if keep_ids:
                columns["token_ids"] = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns["ids_sha256"] = pa.array([hashlib.sha256(x).hexdigest() for x in ids])
            columns["decoded_sha256"] = pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids])
            yield pa.RecordBatch.from_pydict(columns)

    return base.mapInArrow(encode, schema)
