"""A plain-Python model of the feed rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json

import regex

TOKEN = regex.compile(r"https?://[^\x00-\x20]*|[\p{L}\p{N}]+|[^\x00-\x20]")
CONTROL = "".join(chr(i) for i in range(33))


def classify(value):
    """(payload dict or None, reason or None) for one message value."""
    if value is None:
        return None, "not_json"

    def pairs_hook(pairs):
        seen, dup = {}, False
        for k, v in pairs:
            dup = dup or k in seen
            seen[k] = v
        return ("obj", seen, dup)

    def no_constants(c):
        raise ValueError(c)

    try:
        doc = json.loads(value, object_pairs_hook=pairs_hook, parse_constant=no_constants)
    except ValueError:
        return None, "not_json"
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None, "not_object"
    if doc[2]:
        return None, "duplicate_key"

    def plain(x):
        if isinstance(x, tuple):
            return {k: plain(v) for k, v in x[1].items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return x

    d = plain(doc)
    if "text" not in d:
        return d, "missing_text"
    if not isinstance(d["text"], str):
        return d, "text_not_string"
    if "lang" not in d:
        return d, "missing_lang"
    if not isinstance(d["lang"], str):
        return d, "lang_not_string"
    return d, None


def distinct_messages(rows):
    """message_id -> (publish_ts, payload, reason), first copy wins."""
    out = {}
    for mid, ts, value in rows:
        if mid not in out:
            d, reason = classify(value)
            out[mid] = (ts, d, reason)
    return out


def clean_tags(pairs):
    best = {}
    for term, tag in pairs:
        if tag is None:
            continue
        t = term.strip(CONTROL).lower()
        if t and (t not in best or tag < best[t]):
            best[t] = tag
    return best


def tokens(text, lexicon):
    """(pos, token, tag, utf16 offset) for each token of a text."""
    out = []
    for i, m in enumerate(TOKEN.finditer(text)):
        tok = m.group()
        tag = lexicon.get(tok.lower())
        if tag is None:
            if regex.fullmatch(r"\p{N}+", tok):
                tag = "NUM"
            elif regex.fullmatch(r"[^\p{L}\p{N}#]", tok):
                tag = "PUNCT"
            else:
                tag = "NOUN"
        out.append((i, tok, tag, len(text[: m.start()].encode("utf-16-le")) // 2))
    return out


def seoul_window(ts: dt.datetime) -> dt.datetime:
    start = int(ts.timestamp()) // 30 * 30
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start + 9 * 3600)
