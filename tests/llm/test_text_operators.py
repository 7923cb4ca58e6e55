"""Operators on texts against plain-Python versions, with NULL, empty, long and repeated rows.

All texts, pages, chat turns and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textpulse.llm import bpe, recurrent_lm
from textpulse.llm.bpe import TrieBpe, encode_texts
from textpulse.llm.chat import chat_digest, format_chats, read_chats
from textpulse.llm.html_text import extract_pages, main_text
from textpulse.llm.mixing import mix_sources, tilted_rates
from textpulse.llm.near_duplicates import near_duplicate_groups
from textpulse.llm.recurrent_lm import log_likelihoods, new_parameters, score_documents, train
from textpulse.llm.toxicity import fit_toxicity, score_toxicity
from textpulse.llm.urls import decode_references, judge_urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, score string"


def words(rng, n, syllables=("ka", "lo", "mi", "ter", "sun", "ba")):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)]


def test_bpe_equals_the_tokenizers_library(spark):
    rng = random.Random(1)
    texts = [None, "", "a<|endoftext|> b", " \n\n x\u0085y ", "don't I'LL", "\U0001f600 é 日本 123½", "a" * 5000, "a" * 5000] + [
        "".join(rng.choices("ab ' \n\tZé9.!　\U0001f600", k=60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, "kept") for i, t in enumerate(texts)], DOCS)
    plain = Tokenizer.from_file(VOCABULARY)
    for row in encode_texts(docs, VOCABULARY).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert row.token_ids == ids and row.n_tokens == len(ids) and row.score == "kept"
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_texts(docs.limit(0), VOCABULARY).count() == 0
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = TrieBpe(file.read())
    assert codec.decode(codec.encode(["any text"])[0]) == "any text"


def test_bpe_keeps_little_memory_per_pair_of_tokens(monkeypatch):
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    rng = random.Random(3)
    made_up = ["".join(rng.choices("aeioulmnrstk", k=9)) for _ in range(8000)]
    codec = TrieBpe(vocabulary)
    tracemalloc.start()
    ids = codec.encode_words(made_up)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 5_500_000
    monkeypatch.setattr(bpe, "KNOWN_PAIRS", 50)  # forgetting pairs changes no ids
    assert TrieBpe(vocabulary).encode_words(made_up) == ids


def test_chats_read_back_exactly(spark):
    hostile = ["<|end|>", "\\", "<", "|>", "<|turn assistant|>x", "<\\|", "", None, "\n"]
    rows = [(1, i, "assistant" if i % 3 else "user", t) for i, t in enumerate(hostile)]
    rows += [(2, None, None, "a"), (2, 0, "us|er", "b"), (2, 0, "us|er", "b"), (None, 0, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = format_chats(turns).select("conv_id", read_chats(F.col("formatted")).alias("turns"), "formatted")
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in read.collect()}
    assert back == {1: [(r, t or "") for _, _, r, t in rows[:len(hostile)]], 2: [("", "a"), ("us|er", "b"), ("us|er", "b")],
                    None: [("assistant", "c")]}
    digest = {r.conv_id: r for r in chat_digest(turns).collect()}
    learned = "".join(t or "" for _, _, r, t in rows[:len(hostile)] if r == "assistant")
    assert digest[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and digest[1].loss_chars == len(learned)
    assert chat_digest(turns.limit(0)).count() == 0


def test_article_text():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
        <article><h1>A &amp;  b</h1><div class="ad">Buy</div><p>One <b>tw</b>o<br>three<p>Last</article>
        <div class="comments"><article class="comment">Nice</article></div><footer>&copy; me"""
    assert main_text(page) == "A & b One two three Last"
    body = "<p>" + "long words here " * 8 + "</p>"
    assert main_text(f"<div id=menu>Home</div><div>{body}<div class=ad>Buy</div><p>End.</p></div><aside>{body}</aside>") == (
        "long words here " * 8 + "End.")
    assert [main_text(p) for p in (None, "", "<p></p>", "<p>Hi</p>", "a < b")] == ["", "", "", "Hi", "a < b"]


def test_markup_inside_words_and_odd_attributes():
    assert main_text("<p>un<!-- -->believ<script>x()</script>able</p>") == "unbelievable"
    assert main_text("<p title=don't>First</p><p>Second it's</p>") == "First Second it's"
    assert main_text("<article><p title='a > b' id=x>Up</p><div class='share-price'>12 EUR</div><div class='ad ad-slot-3'>Buy</div>"
                     "<div class='share-buttons'>Tell</div></article>") == "Up 12 EUR"
    assert main_text("<p " + "a=\"b\" " * 5000) == "<p " + ("a=\"b\" " * 5000).strip()  # a tag that never ends


def test_text_beside_article_markup():
    body = "long words here " * 8
    assert main_text(f"<div>{body}</div><article><h3>Teaser</h3></article><p>Legal</p>") == body + "Teaser"
    links = "<nav>Home</nav><p><a href=/>More</a></p>"
    assert main_text(f"<p>Site</p><article><p>Short.</p>{links}</article>") == "Short."
    assert main_text(f"<article>{links}</article>") == "More"


def test_wrappers_around_the_article_are_entered():
    body = "<p>" + "long words here " * 8 + "</p>"
    text, menu = ("long words here " * 8).strip(), "<nav>Home</nav><div class=sidebar><p>Top ten</p></div>"
    for wrapper, end in (("<form id=aspnetForm>", "</form>"), ("<div class='wrap has-sidebar'>", "</div>"),
                         ("<div class=ad-free>", "</div>")):
        assert main_text(f"{wrapper}{menu}{body}{end}<footer>Legal</footer>") == text
        assert main_text(f"{wrapper}{menu}<article><p>Short.</p></article>{end}<footer>{body}</footer>") == "Short."
    assert main_text(f"<form id=aspnetForm>{menu}{body}") == text
    assert main_text(f"<article><p>Short.</p></article><div class=comments><div>{body}</div></div>") == "Short."
    assert main_text(f"<div class=sidebar><article>Card</article></div><article>{body}</article>") == text


def test_extracted_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>é</p>", "old"), (1, "<p>é</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_pages(pages).collect()) == [(1, "é", 1), (1, "é", 1), (2, "", 0)]


def test_url_verdicts_reach_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "https://Www.Bad.example/x?a", None), (2, "http://mirror.example/1", canonical.format("http://bad.example/x")),
        (3, "http://third.example/", '<meta http-equiv="refresh" content="0; url=http://mirror.example/1#top">'),
        (4, "http://good.bad.example/ok/1", None), (5, None, None), (6, "no url", ""), (7, "http://mirror.example/2", None),
        (8, "http://far.example/a/b", canonical.format("c")), (9, "http://far.example/a/c", canonical.format("/ok")),
        (10, "http://far.example/a/c", canonical.format("http://bad.example/"))], "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "bad.example", "/"), ("allow", "bad.example", "/ok/"), ("allow", "far.example", "/ok")],
                                  "action string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[1] == ("www.bad.example", "/x", "bad.example/", "block")
    assert [got[i][2:] for i in (2, 3, 4, 7)] == [(None, "block"), (None, "block"), ("bad.example/ok/", "allow"), (None, "allow")]
    assert got[5] == got[6] == ("", "", None, "allow")
    assert {got[i][3] for i in (8, 9, 10)} == {"allow"}  # one of the group is allowed, which outweighs the block


def test_aliases_in_any_spelling_and_pages_with_clashing_columns(spark):
    link = '<link rel=canonical href="{}">'
    pages = spark.createDataFrame([
        (1, "HTTP://Mirror.Example/1", link.format("http://bad.example/x?a=1&amp;b=&#50;"), "kept", 1),
        (2, "http://mirror.example/1#top", None, None, 2), (3, "http://other.example/", link.format("&#x68;ttp://MIRROR.example&#47;1"), None, 3),
        (4, "http://mirror.example/I", link.format("http://x.example/&copy;&#0;&#x1F600;"), None, 4)],
        "page_id long, url string, html string, action string, node int")
    rules = spark.createDataFrame([("block", "bad.example", "/")], "action string, host string, path string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [got[i].verdict for i in (1, 2, 3, 4)] == ["block", "block", "block", "allow"]
    assert (got[1].action, got[1].node, got[1].host) == ("kept", 1, "mirror.example")
    texts = ["&#x1F600;&#65;&amp;#65;&copy;&#0;&#xD800;", "", "plain"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_references(F.col("t"))).collect()
    assert [r[0] for r in found] == ["\U0001f600A&#65;&copy;&#0;&#xD800;", "", "plain"]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), rng.choice(["a", "b", "b", "b", None]), None) for i in range(600)]
    rows += [(1000, None, "c", None), (1001, "", "c", None)] + [(2000 + i, "same size", "b", None) for i in range(700)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(r.taken == r.size * r.copies <= 2 * r.size for r in mixed)
    total = {s: (sum(r.taken for r in mixed if r.source == s), next(r.target for r in mixed if r.source == s),
                 next(r.source_size for r in mixed if r.source == s)) for s in ("a", "b", "c", None)}
    assert all(abs(taken - target) <= 20 and target <= 2 * size for taken, target, size in total.values())
    assert sum(t for _, t, _ in total.values()) == pytest.approx(1.5 * sum(s for _, _, s in total.values()))
    assert sorted((r.doc_id, r.copies) for r in mix_sources(docs.repartition(5)).collect()) == sorted((r.doc_id, r.copies) for r in mixed)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_tilts_rates_by_size(spark):
    sizes = spark.createDataFrame([(s, size, 100) for s in "ab" for size in (0, 10, 20, 60)], "source string, size long, n long")
    targets = spark.createDataFrame([("a", 400, 9000, 13500.0), ("b", 400, 9000, 4500.0)],
                                    "source string, n long, source_size long, target double")
    rates = {(r.source, r["size"]): r.rate for r in tilted_rates(sizes, targets).collect()}
    for source, target, up in (("a", 13500, 1), ("b", 4500, -1)):
        assert sum(100 * size * rates[source, size] for size in (10, 20, 60)) == pytest.approx(target)
        tilt = [np.log(rates[source, size] / (2 - rates[source, size])) / size for size in (10, 20, 60)]
        assert rates[source, 0] == 1 and up * tilt[0] > 0 and tilt == pytest.approx([tilt[0]] * 3)


def brute_groups(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and group[b] < group[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " \t", 3: "one two", 4: "ONE two", 5: "one two"}
    base = words(rng, 120)
    for i in range(10, 170):  # copies of copies, so that groups hold pairs that aren't similar themselves
        base = list(base) if i % 40 else words(rng, 120)
        base[rng.randrange(120)] = "new" + str(i)
        texts[i] = " ".join(base)
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words=3, percent=85).collect()}
    assert got == brute_groups(texts, 3, 85)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        text = words(rng, 40)
        if i % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["grumbulous", "snivelwort", "dreckly"])
        rows.append((i, " ".join(text), None, "old"))
        labels.append((i, int(i % 4 == 0)))
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "kalo grum.bul.ous mi", None, None),
           (1003, "kalo snivelxwort mi", None, None), (1004, "mi " * 50_000, None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id < 400"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert sum(got[i].predicted == y for i, y in labels[400:]) >= 195
    assert [got[i].predicted for i, *_ in odd] == [0, 0, 1, 1, 0]
    alone = fit_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, alone).collect())


def test_language_model(spark):
    rng = random.Random(5)
    kinds = [("ka", "lo", "mi"), ("ter", "sun", "ba")]
    texts = [" ".join(words(rng, 60, kinds[i % 2])) for i in range(400)] + [None, "", "never seen", "ka " * 30_000]
    wide = next(i for i in range(2 ** 60, 2 ** 61) if zlib.crc32(str(i).encode()) % 7 == 2)  # not learned from
    docs = spark.createDataFrame([(i, t, None, None) for i, t in [*enumerate(texts), (wide, "ka lo"), (None, "ka")]], DOCS)
    got = {r.doc_id: r for r in score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2).collect()}
    counts: dict = {}
    tokens = {i: [*(t or "").split(), None] for i, t in enumerate(texts)}
    for i, found in tokens.items():
        for t in found if zlib.crc32(str(i).encode()) % 7 != 2 else ():
            counts[t] = counts.get(t, 0) + 1
    n = sum(counts.values())
    for i, found in tokens.items():
        base = sum(np.log10((counts.get(t, 0) + 1) / (n + len(counts) + 1)) for t in found)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(found), sum(t in counts for t in found), n)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert len(got) == len(texts) + 2 and (got[wide].n_tokens, got[None].n_tokens) == (3, 2)
    held_out = [i for i in range(400) if zlib.crc32(str(i).encode()) % 7 == 2]
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_network_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "WARM_UP_TEXTS", 0)
    rng = random.Random(6)
    texts = [" ".join(words(rng, 30)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    model = recurrent_lm.fit_language_model(docs, recurrent_lm.count_words(docs))
    plain = train(new_parameters(len(model.network["o"])), model.classes(texts, recurrent_lm.WordCodes()), 0.005)
    assert all(model.network[k] == pytest.approx(plain[k], abs=1e-5) for k in plain)


def test_network_likelihood_does_not_depend_on_neighbours():
    rng = np.random.default_rng(0)
    texts = [np.append(rng.integers(1, 8, n), 0) for n in (0, 3, 100, 57, 1)]
    network = train(new_parameters(8), texts, 0.01)
    together, alone = log_likelihoods(network, texts), [log_likelihoods(network, [t])[0] for t in texts]
    assert together == pytest.approx(alone, rel=1e-4)
    every = [np.array([a, b]) for a in range(8) for b in range(8)]
    assert np.exp(log_likelihoods(network, every)).sum() == pytest.approx(1, rel=1e-4)


def test_network_steps_towards_higher_likelihood_in_every_weight():
    rng = np.random.default_rng(2)
    texts = [np.append(rng.integers(1, 8, n), 0) for n in (3, 9, 14, 20)]  # one window, so one step
    start, checked = new_parameters(8), 0
    after = train(start, texts, 0.001)
    for name, weights in start.items():
        for at in rng.choice(weights.size, min(100, weights.size), replace=False):
            sums = []
            for change in (0.02, -0.02):
                moved = {k: v.copy() for k, v in start.items()}
                moved[name].flat[at] += change
                sums.append(log_likelihoods(moved, texts).sum())
            if abs(sums[0] - sums[1]) > 1e-3:
                checked += 1
                assert (after[name].flat[at] > weights.flat[at]) == (sums[0] > sums[1])
    assert checked > 60


def test_network_skips_lanes_that_are_over():
    texts = [np.ones(n, np.int64) for n in (960, *[24] * 47)]
    steps = sum(owner.size for _, owner, *_ in recurrent_lm.windows(new_parameters(8), texts, 48, 24))
    assert steps == sum(map(len, texts))
