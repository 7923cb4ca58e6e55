"""Stored tables keep one row per key, also when runs stop midway, repeat, or see posts late.  All posts are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textpulse.plans import custom, feed, incremental
from textpulse.sources import merge as merging
from textpulse.sources.merge import Merge, hash_part, last_commit, merge, read_merged
from textpulse.sources.schemas import MESSAGE_SCHEMA
from textpulse.sources.tables import SchemaMismatchError

START = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


class Stopped(RuntimeError):
    pass


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Let the next commit fail after its files are written."""
    def arm():
        def fail(*_):
            monkeypatch.undo()
            raise Stopped
        monkeypatch.setattr(merging, "add_record", fail)
    return arm


def message(mid, seconds, payload):
    return mid, START + dt.timedelta(seconds=seconds), None, None, json.dumps(payload)


def write_feed(spark, root, messages):
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{root}/feed_messages.parquet")
    return root


def counts(spark, data, store, step=None):
    rows = spark.createDataFrame(data, "k string, n bigint")
    return merge(spark, store, {"t": Merge(rows, ["k"], [F.sum("n").alias("n")], hash_part("k"))}, step)


def test_only_touched_parts_are_rewritten_and_steps_run_once(spark, scratch, stop_before_commit):
    store = f"{scratch}/store"
    assert read_merged(spark, store, "t", "k string, n bigint").count() == 0
    assert counts(spark, [(str(i), 1) for i in range(200)] + [(None, 5)], store, "a")
    before = last_commit(spark, store)
    assert counts(spark, [("7", 2), ("7", 3)], store, "b") and not counts(spark, [("7", 2), ("7", 3)], store, "b")
    after = last_commit(spark, store)
    changed = [part for part, folder in after.tables["t"].items() if before.tables["t"][part] != folder]
    assert len(changed) == 1 and len(after.tables["t"]) > 30
    stop_before_commit()
    with pytest.raises(Stopped):
        counts(spark, [("8", 1)], store, "c")
    assert last_commit(spark, store) == after
    assert counts(spark, [("8", 1)], store, "c") and counts(spark, [], store, "d")
    assert {r.k: r.n for r in read_merged(spark, store, "t", "").collect()} == {
        str(i): 1 for i in range(200)} | {None: 5, "7": 6, "8": 2}
    with pytest.raises(SchemaMismatchError):
        merge(spark, store, {"t": Merge(spark.createDataFrame([("8", 1)], "k string, m bigint"), ["k"],
                                        [F.sum("m").alias("m")], hash_part("k"))})


def test_a_stopped_word_count_counts_each_file_once(spark, scratch, stop_before_commit):
    store = f"{scratch}/words"
    files = [spark.createDataFrame(data, "path string, line string") for data in (
        [("a", "x y x")], [("a", "x y x"), ("b", "y z"), ("c", "")])]
    incremental.upsert_word_counts(files[0], store)
    stop_before_commit()
    with pytest.raises(Stopped):
        incremental.upsert_word_counts(files[1], store)
    for _ in range(2):
        incremental.upsert_word_counts(files[1], store)
    assert sorted(map(tuple, incremental.running_word_counts(spark, store).collect())) == [("x", 2), ("y", 2), ("z", 1)]
    assert {r.path: r.lines for r in incremental.counted_files(spark, store).collect()} == {"a": 1, "b": 1, "c": 1}


def test_profiles_hold_one_row_per_author_in_any_order(spark, scratch):
    days = [[message(1, 50, {"text": "", "lang": "en", "user": {"id": 1, "screen_name": "new", "verified": True}})],
            [message(2, 10, {"text": "", "lang": "en", "user": {"id": 1, "screen_name": "old"}}),
             message(3, 50, {"text": "", "lang": "en", "user": {"id": 2, "name": "N", "followers_count": 5}})]]
    roots = [write_feed(spark, f"{scratch}/{i}", day) for i, day in enumerate(days)]
    for order in ([0, 1, 1], [1, 0]):
        store = f"{scratch}/profiles{len(order)}"
        found = [feed.latest_author_profiles(spark, roots[i], store) for i in order][-1]
        assert sorted(tuple(r)[:5] for r in found.collect()) == [(1, "new", None, None, True), (2, None, "N", 5, None)]


def test_withdrawn_posts_are_gone_in_any_order_of_runs(spark, scratch):
    def withdraw(post):
        return {"delete": {"status": {"id": post}}}

    batches = [
        [message(1, 0, {"text": "a", "lang": "en", "id": 10}), message(2, 1, {"text": "b", "lang": "en", "id": 11}),
         message(3, 2, {"text": "c", "lang": "en"}), message(4, 3, {"text": "d", "lang": "en", "id": "10"})],
        [message(5, 4, withdraw(10)), message(5, 4, withdraw(10)), message(6, 5, withdraw("11")), message(7, 6, withdraw(99))],
        [message(8, 7, {"text": "a", "lang": "en", "id": 10}), message(9, 8, {"text": "e", "lang": "en", "id": 12} | withdraw(12)),
         (10, START, None, None, '{"delete":{"status":{"id":5,"id":11}},"delete":{}}')],
    ]
    roots = [write_feed(spark, f"{scratch}/{i}", batch) for i, batch in enumerate(batches)]
    for n, order in enumerate([(0, 1, 2), (1, 2, 0), (2, 1, 0)]):
        found = [feed.remaining_posts(spark, roots[i], f"{scratch}/store{n}") for i in (*order, order[0])][-1]
        assert sorted((r.message_id, r.post_id, r.text) for r in found.collect()) == [(2, 11, "b"), (3, None, "c"), (4, None, "d")]


def test_each_distinct_text_is_asked_about_once(spark, scratch):
    os.makedirs(f"{scratch}/calls")
    roots = [write_feed(spark, f"{scratch}/{i}", [message(m, m, {"text": t, "lang": "en"}) for m, t in day]) for i, day in enumerate(
        [[(1, "a"), (2, "a"), (2, "a"), (3, "flaky"), (4, "down")], [(2, "a"), (5, "a"), (6, "A"), (7, "")]])]

    def call(folder, text):
        """A made-up service: fails on the first call about 'flaky', and about 'down' until that is switched on."""
        before = len([name for name in os.listdir(folder) if name.startswith(f"{text}-")])
        open(f"{folder}/{text}-{uuid.uuid4().hex}", "w").close()
        if text == "flaky" and not before or text == "down" and not os.path.exists(f"{folder}/on"):
            raise OSError("no answer")
        return {"nouns": [text], "adjs": [], "sentiment": 0.5}

    def run(day):
        found = custom.annotate_new_texts(spark, roots[day], f"{scratch}/store", lambda: f"{scratch}/calls", call, attempts=2, wait=0.1)
        calls = Counter(name.rsplit("-", 1)[0] for name in os.listdir(f"{scratch}/calls") if "-" in name)
        return {r.text: (r.posts, r.nouns, r.sentiment, r.error) for r in found.collect()}, calls

    first, calls = run(0)
    assert first == {"a": (2, ["a"], 0.5, None), "flaky": (1, ["flaky"], 0.5, None), "down": (1, None, None, "OSError: no answer")}
    assert calls == {"a": 1, "flaky": 2, "down": 2}
    open(f"{scratch}/calls/on", "w").close()
    second, calls = run(1)
    assert second == first | {"a": (3, ["a"], 0.5, None), "A": (1, ["A"], 0.5, None), "": (1, [""], 0.5, None),
                              "down": (1, ["down"], 0.5, None)}
    assert calls == {"a": 1, "flaky": 2, "down": 3, "A": 1, "": 1}
    assert run(1) == run(0) == (second, calls)
