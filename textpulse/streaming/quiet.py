"""Counts per window that are also final when a topic falls silent.

A watermark moves only with new messages, so the last windows of a quiet topic
stay open until someone posts again.  Here each window has a timer on the clock:
it closes once nothing has arrived for it for a while.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BUCKETS = 64  # groups of terms a window is counted in, so that a busy window fills many tasks


def count_until_quiet(tokens: DataFrame, quiet_seconds: float) -> DataFrame:
    """Occurrences per window, tag and term, each window once: window_start, tag, term, count.

    ``tokens`` is a stream with a watermark and the columns ``w`` (its window),
    ``tag`` and ``term``.  A window's terms close in BUCKETS groups; a group
    closes when nothing has arrived for it for ``quiet_seconds``.  What comes later is
    left out.  A closed group is remembered until the watermark has passed its
    window, after which late messages are dropped before they get here.
    Timers live in the checkpoint and go on after a restart.
    """
    wait = int(quiet_seconds * 1000)

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, end, *_ = key
        closed, tags, terms, counts = state.get if state.exists else (False, [], [], [])
        if not state.hasTimedOut:
            total = Counter(dict(zip(zip(tags, terms), counts)))
            for batch in batches:
                total.update(zip(batch["tag"], batch["term"]))
            if not closed:
                state.update((False, [tag for tag, _ in total], [term for _, term in total], list(total.values())))
            state.setTimeoutDuration(wait)
        elif closed and state.getCurrentWatermarkMs() >= end:
            state.remove()
        else:
            state.update((True, [], [], []))
            state.setTimeoutDuration(wait)
            if not closed:
                yield pd.DataFrame({"window_start": pd.Timestamp(start, unit="ms", tz="UTC"), "tag": tags, "term": terms, "count": counts})

    keyed = tokens.select(F.unix_millis("w.start").alias("start"), F.unix_millis("w.end").alias("end"),
                          F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).alias("bucket"), "tag", "term",
                          F.window_time("w").alias("event_time"))  # carries the watermark
    return keyed.groupBy("start", "end", "bucket", "event_time").applyInPandasWithState(
        count, "window_start timestamp, tag string, term string, count bigint",
        "closed boolean, tags array<string>, terms array<string>, counts array<bigint>",
        "append", GroupStateTimeout.ProcessingTimeTimeout)
