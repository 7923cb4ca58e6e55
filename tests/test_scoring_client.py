"""Posts scored through a client give what the lexicon join gives."""

from __future__ import annotations

import os

import pytest

from textpulse.plans.analysis import score_sentiment
from textpulse.plans.custom import map_with_client


def test_client_scores_equal_the_lexicon_join(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want = {r.message_id: r.sentiment for r in score_sentiment(spark, root).collect()}
    got = map_with_client(spark, root).collect()
    assert len(got) == len(want) and any(want.values())
    for r in got:
        assert r.error is None and r.sentiment == pytest.approx(want[r.message_id], abs=1e-6)
