"""Crawlers against a plain search, marts without them, and recommendations for equal baskets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from sessionkit.operators.crawlers import find_crawlers


def test_peaks_equal_a_plain_search(spark):
    rng = random.Random(5)
    # Made-up clicks in tenths of a second; visitor 0 clicks exactly one span apart.
    clicks = [("0", t) for t in (0, 0, 100, 100, 201)] + [(str(v), rng.randrange(-900, 900)) for v in range(1, 8) for _ in range(8 * v)]
    rows = spark.createDataFrame(clicks, "visitorid string, t long").select("visitorid", F.timestamp_millis(F.col("t") * 100).alias("event_time"))
    want = {}
    for visitor in {v for v, _ in clicks}:
        own = [t for v, t in clicks if v == visitor]
        peak = max(sum(t - 100 <= x <= t for x in own) for t in own)
        if peak > 3:
            want[visitor] = (len(own), peak)
    assert want["0"] == (5, 4)
    assert {r.visitorid: (r.events, r.peak_events) for r in find_crawlers(rows, 10, 3).collect()} == want
    assert find_crawlers(rows.limit(0)).collect() == []
