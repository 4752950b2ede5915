"""Journeys, baskets and activity reports against plain searches over small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sessionkit.operators import activity, journeys
from sessionkit.operators.asof import nearest
from sessionkit.plans.sketch_table import read_sketches, refresh_sketches

START = dt.datetime(2024, 1, 31, 22)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_equals_search(spark, later):
    pick = random.Random(5)
    # Hours apart, so that matches are found days away; keys and times repeat, and keys can be NULL.
    draw = [(pick.choice(["a", "b", None]), START + dt.timedelta(hours=pick.randrange(0, 200, 5)), i) for i in range(160)]
    left, right = draw[:80], draw[80:]
    ddl = "k string, at timestamp, n int"
    rows = nearest(spark.createDataFrame(left, ddl), spark.createDataFrame(right, ddl), ["k"], "at", "hit", later).collect()
    assert len(rows) == 80
    for r in rows:
        hits = [(at, n) for k, at, n in right if k is not None and k == r.k and (at > r.at if later else at < r.at)]
        want = (min(hits) if later else max(hits)) if hits else None
        assert (tuple(r.hit) if r.hit else None) == want


def _events(spark, rows):
    day = F.to_date("event_time")
    return spark.createDataFrame(rows, "visitor_id string, event_type string, event_time timestamp").withColumn("event_date", day)


def test_funnel_needs_the_order_and_the_window(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    rows = [
        ("in order", "view", at(0)), ("in order", "addtocart", at(1)), ("in order", "transaction", at(168)),
        ("too late", "view", at(0)), ("too late", "addtocart", at(1)), ("too late", "transaction", at(169)),
        ("at once", "view", at(0)), ("at once", "addtocart", at(0)), ("at once", "transaction", at(0)),
        # The first cart comes before the view; only the second one counts.
        ("again", "addtocart", at(0)), ("again", "view", at(0.5)), ("again", "transaction", at(1)), ("again", "addtocart", at(1.5)),
    ]
    events = _events(spark, rows + rows[:4])
    got = [tuple(r)[1:] for r in journeys.ordered_funnel(events).collect()]
    assert got == [(4, 3, 1)]
    wider = [tuple(r)[1:] for r in journeys.ordered_funnel(events, 8 * 86_400).collect()]
    assert wider == [(4, 3, 2)]


def test_funnel_equals_search_without_joins(spark):
    pick = random.Random(3)
    # Whole hours, so that moments repeat and steps lie days apart.
    draw = [
        (str(pick.randrange(12)), pick.choice(["view", "addtocart", "transaction"]), START + dt.timedelta(hours=pick.randrange(400)))
        for _ in range(150)
    ]
    for hours in (5, 7 * 24):
        seen = {"viewers": set(), "carted": set(), "bought": set()}
        for v, _, at in (r for r in draw if r[1] == "view"):
            last = at + dt.timedelta(hours=hours)
            carts = [t for w, e, t in draw if w == v and e == "addtocart" and at < t <= last]
            found = [t for w, e, t in draw if w == v and e == "transaction" and carts and min(carts) < t <= last]
            for name, reached in (("viewers", True), ("carted", carts), ("bought", found)):
                if reached:
                    seen[name].add((at.date(), v))
        funnel = journeys.ordered_funnel(_events(spark, draw), hours * 3600)
        got = {r.event_date: (r.viewers, r.carted, r.bought) for r in funnel.collect()}
        days = {day for day, _ in seen["viewers"]}
        assert got == {day: tuple(sum(d == day for d, _ in s) for s in seen.values()) for day in days}
        assert "Join" not in funnel._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_without_events_still_count(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    # Open for hours; one instant in the first hour; one that starts when another ends; none for a day.
    spans = [(at(10), at(250)), (at(20), at(20)), (at(20), at(60)), (at(60), at(61)), (at(3000), at(3000))]
    sessions = spark.createDataFrame(spans, "session_start_time timestamp, session_end_time timestamp")
    got = {r.hour_start: r.peak_sessions for r in activity.peak_concurrent_sessions(sessions).collect()}
    assert got == {at(0): 3, at(60): 3, at(120): 1, at(180): 1, at(240): 1, at(3000): 1}
    assert activity.peak_concurrent_sessions(sessions.limit(0)).collect() == []


def test_new_day_is_added_alone(spark, scratch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in (0, 1, 27, 28, 40)]
    rows = [(f"v{i}", day) for n, day in enumerate(days) for i in range(n, n + 3)] + [("", days[0])]
    staged = spark.createDataFrame(rows * 2, "visitor_id string, event_date date")
    refresh_sketches(staged.where(F.col("event_date") < days[4]), f"{scratch}/sketches")
    old = {d: os.listdir(f"{scratch}/sketches/{d}") for d in os.listdir(f"{scratch}/sketches") if "=" in d}
    refresh_sketches(staged, f"{scratch}/sketches", [days[4]])
    assert all(os.listdir(f"{scratch}/sketches/{d}") == names for d, names in old.items())
    got = {r.event_date: r.active_visitors for r in activity.rolling_active_visitors(read_sketches(spark, f"{scratch}/sketches")).collect()}
    for day in days:
        exact = {v for v, d in rows if 0 <= (day - d).days < 28}
        assert got[day] == pytest.approx(len(exact), rel=0.02)
