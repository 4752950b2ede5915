"""What keeps jobs within memory and disk when the history gets long: few shuffles, no sorts of it, more tasks."""

from __future__ import annotations

import pytest
from edge_rows import edge_raw
from oracle import rows_of, same_multiset
from sessionkit.operators.activity import session_counts_by_any_mix
from sessionkit.operators.cleaning import clean_events
from sessionkit.operators.marts import fct_sessions, stage_events
from sessionkit.operators.sessionize import merge_slices, sessionize, slice_summary
from sessionkit.plans import batch
from sessionkit.session import sized_shuffles


@pytest.fixture()
def plain_plans(spark):
    """Plans as they are before execution, without joins that happen to be small."""
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    for name, value in zip(names, ("false", "-1")):
        spark.conf.set(name, value)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    for name in names:
        spark.conf.unset(name)


def test_longer_histories_get_more_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with sized_shuffles(spark, 50_000_001):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "101"
    with sized_shuffles(spark, 10):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_session_ids_are_not_shuffled_for_the_session_fact(spark, plain_plans):
    staged = stage_events(sessionize(clean_events(edge_raw(spark))))
    exchanges = [line for line in plain_plans(fct_sessions(staged)).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("session_id" in line for line in exchanges)


# Made-up late rows: one joins two sessions of visitor 1, one belongs to a new visitor.
LATE = [("1706744700000", "1", "view", "10", None), ("1706749260000", "8", "view", "10", None)]


@pytest.mark.parametrize("limit", [0, 100])
def test_deliveries_are_joined_without_sorting_the_history(spark, plain_plans, limit):
    clean, late = clean_events(edge_raw(spark)), clean_events(edge_raw(spark, LATE))
    got = batch.restage_with_deliveries(stage_events(sessionize(clean)), clean, late, broadcast_limit=limit, parts_per_day=2)
    assert "SortMergeJoin" not in plain_plans(got)
    want = stage_events(sessionize(clean.unionByName(late)))
    ok, why = same_multiset(rows_of(got.toPandas()), rows_of(want.toPandas()))
    assert ok, why


def test_stored_slices_are_merged_and_ordered_by_one_shuffle(spark, plain_plans):
    slices = slice_summary(clean_events(edge_raw(spark))).localCheckpoint()
    assert plain_plans(merge_slices(slices.unionByName(slices))).count("Exchange") == 1


def test_ids_are_not_shuffled_once_per_mix(spark, plain_plans):
    sessions = fct_sessions(stage_events(sessionize(clean_events(edge_raw(spark)))))
    counts = session_counts_by_any_mix(sessions, tasks=3)
    by_mix = [line for line in plain_plans(counts).splitlines() if "Exchange hashpartitioning(mix" in line]
    assert not any("session_id" in line or "visitor_id" in line for line in by_mix)
    everything = counts.where("session_date IS NULL AND first_event IS NULL AND signup_month IS NULL").first()
    assert (everything.sessions, everything.visitors) == (9, 5)
