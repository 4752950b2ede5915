"""Physical-plan checks: one row shuffle for sessionizing, pushdown, broadcast, no Python UDFs."""

from __future__ import annotations

from edge_rows import edge_raw

from sessionkit.operators import kpis
from sessionkit.operators.cleaning import clean_events
from sessionkit.operators.marts import fct_events, recent_events, stage_events
from sessionkit.operators.sessionize import sessionize
from sessionkit.plans.warehouse import CLEAN_SCHEMA
from sessionkit.sources.files import write_partitions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessionize_stays_in_the_jvm_and_shuffles_rows_once(spark, scratch):
    write_partitions(clean_events(edge_raw(spark)), f"{scratch}/clean", "event_date")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{scratch}/clean")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sessionize(clean))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    by_slice = [line for line in plan.splitlines()
                if "Exchange hashpartitioning(visitorid" in line and "_slice" in line]
    by_visitor = [line for line in plan.splitlines()
                  if "Exchange hashpartitioning(visitorid" in line and "_slice" not in line]
    # Rows cross the network once, on (visitor, slice), stacked with the per-slice summary, so that no
    # join sorts them. The other exchange on those keys carries the summary after its map-side partial
    # aggregate; the only exchange on the visitor alone carries the summary too.
    assert len(by_slice) == 2
    assert len(by_visitor) == 1
    assert "SortMergeJoin" not in plan
    assert plan.count("Scan parquet") == 2


def test_lookback_prunes_partitions(spark, scratch):
    write_partitions(clean_events(edge_raw(spark)), f"{scratch}/clean", "event_date")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{scratch}/clean")
    plan = _plan(recent_events(clean, "2024-02-03"))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_top_k_is_take_ordered_and_labels_broadcast(spark):
    events = fct_events(stage_events(sessionize(clean_events(edge_raw(spark)))))
    assert "TakeOrderedAndProject" in _plan(kpis.kpi_top_products(events))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in _plan(kpis.kpi_event_volume_by_type(events))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
