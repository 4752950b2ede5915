"""Incremental runs keep older dates, read only their window, and lose no part of a delivery."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from edge_rows import edge_raw
from oracle import rows_of, same_multiset
from pyspark.sql import functions as F

from sessionkit.functions.columns import epoch_millis
from sessionkit.operators.approx import approx_daily_sessions
from sessionkit.operators.cleaning import clean_events
from sessionkit.operators.marts import fct_events, fct_sessions, stage_events
from sessionkit.operators.sessionize import sessionize
from sessionkit.plans import batch, jobs
from sessionkit.plans.warehouse import Warehouse
from sessionkit.sources.files import write_partitions
from sessionkit.streaming import restate

DDL = "timestamp string, visitorid string, event string, itemid string, transactionid string"


def events(spark, days):
    """Made-up views, one a day for three visitors."""
    start = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(str(int((start + dt.timedelta(days=d, minutes=v)).timestamp() * 1000)), f"v{v}", "view", "1", None) for d in range(days) for v in range(3)]
    return clean_events(spark.createDataFrame(rows, DDL))


def test_rows_of_a_window_never_replace_the_whole_fact(spark, scratch, monkeypatch):
    wh = Warehouse(scratch, catalog=False)
    staged = stage_events(sessionize(events(spark, 10)))
    batch.refresh_fct_events(spark, staged, wh, as_of=None)
    window = staged.where("event_date >= date'2025-07-08'")
    for _ in range(2):  # a repeated run changes nothing
        batch.refresh_fct_events(spark, window, wh, as_of="2025-07-10", complete=False)
        assert wh.read_fct_events(spark).exceptAll(fct_events(staged)).count() == 0
        assert wh.read_fct_events(spark).count() == 30
    monkeypatch.setattr(batch, "path_exists", lambda *_: False)  # the store doesn't find the table
    with pytest.raises(ValueError, match="lookback window"):
        batch.refresh_fct_events(spark, window, wh, as_of="2025-07-10", complete=False)
    assert wh.read_fct_events(spark).count() == 30


def test_window_runs_read_only_their_dates(spark, scratch):
    write_partitions(events(spark, 10), f"{scratch}/clean")
    tagged = sessionize(spark.read.parquet(f"{scratch}/clean"), since="2025-07-09")
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in "".join(line.split("PartitionFilters:")[1].split("]")[0] for line in plan.splitlines() if "PartitionFilters:" in line)
    assert tagged.where("event_date >= date'2025-07-09'").count() == 6


def test_parts_of_a_delivery_in_two_batches_are_both_kept(spark, scratch):
    part = spark.range(3).withColumn("drop_seq", F.lit(1).cast("long"))
    for batch_id in (0, 1, 1):  # the second batch is tried twice
        restate._store_batch(part, f"{scratch}/delivered", batch_id, "drop_seq")
    assert spark.read.parquet(f"{scratch}/delivered").count() == 6


def test_a_line_end_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("1706742000000",), ("1706742000000\n",)], "t string")
    assert [r.m is None for r in rows.select(epoch_millis(F.col("t")).alias("m")).collect()] == [False, True]


def test_sketches_count_an_empty_visitor_id(spark):
    rows = [("1751328000000", v, "view", "1", None) for v in ("", "a", "b")]
    sessions = fct_sessions(stage_events(sessionize(clean_events(spark.createDataFrame(rows, DDL)))))
    assert round(approx_daily_sessions(sessions).first().sessions_estimate) == 3


def test_reports_on_an_empty_log(spark, scratch):
    spark.createDataFrame([], DDL).write.parquet(f"{scratch}/raw_events.parquet")
    assert {r.table_name: r.rows for r in jobs.build_marts(spark, scratch).collect()} == dict.fromkeys(batch.TABLES, 0)
    assert [(r.sessions, r.one_event_sessions) for r in jobs.session_count_by_gap(spark, scratch).collect()] == [(0, 0)] * 10
    jobs.run_quality_checks(spark, scratch)
    jobs.run_quality_checks(spark, scratch)
    assert spark.read.parquet(jobs.marts(spark, scratch).quality).select("run_at").distinct().count() == 2


def test_run_with_stored_slices_reads_no_older_events(spark, scratch):
    wh = Warehouse(f"{scratch}/wh", catalog=False)
    batch.build_marts(spark, edge_raw(spark), wh, "2024-02-02 00:00:00")
    staged, clean = stage_events(wh.read_staging(spark)), wh.read_clean(spark)
    # Made-up late rows for visitors with events in January.
    rows = [("1706744700000", "1", "view", "10", None), ("1706749260000", "4", "view", "10", None)]
    late = clean_events(edge_raw(spark, rows))
    want = rows_of(batch.restage_with_deliveries(staged, clean, late, since="2024-02-01").toPandas())
    slices = batch.store_slices(spark, clean, f"{scratch}/slices")
    for file in glob.glob(f"{wh.root}/**/event_date=2024-01-31/*.parquet", recursive=True):  # files that nobody can read
        with open(file, "w") as f:
            f.write("not Parquet")
    got = batch.restage_with_deliveries(staged, clean, late, since="2024-02-01", slices=slices)
    ok, why = same_multiset(rows_of(got.toPandas()), want)
    assert ok and want, why
