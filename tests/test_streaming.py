"""Streaming jobs: results after stops and restarts equal the batch results over the same rows."""

from __future__ import annotations

import pytest
from edge_rows import EDGE_ROWS, edge_raw
from oracle import rows_of, same_multiset
from pyspark.sql import functions as F

from sessionkit.operators.cleaning import clean_events
from sessionkit.operators.kpis import kpi_event_volume_by_type, kpi_top_products
from sessionkit.operators.marts import STAGING_SCHEMA, fct_events, stage_events
from sessionkit.operators.sessionize import MERGED, SESSIONIZED_COLUMNS, sessionize
from sessionkit.streaming import aggregates, clean, restate, sessions
from sessionkit.streaming.sources import raw_stream, run_to_end


def _chunks(raw, n):
    """The raw rows in arrival order, cut into ``n`` consecutive pieces."""
    indexed = raw.withColumn("_i", F.monotonically_increasing_id())
    bounds = indexed.agg(F.max("_i")).first()[0] or 0
    step = bounds // n + 1
    return [indexed.where((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i")
            for k in range(n)]


def _feed(pieces, folder, upto):
    """Land pieces up to ``upto`` in the source folder; pieces already there stay untouched."""
    import os

    for k, piece in enumerate(pieces[:upto]):
        target = f"{folder}/piece{k:03d}"
        if not os.path.exists(target):
            piece.coalesce(1).write.parquet(target)


@pytest.fixture()
def raw_rows(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_events.parquet")
    return raw.unionByName(edge_raw(spark)).cache()


def _rows(df):
    return rows_of(df.toPandas())


def test_clean_stream_survives_restarts(spark, raw_rows, scratch):
    pieces = _chunks(raw_rows, 4)
    src = f"{scratch}/src"
    for upto in (1, 3, 4):  # stop after one piece, then after three, then finish
        _feed(pieces, src, upto)
        queries = clean.start_clean_stream(
            raw_stream(spark, f"{src}/*"), f"{scratch}/clean", f"{scratch}/quarantine", f"{scratch}/ck"
        )
        for q in queries:
            run_to_end(q)
    got = spark.read.parquet(f"{scratch}/clean").select(*clean_events(raw_rows).columns)
    ok, why = same_multiset(_rows(got), _rows(clean_events(raw_rows)))
    assert ok, why
    assert spark.read.parquet(f"{scratch}/quarantine").count() == raw_rows.count() - got.count()


def test_stream_counts_equal_batch(spark, raw_rows, scratch):
    pieces = _chunks(raw_rows, 3)
    src = f"{scratch}/src"
    for upto in (2, 3):
        _feed(pieces, src, upto)
        run_to_end(aggregates.start_event_volume(raw_stream(spark, f"{src}/*"), f"{scratch}/vol", f"{scratch}/ck1"))
        run_to_end(aggregates.start_top_products(raw_stream(spark, f"{src}/*"), f"{scratch}/top", f"{scratch}/ck2"))
    events = fct_events(stage_events(sessionize(clean_events(raw_rows))))
    ok, why = same_multiset(_rows(spark.read.parquet(f"{scratch}/vol")), _rows(kpi_event_volume_by_type(events)))
    assert ok, why
    got_top = _rows(spark.read.parquet(f"{scratch}/top").orderBy(F.col("purchase_count").desc(), F.col("item_id").asc_nulls_last()))
    assert got_top == _rows(kpi_top_products(events))


def test_stream_sessions_equal_merged_batch_sessions(spark, small_dir, scratch):
    # The table's rows arrive at most four days late, inside the five-day watermark, so the
    # stream may ignore none of them. (The 2024 edge rows would be ignorably late here.)
    raw_rows = spark.read.parquet(f"{small_dir}/raw_events.parquet").cache()
    pieces = _chunks(raw_rows, 3)
    src = f"{scratch}/src"
    for upto in (1, 2, 3):
        _feed(pieces, src, upto)
        run_to_end(sessions.start_session_stream(raw_stream(spark, f"{src}/*"), f"{scratch}/versions", f"{scratch}/ck"))
    versions = spark.read.parquet(f"{scratch}/versions")
    got = sessions.compact_session_versions(versions).select(
        "visitorid", "session_start", "session_end", "event_count"
    )
    # Sessions emitted as closed are final: each equals one of the final sessions.
    closed = versions.where("closed").select(
        "visitorid", F.timestamp_millis("lo_ms").alias("session_start"),
        F.timestamp_millis("hi_ms").alias("session_end"), F.col("n").alias("event_count"),
    )
    assert closed.count() > 0
    assert closed.exceptAll(got).count() == 0
    merged = sessionize(clean_events(raw_rows), first_event=MERGED)
    want = merged.groupBy("visitorid", "session_id").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    ).drop("session_id")
    ok, why = same_multiset(_rows(got), _rows(want))
    assert ok, why


def test_isolated_restatement_equals_batch(spark, raw_rows, scratch):
    pieces = _chunks(raw_rows, 3)
    src = f"{scratch}/src"
    for upto in (1, 3):
        _feed(pieces, src, upto)
        run_to_end(restate.start_isolated_sessionizer(
            raw_stream(spark, f"{src}/*"), f"{scratch}/store", f"{scratch}/table", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/table").select(*SESSIONIZED_COLUMNS)
    ok, why = same_multiset(_rows(got), _rows(sessionize(clean_events(raw_rows))))
    assert ok, why


def test_batch_stopped_while_replacing_dates_loses_nothing(spark, scratch, monkeypatch):
    store, table = f"{scratch}/store", f"{scratch}/table"
    parts = [EDGE_ROWS[:9], EDGE_ROWS[9:] + [("1706744700000", "1", "view", "10", None)]]
    for number, rows in enumerate(parts):
        restate._store_batch(clean_events(edge_raw(spark, rows)), store, number)
        if number:
            with monkeypatch.context() as patch:

                def stop(rows, path, by):  # one date is lost halfway through the write
                    rows.limit(0).drop(by).write.mode("overwrite").parquet(f"{path}/{by}=2024-01-31")
                    raise RuntimeError("stopped")

                patch.setattr(restate, "write_partitions", stop)
                with pytest.raises(RuntimeError, match="stopped"):
                    restate.restate_sessions(spark, store, table, number)
        restate.restate_sessions(spark, store, table, number)
    got = spark.read.schema(STAGING_SCHEMA).parquet(table).select(*SESSIONIZED_COLUMNS)
    want = sessionize(clean_events(edge_raw(spark, parts[0] + parts[1])))
    ok, why = same_multiset(rows_of(got.toPandas()), rows_of(want.toPandas()))
    assert ok, why
