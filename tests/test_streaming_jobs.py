"""Ready-to-run streaming jobs: results, and taking up stored work after new input or a stop."""

from __future__ import annotations

import shutil

import pytest
from edge_rows import edge_raw
from oracle import duckdb_result, rows_of, same_multiset, spark_rows
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from sessionkit.plans import sql_statements as sql
from sessionkit.plans import jobs, streaming_jobs
from sessionkit.streaming import sessions
from sessionkit.streaming.sources import raw_stream, run_to_end


def check(got, want):
    ok, why = same_multiset(got, want)
    assert ok, why


@pytest.mark.parametrize(
    "name, statement",
    [("stream_session_windows_isolated", sql.STREAM_SESSION_WINDOWS_ISOLATED), ("stream_daily_sessions", sql.STREAM_DAILY_SESSIONS),
     ("stream_conversion_rate", sql.STREAM_CONVERSION_RATE), ("stream_funnel_summary", sql.STREAM_FUNNEL_SUMMARY),
     ("stream_delivery_freshness", sql.DELIVERY_FRESHNESS)],
)
def test_job_matches_sql(spark, small_dir, name, statement):
    check(spark_rows(getattr(streaming_jobs, name)(spark, small_dir)), rows_of(duckdb_result(small_dir, statement)))


def test_jobs_take_up_new_files(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/raw_events.parquet")
    millis = F.col("timestamp").try_cast("long")
    last = raw.agg(F.max(millis)).first()[0]
    recent = F.coalesce(millis > last - 3 * 86_400_000, F.lit(False))
    for rows in (raw.where(~recent), raw.where(recent)):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/raw_events.parquet")
        got = streaming_jobs.stream_session_windows(spark, scratch, f"{scratch}/sessions")
        isolated = streaming_jobs.stream_session_windows_isolated(spark, scratch, f"{scratch}/isolated")
    check(spark_rows(got), rows_of(duckdb_result(small_dir, sql.STREAM_SESSION_WINDOWS)))
    check(spark_rows(isolated), rows_of(duckdb_result(small_dir, sql.STREAM_SESSION_WINDOWS_ISOLATED)))


def test_deliveries_resume_in_their_folder(spark, small_dir, scratch):
    for name in ("raw_events", "drop_manifest"):
        shutil.copy(f"{small_dir}/{name}.parquet", scratch)
    drops = spark.read.parquet(f"{small_dir}/event_drops.parquet")
    for rows in (drops.where("drop_seq <= 6"), drops.where("drop_seq > 6")):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/event_drops.parquet")
        got = streaming_jobs.stream_drops_into_fct_events(spark, scratch, f"{scratch}/fact")
    check(spark_rows(got), spark_rows(jobs.refresh_fct_events(spark, small_dir)))


# Made-up clicks of one visitor, in seconds: the second batch joins two sessions, the third is a week later.
BATCHES = [[0, 100, 3000], [1500, 1600], [7 * 86_400, 2000], [10, 7 * 86_400 + 1800]]


def test_stopped_batch_is_repeated(spark, scratch, monkeypatch):
    def run():
        stream = raw_stream(spark, f"{scratch}/src/*")
        run_to_end(sessions.start_session_stream(stream, f"{scratch}/versions", f"{scratch}/ck"))

    for k, seconds in enumerate(BATCHES):
        rows = [(str(1_700_000_000_000 + 1000 * s), "v", "view", "1", None) for s in seconds]
        edge_raw(spark, rows).coalesce(1).write.parquet(f"{scratch}/src/{k}")
        with monkeypatch.context() as patch:  # open sessions are stored, their versions are not

            def stop(*_):
                raise RuntimeError("stopped")

            patch.setattr(DataFrameWriter, "partitionBy", stop)
            with pytest.raises(Exception, match="stopped"):
                run()
        run()
    versions = spark.read.parquet(f"{scratch}/versions")
    got = sessions.compact_session_versions(versions).orderBy("session_start").collect()
    # The last batch's first click is a week late and ignored.
    assert [(r.event_count, (r.session_end - r.session_start).total_seconds()) for r in got] == [(6, 3000), (2, 1800)]
    closed = versions.where("closed").collect()
    assert [(r.n, r.batch_id) for r in closed] == [(6, 2)]
