"""Ready-to-run streaming jobs over a folder of input tables.

Each job reads ``raw_events`` (or ``event_drops``) of ``data_dir`` as a stream, runs it with an
available-now trigger until everything present has been processed, and returns the resulting
table. Checkpoints and sinks live in ``folder``. A later call with the same folder takes up where the
last one ended or stopped, and reads only what has arrived since. Without one, the job starts over in
a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sessionkit.config import HISTORY_SLICE_SECONDS, LOOKBACK_DAYS
from sessionkit.operators import history
from sessionkit.operators.kpis import label_funnel
from sessionkit.operators.marts import STAGING_SCHEMA, stage_events
from sessionkit.operators.sessionize import SESSIONIZED_COLUMNS
from sessionkit.plans import batch, jobs
from sessionkit.plans.warehouse import CLEAN_SCHEMA, Warehouse
from sessionkit.session import new_run_dir, use_utc
from sessionkit.streaming import aggregates, clean, restate, sessions
from sessionkit.sources.files import path_exists
from sessionkit.streaming.sources import drops_stream, raw_stream, run_to_end

DELIVERED_SCHEMA = StructType(
    [*CLEAN_SCHEMA.fields, StructField("drop_seq", LongType()), StructField("batch_id", LongType())]
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return raw_stream(spark, f"{data_dir.rstrip('/')}/raw_events.parquet")


def stream_clean_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clean rows appended by the streaming cleaner (rejects go to a quarantine sink)."""
    root = folder or new_run_dir(spark, "stream-clean")
    queries = clean.start_clean_stream(_raw(spark, data_dir), f"{root}/clean", f"{root}/quarantine", f"{root}/_checkpoints")
    for q in queries:
        run_to_end(q)
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{root}/clean").select(*CLEAN_SCHEMA.fieldNames())


def stream_event_volume_by_type(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily event volume per known type, kept current by a stateful streaming count."""
    root = folder or new_run_dir(spark, "stream-volume")
    run_to_end(aggregates.start_event_volume(_raw(spark, data_dir), f"{root}/report", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/report").orderBy("event_date", "display_name")


def stream_top_products(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ten most purchased items, kept current by a stateful streaming count."""
    root = folder or new_run_dir(spark, "stream-top")
    run_to_end(aggregates.start_top_products(_raw(spark, data_dir), f"{root}/report", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/report").orderBy(
        F.col("purchase_count").desc(), F.col("item_id").asc_nulls_last()
    )


def _stream_sessions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Final stream sessions: run the session stream, then compact its versions."""
    root = folder or new_run_dir(spark, "stream-sessions")
    run_to_end(sessions.start_session_stream(_raw(spark, data_dir), f"{root}/versions", f"{root}/_checkpoint"))
    versions = spark.read.schema(f"{sessions.VERSION_DDL}, batch_id bigint").parquet(f"{root}/versions")
    return sessions.compact_session_versions(versions)


def stream_session_windows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One row per stream session: visitor, first and last event time, event count."""
    return _stream_sessions(spark, data_dir, folder).select("visitorid", "session_start", "session_end", "event_count")


def stream_daily_sessions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream sessions per start day."""
    return (
        _stream_sessions(spark, data_dir, folder)
        .groupBy(F.to_date("session_start").alias("session_date"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def stream_conversion_rate(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Share of stream sessions with a purchase."""
    return _stream_sessions(spark, data_dir, folder).agg(
        F.try_divide(F.sum("with_txn").cast("double"), F.count(F.lit(1)).cast("double")).alias("conversion_rate")
    )


def stream_funnel_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Labelled stream sessions reaching view, cart and purchase; three rows."""
    sums = _stream_sessions(spark, data_dir, folder).agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(e)
            for e, c in (("view", "with_view"), ("addtocart", "with_cart"), ("transaction", "with_txn"))
        ]
    )
    return label_funnel(sums.unpivot([], ["view", "addtocart", "transaction"], "event_type", "sessions"))


def stream_session_windows_isolated(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Sessions under the isolated rule, so that streamed conversion compares with the batch's.

    They are read off the restated table, so a late row that renumbers a visitor's sessions
    replaces them here as well.
    """
    return restate.isolated_sessions(stream_sessionize_isolated(spark, data_dir, folder))


def stream_sessionize_isolated(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The sessionized table kept current by restating the visitors each batch touches."""
    root = folder or new_run_dir(spark, "stream-sessionize")
    run_to_end(
        restate.start_isolated_sessionizer(
            _raw(spark, data_dir), f"{root}/clean_store", f"{root}/sessionized", f"{root}/_checkpoint"
        )
    )
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{root}/sessionized").select(*SESSIONIZED_COLUMNS)


def stream_delivery_freshness(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Freshness per delivery as deliveries stream in after the history is loaded."""
    wh = jobs.marts(spark, data_dir)
    root = folder or new_run_dir(spark, "stream-freshness")
    drops = drops_stream(spark, f"{data_dir.rstrip('/')}/event_drops.parquet")
    run_to_end(restate.start_delivery_freshness(drops, f"{root}/newest", f"{root}/_checkpoint"))
    newest_ddl = "newest timestamp, drop_seq bigint, batch_id bigint"
    if path_exists(spark, f"{root}/newest"):
        newest = spark.read.schema(newest_ddl).parquet(f"{root}/newest")
    else:  # no delivered row has survived cleaning
        newest = spark.createDataFrame([], newest_ddl)
    newest = newest.groupBy("drop_seq").agg(F.max("newest").alias("newest"))
    history_newest = wh.read_clean(spark).agg(F.max("event_time").alias("newest"))
    return history.delivery_freshness(history_newest, newest, jobs.manifest(spark, data_dir))


def stream_drops_into_fct_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each streamed delivery applied to the event fact as one incremental run."""
    wh = jobs.marts(spark, data_dir)
    root = folder or new_run_dir(spark, "stream-deliveries")
    target = Warehouse(root, catalog=False)
    clean_history = wh.read_clean(spark)
    staged_history = stage_events(wh.read_staging(spark))
    slices_path = f"{root}/slices"
    if not path_exists(spark, f"{slices_path}/_SUCCESS"):  # written last: the history is in place after it
        batch.refresh_fct_events(spark, staged_history, target, as_of=None, in_order=True)
        batch.store_slices(spark, clean_history, slices_path, HISTORY_SLICE_SECONDS)
    slices = batch.read_slices(spark, slices_path)
    delivered_path = f"{root}/delivered"
    manifest = jobs.manifest(spark, data_dir)

    def run(drop_seq: int) -> None:
        if path_exists(spark, delivered_path):
            delivered = spark.read.schema(DELIVERED_SCHEMA).parquet(delivered_path)
        else:  # no delivered row has survived cleaning so far
            delivered = spark.createDataFrame([], DELIVERED_SCHEMA)
        rows = delivered.where(F.col("drop_seq") <= drop_seq).select(*CLEAN_SCHEMA.fieldNames())
        as_of = manifest.where(F.col("drop_seq") == drop_seq).first()["delivered_at"].date()
        since = as_of - dt.timedelta(days=LOOKBACK_DAYS)
        staged = batch.restage_with_deliveries(
            staged_history, clean_history, rows, slice_seconds=HISTORY_SLICE_SECONDS, since=since, slices=slices
        )
        batch.refresh_fct_events(spark, staged, target, as_of=as_of, complete=False)

    drops = drops_stream(spark, f"{data_dir.rstrip('/')}/event_drops.parquet")
    run_to_end(restate.start_delivery_runs(drops, delivered_path, f"{root}/_checkpoint", run))
    return target.read_fct_events(spark)
