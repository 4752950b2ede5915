"""Visitor sessions built continuously from the event stream.

A visitor's consecutive events at most ``gap`` whole seconds apart share a session (the textbook
rule: the first event opens a session). Spark's ``session_window`` only emits a session once the
watermark closes it, so sessions still open when the input pauses would never be reported. This
job keeps the open sessions in a table of its own and works with built-in functions only:

* each micro-batch is first reduced to one row per visitor and time slice. A slice is no wider than
  the gap, so its events share a session, and a crawler's rows combine in the tasks that read them;
* the slices are merged with the sessions that were open before (a running maximum of session ends
  per visitor, split where the next start lies more than ``gap`` past it). What one task holds of a
  visitor grows with the time a batch covers, not with the visitor's events;
* the merged sessions are the next batch's state. Two state folders take turns, so a batch never
  writes the one that it reads, and a batch that stopped is repeated with the same result.

A session is emitted with ``closed = true`` once no row that may still count can reach it: rows may
arrive up to ``lateness`` seconds behind the newest event, later ones are ignored. Sessions a batch
changed but that may still grow are emitted with ``closed = false``, so a report taken when the
input pauses includes them too. Versions go to a table partitioned by batch id, rewritten on
replay. A session's versions all overlap its final extent, and distinct sessions never overlap,
so the final sessions are the overlap islands of all versions (``compact_session_versions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionkit.config import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_SECONDS
from sessionkit.operators.cleaning import clean_events

# Rows further behind the newest event than this are ignored (five days).
DEFAULT_LATENESS_SECONDS = 5 * 24 * 3600

SESSION_DDL = (
    "visitorid string, start_s bigint, end_s bigint, lo_ms bigint, hi_ms bigint, "
    "n bigint, views bigint, carts bigint, txns bigint"
)
VERSION_DDL = f"{SESSION_DDL}, closed boolean"
STATE_DDL = f"{SESSION_DDL}, changed boolean"


def slice_sessions(clean: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per visitor and time slice with events: extent in seconds and milliseconds, and counts."""
    width = max(1, min(gap, DEFAULT_SLICE_SECONDS))
    events = clean.select(
        "visitorid", "event", F.unix_seconds("event_time").alias("ts"), F.unix_millis("event_time").alias("ms")
    )
    return (
        events.groupBy("visitorid", F.floor(F.col("ts") / width).alias("slice"))
        .agg(
            F.min("ts").alias("start_s"),
            F.max("ts").alias("end_s"),
            F.min("ms").alias("lo_ms"),
            F.max("ms").alias("hi_ms"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("event") == "view").alias("views"),
            F.count_if(F.col("event") == "addtocart").alias("carts"),
            F.count_if(F.col("event") == "transaction").alias("txns"),
        )
        .drop("slice")
    )


def merge_sessions(parts: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Join each visitor's parts that lie at most ``gap`` seconds apart; ``changed`` if any part is."""
    order = Window.partitionBy("visitorid").orderBy("start_s", "end_s")
    reach = F.max("end_s").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_s") - reach > gap, F.lit(True)).cast("int")
    number = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        parts.withColumn("opens", opens)
        .withColumn("session", number)
        .groupBy("visitorid", "session")
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.min("lo_ms").alias("lo_ms"),
            F.max("hi_ms").alias("hi_ms"),
            *[F.sum(c).alias(c) for c in ("n", "views", "carts", "txns")],
            F.bool_or("changed").alias("changed"),
        )
        .drop("session")
    )


def start_session_stream(
    raw: DataFrame,
    versions_path: str,
    checkpoint: str,
    gap: int = DEFAULT_GAP_SECONDS,
    lateness: int = DEFAULT_LATENESS_SECONDS,
) -> StreamingQuery:
    """Write session versions, partitioned by batch id; a replayed batch rewrites its folder.

    Open sessions are kept beside the versions, in ``<versions_path>-open``.
    """
    spark = raw.sparkSession

    def state(batch_id: int) -> tuple[DataFrame, Column]:
        """Sessions known after a batch, and the second before which no row counts any more."""
        known = spark.read.schema(STATE_DDL).parquet(f"{versions_path}-open/{batch_id % 2}")
        newest = known.agg(F.max("end_s")).first()[0]  # the newest event's session is always open
        return known, F.lit(None if newest is None else newest - lateness).cast("long")

    def apply(batch: DataFrame, batch_id: int) -> None:
        clean = clean_events(batch)
        if batch_id == 0:
            parts = slice_sessions(clean, gap).withColumn("changed", F.lit(True))
        else:
            known, horizon = state(batch_id - 1)
            in_time = F.coalesce(F.unix_seconds("event_time") >= horizon, F.lit(True))
            still_open = known.where(F.col("end_s") + gap >= horizon).withColumn("changed", F.lit(False))
            new = slice_sessions(clean.where(in_time), gap).withColumn("changed", F.lit(True))
            parts = still_open.unionByName(new)
        merge_sessions(parts, gap).write.mode("overwrite").parquet(f"{versions_path}-open/{batch_id % 2}")
        merged, horizon = state(batch_id)
        closed = (F.col("end_s") + gap < horizon).alias("closed")
        (
            merged.select("*", closed)
            .where("changed or closed")
            .drop("changed")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(versions_path)
        )

    return (
        raw.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def compact_session_versions(versions: DataFrame) -> DataFrame:
    """Final sessions from all emitted versions: the overlap islands of each visitor's versions.

    Output: visitorid, session_start, session_end, event_count, with_view, with_cart, with_txn.
    """
    order = Window.partitionBy("visitorid").orderBy("start_s", "end_s", "batch_id")
    reach = F.max("end_s").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = versions.withColumn(
        "opens", F.when(reach.isNull() | (F.col("start_s") > reach), 1).otherwise(0)
    ).withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("visitorid", "island").agg(
        F.timestamp_millis(F.min("lo_ms")).alias("session_start"),
        F.timestamp_millis(F.max("hi_ms")).alias("session_end"),
        F.max("n").alias("event_count"),
        (F.max("views") > 0).cast("int").alias("with_view"),
        (F.max("carts") > 0).cast("int").alias("with_cart"),
        (F.max("txns") > 0).cast("int").alias("with_txn"),
    ).drop("island")
