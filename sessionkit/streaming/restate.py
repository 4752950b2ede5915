"""Micro-batch jobs that restate stored tables: isolated session tags and delivery runs.

Isolated session ids are ordinals over a visitor's whole history, so one late row can renumber
every later session of its visitor. Each micro-batch therefore stores its clean rows, re-tags the
full history of the visitors it touched, and replaces the dates whose rows changed. Every step
is keyed by the batch id or by date, so a replayed batch rewrites the same folders and never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sessionkit.config import CONVERSION_EVENT
from sessionkit.operators.cleaning import clean_events
from sessionkit.operators.marts import STAGING_SCHEMA
from sessionkit.operators.sessionize import SESSIONIZED_COLUMNS, sessionize
from sessionkit.plans.warehouse import CLEAN_SCHEMA
from sessionkit.sources.files import path_exists, write_partitions

STORE_SCHEMA = StructType([*CLEAN_SCHEMA.fields, StructField("batch_id", LongType())])


def _store_batch(batch: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Store a batch's rows under its id (below the columns ``within``), replacing an earlier try's."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, "batch_id")
        .parquet(path)
    )


def restate_sessions(
    spark: SparkSession, clean_store: str, table_path: str, batch_id: int
) -> None:
    """Re-tag the visitors seen in ``batch_id`` and replace the dates whose rows changed.

    Only dates holding a new row, or a row whose tags a late row changed, are rewritten: new rows
    usually land on the latest dates and a late row renumbers only its visitor's later sessions,
    so a very active visitor present in every batch does not force a rewrite of all its dates.
    A rewritten date gets the re-tagged rows of the touched visitors plus the stored rows of
    everyone else. That content is first written whole beside the table: the write never reads the
    folder it replaces, and a batch that stopped while replacing dates replaces them again from there.
    """
    pending = f"{table_path}-pending"
    if path_exists(spark, f"{pending}/{batch_id}/_SUCCESS"):
        write_partitions(spark.read.schema(STAGING_SCHEMA).parquet(f"{pending}/{batch_id}"), table_path, "event_date")
        return
    if path_exists(spark, f"{pending}/{batch_id - 1}"):  # that batch is complete: keep no second copy
        spark.createDataFrame([], STAGING_SCHEMA).write.mode("overwrite").parquet(f"{pending}/{batch_id - 1}")
    if not path_exists(spark, clean_store):
        return  # nothing clean has arrived yet
    history = spark.read.schema(STORE_SCHEMA).parquet(clean_store)
    touched = history.where(F.col("batch_id") == batch_id).select("visitorid").distinct()
    retagged = sessionize(
        history.join(touched, "visitorid", "left_semi").select(*CLEAN_SCHEMA.fieldNames())
    ).select(*SESSIONIZED_COLUMNS)
    if not path_exists(spark, table_path):
        write_partitions(retagged, table_path, "event_date")
        return
    stored = spark.read.schema(STAGING_SCHEMA).parquet(table_path).select(*SESSIONIZED_COLUMNS)
    changed = retagged.exceptAll(stored.join(touched, "visitorid", "left_semi"))
    # At most one row per calendar day of the history: bounded by time, safe to broadcast.
    dates = F.broadcast(changed.select("event_date").distinct())
    kept = stored.join(dates, "event_date", "left_semi").join(touched, "visitorid", "left_anti")
    content = kept.unionByName(retagged.join(dates, "event_date", "left_semi"))
    content.write.mode("overwrite").parquet(f"{pending}/{batch_id}")
    write_partitions(spark.read.schema(STAGING_SCHEMA).parquet(f"{pending}/{batch_id}"), table_path, "event_date")


def isolated_sessions(tagged: DataFrame) -> DataFrame:
    """One row per session and visitor of a sessionized table: its extent, rows and whether it has a purchase."""
    return tagged.groupBy("session_id", "visitorid").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.bool_or(F.col("event") == CONVERSION_EVENT), F.lit(False)).alias("has_purchase"),
    )


def start_isolated_sessionizer(
    raw: DataFrame, clean_store: str, table_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep the isolated-rule sessionized table current as raw rows stream in."""
    spark = raw.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        _store_batch(clean_events(batch), clean_store, batch_id)
        restate_sessions(spark, clean_store, table_path, batch_id)

    return (
        raw.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_delivery_freshness(drops: DataFrame, newest_path: str, checkpoint: str) -> StreamingQuery:
    """Newest clean event time of each delivery's part in each batch, stored under ``drop_seq=<k>``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = clean_events(batch).groupBy("drop_seq").agg(F.max("event_time").alias("newest"))
        _store_batch(newest, newest_path, batch_id, "drop_seq")

    return (
        drops.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_delivery_runs(drops: DataFrame, delivered_path: str, checkpoint: str, run) -> StreamingQuery:
    """Store each streamed delivery, then call ``run(drop_seq)`` for its deliveries in order.

    ``run`` applies one incremental run; it must depend only on the deliveries stored so far, so
    a replayed batch repeats the same runs with the same result.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        _store_batch(clean_events(batch), delivered_path, batch_id, "drop_seq")
        # A batch holds at most a few whole deliveries; only their numbers come to the driver.
        for row in batch.select("drop_seq").distinct().orderBy("drop_seq").collect():
            run(int(row["drop_seq"]))

    return (
        drops.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
