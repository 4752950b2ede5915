"""Streaming reports kept current by stateful aggregation.

Counts live in the state store, keyed by (day, event type) or by item, so a late row updates the
count of its own day or item however late it comes. Each micro-batch rewrites the small report
table as a whole, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionkit.config import CONVERSION_EVENT, EVENT_LABELS, TOP_K
from sessionkit.operators.cleaning import clean_events
from sessionkit.operators.kpis import label_events


def start_event_volume(raw: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Daily event count per known type, labelled; the report at ``out_path`` is rewritten each batch."""
    known = [e for e, _ in EVENT_LABELS]
    counts = (
        clean_events(raw)
        .where(F.col("event").isin(known))
        .groupBy("event_date", F.col("event").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        label_events(batch).select("event_date", "event_type", "display_name", "event_count").write.mode(
            "overwrite"
        ).parquet(out_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_top_products(raw: DataFrame, out_path: str, checkpoint: str, k: int = TOP_K) -> StreamingQuery:
    """Purchase rows per item in state; each batch writes the current top ``k``."""
    counts = (
        clean_events(raw)
        .where(F.col("event") == CONVERSION_EVENT)
        .groupBy(F.col("itemid").alias("item_id"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(F.col("purchase_count").desc(), F.col("item_id").asc_nulls_last()).limit(k)
        top.write.mode("overwrite").parquet(out_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
