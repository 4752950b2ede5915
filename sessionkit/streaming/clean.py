"""Continuous cleaning: raw rows in, clean day-partitioned rows and a quarantine out.

Both outputs are file sinks, whose commit log makes each micro-batch land exactly once: after a
stop and restart from the checkpoint, no batch is written twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sessionkit.operators.cleaning import clean_events, rejected_events


def start_clean_stream(
    raw: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the clean and quarantine sinks over one raw stream; returns both queries."""

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer

    clean = trigger(
        clean_events(raw)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", f"{checkpoint}/clean")
        .outputMode("append")
    ).start(clean_path)
    quarantine = trigger(
        rejected_events(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    ).start(quarantine_path)
    return clean, quarantine
