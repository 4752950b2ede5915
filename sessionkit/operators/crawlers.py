"""Visitors that act faster than people.

A visitor's peak is the largest number of its events that lie within one span of time. Time is cut into
slices as wide as the span, so such events fall into at most two neighbouring slices. Slice counts alone
rule out nearly all visitors and slices. The rest is counted exactly, each slice as a group of its own, so
that a crawler with a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# More events than this within half an hour are no person's.
SPAN_SECONDS = 1800
EVENT_LIMIT = 120


def find_crawlers(clean: DataFrame, span_seconds: int = SPAN_SECONDS, limit: int = EVENT_LIMIT) -> DataFrame:
    """(visitorid, events, peak_events) of visitors with more than ``limit`` events at most ``span_seconds`` apart."""
    span = span_seconds * 1_000_000
    micros = F.unix_micros("event_time")
    moments = clean.groupBy("visitorid", micros.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    moments = moments.withColumn("slice", F.floor(F.col("at") / span))
    slices = moments.groupBy("visitorid", "slice").agg(F.sum("n").alias("n"))
    # A span that ends in a slice holds events of that slice and the one before.
    both = F.explode(F.array("slice", F.col("slice") + 1)).alias("ends_in")
    busy = slices.select("visitorid", both, "n").groupBy("visitorid", "ends_in").agg(F.sum("n").alias("most"))
    busy = busy.where(F.col("most") > limit).drop("most")
    near = moments.select("visitorid", both, "at", "n").join(busy, ["visitorid", "ends_in"], "left_semi")
    within = Window.partitionBy("visitorid", "ends_in").orderBy("at").rangeBetween(-span, Window.currentRow)
    peaks = near.withColumn("peak", F.sum("n").over(within)).groupBy("visitorid").agg(F.max("peak").alias("peak_events"))
    events = slices.groupBy("visitorid").agg(F.sum("n").alias("events"))
    return events.join(peaks.where(F.col("peak_events") > limit), "visitorid")
