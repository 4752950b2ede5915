"""Approximate reports: sketch-based distinct counts and a bounded-memory frequent-items summary.

Every row of the input is read (no sampling); only the per-group state is bounded. Distinct
counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): a sketch is exact while small and
never grows past 2^lgK one-byte registers, so the exchange after the map-side partial aggregate
carries one compact sketch per group and task instead of one row per distinct session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.config import CONVERSION_EVENT, TOP_K
from sessionkit.functions.columns import utc_date
from sessionkit.functions.labels import funnel_stage

# Sketch sizes (log2 of the register count). 2^14 registers give about 0.8% relative standard
# error, used for per-group reports promised within 5%; 2^16 give about 0.4%, used for single
# totals promised within 2%.
GROUP_LG_K = 14
TOTAL_LG_K = 16

# Items the frequent-items summary tracks per partial aggregate; its count error is at most
# a few thousandths of all purchase rows.
TRACKED_ITEMS = 10000


def _approx_distinct(col, lg_k: int = GROUP_LG_K):
    col = F.col(col) if isinstance(col, str) else col
    # The sketch skips empty strings, and an id can be one: a prefix lets it count.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), col), lg_k)).cast("double")


def approx_conversion_rate(events: DataFrame) -> DataFrame:
    """Share of distinct sessions with a purchase, from two distinct-count sketches."""
    buyers = F.when(F.col("event_type") == CONVERSION_EVENT, F.col("session_id"))
    return events.agg(
        F.try_divide(
            _approx_distinct(buyers, TOTAL_LG_K), _approx_distinct("session_id", TOTAL_LG_K)
        ).alias("conversion_rate")
    ).select(
        F.when(F.col("conversion_rate").isNull(), None)
        .otherwise(F.least(F.col("conversion_rate"), F.lit(1.0)))
        .alias("conversion_rate")
    )


def approx_dropoff_funnel(events: DataFrame) -> DataFrame:
    """Approximate distinct sessions per non-empty funnel stage, ordered by stage."""
    return (
        events.withColumn("stage", funnel_stage(F.col("event_type")))
        .where(F.col("stage").isNotNull())
        .groupBy("stage")
        .agg(_approx_distinct("session_id").alias("sessions_estimate"))
        .orderBy("stage")
    )


def approx_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Approximate distinct sessions per UTC start date."""
    return sessions.groupBy(utc_date(F.col("session_start_time")).alias("session_date")).agg(
        _approx_distinct("session_id").alias("sessions_estimate")
    )


def approx_sessions_by_signup_cohort(sessions: DataFrame) -> DataFrame:
    """Cohort rows as in the exact report (exact cohorts), with approximate session counts."""
    first = F.min("session_start_time").over(Window.partitionBy("visitor_id"))
    return (
        sessions.withColumn("signup_month", F.date_format(utc_date(first), "yyyy-MM"))
        .groupBy(utc_date(F.col("session_start_time")).alias("session_date"), "signup_month")
        .agg(_approx_distinct("session_id").alias("sessions_estimate"))
        .orderBy("session_date", "signup_month")
    )


def approx_distinct_visitors(staged: DataFrame) -> DataFrame:
    """Approximate number of distinct visitor ids."""
    return staged.agg(_approx_distinct("visitor_id", TOTAL_LG_K).alias("visitors_estimate"))


def approx_top_products(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Up to ``k`` most purchased items from a frequent-items summary.

    Non-NULL items go through Spark's ``approx_top_k`` (a mergeable frequent-items sketch of
    bounded size); the NULL item group is one exact count. The final pick over at most k + 1
    candidates happens on one small row.
    """
    purchases = events.where(F.col("event_type") == CONVERSION_EVENT)
    summary = purchases.agg(
        F.expr(f"approx_top_k(item_id, {int(k)}, {TRACKED_ITEMS})").alias("top"),
        F.count_if(F.col("item_id").isNull()).alias("null_count"),
    )
    candidates = summary.select(
        F.explode(
            F.array_union(
                F.expr("transform(top, x -> named_struct('item_id', x.item, 'n', x.count))"),
                F.array(F.struct(F.lit(None).cast("string").alias("item_id"), F.col("null_count").alias("n"))),
            )
        ).alias("c")
    ).select("c.item_id", F.col("c.n").alias("n"))
    return (
        candidates.where(F.col("n") > 0)
        .orderBy(F.col("n").desc(), F.col("item_id").asc_nulls_last())
        .limit(k)
        .select("item_id", F.col("n").cast("double").alias("purchase_count_estimate"))
    )
