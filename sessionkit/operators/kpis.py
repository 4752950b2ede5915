"""Insight reports over the marts: conversion, funnels, volume, top products, cohorts, daily trend.

Each report is a function of the event fact or the session fact and returns a small DataFrame.
Sessions are distinct ``session_id`` values grouped by id alone, so an id shared by two visitors
counts once, as in every session-keyed report. Exact distinct counts plan as two aggregation
levels (session first, report key second), each combined map-side, so no session's rows are ever
gathered in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.config import (
    CONVERSION_EVENT,
    DEFAULT_GAP_SECONDS,
    EVENT_LABELS,
    TOP_K,
    UNKNOWN_PRODUCT,
)
from sessionkit.functions.columns import utc_date
from sessionkit.functions.labels import event_type_lookup, funnel_stage
from sessionkit.operators.sessionize import MODES, session_ids_by_gap

_STAGE_FLAGS = (("view", "seen_view"), ("addtocart", "seen_cart"), ("transaction", "seen_txn"))


def _lookup(df: DataFrame) -> DataFrame:
    return F.broadcast(event_type_lookup(df.sparkSession))


def kpi_conversion_rate(events: DataFrame, event_col: str = "event_type") -> DataFrame:
    """Share of sessions with at least one purchase row; one row, NULL on empty input."""
    per_session = events.groupBy("session_id").agg(
        F.max((F.col(event_col) == CONVERSION_EVENT).cast("int")).alias("converted")
    )
    return per_session.agg(
        F.try_divide(
            F.sum("converted").cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("conversion_rate")
    )


def label_funnel_stage(events: DataFrame, event_col: str = "event_type") -> DataFrame:
    """Adds the sortable funnel ``stage`` and drops rows of other types."""
    return events.withColumn("stage", funnel_stage(F.col(event_col))).where(
        F.col("stage").isNotNull()
    )


def kpi_dropoff_funnel(events: DataFrame, event_col: str = "event_type") -> DataFrame:
    """Distinct sessions per funnel stage, each stage counted on its own; empty stages omitted.

    A later stage can exceed an earlier one: stages are not required to happen in order.
    """
    staged = label_funnel_stage(events.select("session_id", event_col), event_col)
    return (
        staged.select("stage", "session_id")
        .distinct()
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy("stage")
    )


def session_stage_flags(events: DataFrame, event_col: str = "event_type") -> DataFrame:
    """Per session id, 0/1 flags for a view, a cart addition and a purchase."""
    return events.groupBy("session_id").agg(
        *[
            F.max((F.col(event_col) == event).cast("int")).alias(flag)
            for event, flag in _STAGE_FLAGS
        ]
    )


def stack_stage_counts(flags: DataFrame) -> DataFrame:
    """(event_type, sessions) for the three stages from one pass over the session flags."""
    sums = flags.agg(
        *[F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias(event) for event, flag in _STAGE_FLAGS]
    )
    return sums.unpivot([], [e for e, _ in _STAGE_FLAGS], "event_type", "sessions")


def label_funnel(counts: DataFrame) -> DataFrame:
    """Adds ``display_name`` to stage counts (a broadcast join to the three-row lookup)."""
    return counts.join(_lookup(counts), "event_type").select("event_type", "display_name", "sessions")


def kpi_funnel_summary(events: DataFrame, event_col: str = "event_type") -> DataFrame:
    """Exactly three labelled rows: sessions reaching view, cart and purchase, zeros included."""
    return label_funnel(stack_stage_counts(session_stage_flags(events, event_col)))


def label_events(events: DataFrame) -> DataFrame:
    """Adds ``display_name``; rows of unknown types drop out (inner join to the lookup)."""
    return events.join(_lookup(events), "event_type")


def kpi_event_volume_by_type(events: DataFrame) -> DataFrame:
    """Rows per day and known type, labelled; ordered by date, then label.

    Counting happens before labelling, so the join touches one row per (day, type).
    """
    known = [e for e, _ in EVENT_LABELS]
    counts = (
        events.where(F.col("event_type").isin(known))
        .groupBy("event_date", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return (
        label_events(counts)
        .select("event_date", "event_type", "display_name", "event_count")
        .orderBy("event_date", "display_name")
    )


def purchase_events(events: DataFrame, event_col: str = "event_type") -> DataFrame:
    """Rows of type ``transaction``; the transaction id is not consulted."""
    return events.where(F.col(event_col) == CONVERSION_EVENT)


def product_purchase_counts(
    events: DataFrame, event_col: str = "event_type", item_col: str = "item_id"
) -> DataFrame:
    """Purchase rows per item id (exact text; NULL is one group), every item."""
    return (
        purchase_events(events, event_col)
        .groupBy(F.col(item_col).alias("item_id"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


def kpi_product_funnel(events: DataFrame, names: DataFrame) -> DataFrame:
    """Sessions that viewed each product, put it in the cart and bought it, with its name.

    The stages are counted independently; products without an id are one group. Each session is first
    reduced to one row for each product and type, so a popular product's rows combine before they move.
    """
    stages = {"view": "view_sessions", "addtocart": "cart_sessions", CONVERSION_EVENT: "purchase_sessions"}
    reached = events.where(F.col("event_type").isin(*stages)).select("item_id", "event_type", "session_id").distinct()
    counts = reached.groupBy("item_id").agg(*[F.count_if(F.col("event_type") == e).alias(c) for e, c in stages.items()])
    name = F.coalesce("product_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name")
    return counts.join(names, "item_id", "left").select("item_id", name, *stages.values())


def _rank_order() -> list[Column]:
    return [F.col("purchase_count").desc(), F.col("item_id").asc_nulls_last()]


def kpi_top_products(
    events: DataFrame, k: int = TOP_K, event_col: str = "event_type", item_col: str = "item_id"
) -> DataFrame:
    """The ``k`` items with most purchase rows, ties by item id ascending, NULL last.

    ``orderBy().limit()`` plans as a per-task top-k merged on one task: only k rows per task move.
    """
    return product_purchase_counts(events, event_col, item_col).orderBy(*_rank_order()).limit(k)


def kpi_top_products_named(top: DataFrame, names: DataFrame) -> DataFrame:
    """Adds ``product_name`` from ``names`` (item_id, product_name) to the top-k rows.

    The exact id text must match; a NULL id, a missing catalog row or a NULL name gives
    'Unknown Product'. The top-k side has at most k rows, so it is the broadcast side: the
    catalog is only scanned, never shuffled.
    """
    top = top.select("item_id", "purchase_count")
    named = names.select("item_id", "product_name").join(
        F.broadcast(top.select("item_id")), "item_id", "left_semi"
    )
    return (
        top.join(F.broadcast(named), "item_id", "left")
        .select(
            "item_id",
            F.coalesce(F.col("product_name"), F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
            "purchase_count",
        )
        .orderBy(*_rank_order())
    )


def first_session(sessions: DataFrame) -> DataFrame:
    """Each visitor's earliest session start and its 'yyyy-MM' signup month."""
    return (
        sessions.groupBy("visitor_id")
        .agg(F.min("session_start_time").alias("first_session_ts"))
        .withColumn("signup_month", F.date_format(utc_date(F.col("first_session_ts")), "yyyy-MM"))
    )


def attach_cohort(sessions: DataFrame) -> DataFrame:
    """Adds the visitor's ``signup_month`` to each session.

    A visitor has at most one session per gap of inactivity, so the per-visitor window holds a
    number of rows bounded by the history's length, whatever the visitor's event count.
    """
    w = Window.partitionBy("visitor_id")
    first = F.min("session_start_time").over(w)
    return sessions.withColumn("signup_month", F.date_format(utc_date(first), "yyyy-MM"))


def kpi_sessions_by_signup_cohort(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per (start date, signup month), ordered by date, then month."""
    return (
        attach_cohort(sessions)
        .select(utc_date(F.col("session_start_time")).alias("session_date"), "signup_month", "session_id")
        .distinct()
        .groupBy("session_date", "signup_month")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy("session_date", "signup_month")
    )


def kpi_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per UTC start date; days without sessions have no row."""
    return (
        sessions.select(utc_date(F.col("session_start_time")).alias("session_date"), "session_id")
        .distinct()
        .groupBy("session_date")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def kpi_daily_active_sessions_touch(sessions: DataFrame) -> DataFrame:
    """Distinct sessions active on each UTC date between their start and end dates, inclusive."""
    days = F.explode(
        F.sequence(utc_date(F.col("session_start_time")), utc_date(F.col("session_end_time")))
    )
    return (
        sessions.select(days.alias("session_date"), "session_id")
        .distinct()
        .groupBy("session_date")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def session_id_collisions(sessions: DataFrame) -> DataFrame:
    """Session ids carried by more than one visitor, with the number of visitors."""
    return (
        sessions.select("session_id", "visitor_id")
        .distinct()
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("visitors"))
        .where(F.col("visitors") > 1)
    )


def filter_kpi(
    df: DataFrame,
    dates: tuple[dt.date | str, dt.date | str] | None = None,
    date_col: str = "event_date",
    labels: Sequence[str] | None = None,
    label_col: str = "display_name",
    signup_months: Sequence[str] | None = None,
) -> DataFrame:
    """Slice a finished report by an inclusive date range, labels and signup months.

    It is applied to the report's output, so cohorts computed over all sessions do not move.
    An empty list selects nothing.
    """
    out = df
    if dates is not None:
        lo, hi = dates
        out = out.where(F.col(date_col).between(F.lit(str(lo)).cast("date"), F.lit(str(hi)).cast("date")))
    if labels is not None:
        out = out.where(F.col(label_col).isin(list(labels)) if labels else F.lit(False))
    if signup_months is not None:
        out = out.where(F.col("signup_month").isin(list(signup_months)) if signup_months else F.lit(False))
    return out


def session_mode_summary(clean: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Events, visitors, sessions and funnel reach under the isolated and the merged rule.

    Both rules come from one sessionizing pass (one shuffle of the rows); the two per-rule
    aggregates share it and are joined on the rule name, two rows against two.
    """
    ids = session_ids_by_gap(clean, [gap_seconds], MODES, keep=("visitorid", "event"))
    per_session = ids.groupBy("mode", "session_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.max((F.col("event") == e).cast("int")).alias(f) for e, f in _STAGE_FLAGS],
    )
    sessions = per_session.groupBy("mode").agg(
        F.sum("n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(f).cast("long").alias(f) for _, f in _STAGE_FLAGS],
    )
    visitors = ids.groupBy("mode").agg(F.count_distinct("visitorid").alias("visitors"))
    out = sessions.join(visitors, "mode").select(
        "mode",
        "events",
        F.col("visitors").cast("long"),
        F.col("sessions").cast("long"),
        F.col("seen_view").alias("with_view"),
        F.col("seen_cart").alias("with_cart"),
        F.col("seen_txn").alias("with_purchase"),
    )
    if clean.isEmpty():
        return clean.sparkSession.createDataFrame(
            [(m, 0, 0, 0, 0, 0, 0) for m in MODES],
            "mode string, events bigint, visitors bigint, sessions bigint, with_view bigint, "
            "with_cart bigint, with_purchase bigint",
        )
    return out


# Upper bounds (inclusive) and labels of the session-size buckets; None is open-ended.
EVENT_COUNT_BUCKETS = ((1, "1"), (3, "2-3"), (10, "4-10"), (100, "11-100"), (None, "101+"))
# Upper bounds (exclusive, in milliseconds) and labels of the session-duration buckets.
DURATION_BUCKETS = ((1, "0s"), (60_000, "<1m"), (600_000, "1-10m"), (3_600_000, "10-60m"), (None, "1h+"))


def _bucket(value, bounds, inclusive: bool):
    expr, order = None, None
    for rank, (bound, label) in enumerate(bounds):
        if bound is None:
            expr, order = expr.otherwise(F.lit(label)), order.otherwise(F.lit(rank))
            break
        cond = value <= bound if inclusive else value < bound
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
        order = (F.when if order is None else order.when)(cond, F.lit(rank))
    return expr, order


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions of the session fact by event-count bucket and duration bucket.

    Duration is the time from the first to the last event. Rows are ordered from the smallest
    buckets up; empty bucket pairs have no row.
    """
    duration = F.unix_millis("session_end_time") - F.unix_millis("session_start_time")
    size, size_rank = _bucket(F.col("event_count"), EVENT_COUNT_BUCKETS, inclusive=True)
    length, length_rank = _bucket(duration, DURATION_BUCKETS, inclusive=False)
    return (
        sessions.groupBy(
            size.alias("events_bucket"), length.alias("duration_bucket"),
            size_rank.alias("_s"), length_rank.alias("_d"),
        )
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy("_s", "_d")
        .drop("_s", "_d")
    )
