"""Cleaning of the raw log: required fields, event-time parsing, event-type case, event date.

Cleaning is a per-row filter and projection, so it needs no shuffle and runs at scan speed. Every
raw row gets exactly one outcome: kept, ``missing_field`` or ``bad_timestamp``; the rejected rows
are kept in a quarantine table instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.config import RAW_COLUMNS, REQUIRED_RAW_COLUMNS
from sessionkit.functions.columns import epoch_millis, event_date_of, millis_to_time

KEPT = "kept"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
OUTCOMES = (KEPT, MISSING_FIELD, BAD_TIMESTAMP)

CLEAN_COLUMNS = ("visitorid", "event", "itemid", "transactionid", "event_time", "event_date")


def outcome(required=REQUIRED_RAW_COLUMNS) -> Column:
    """Cleaning outcome of a raw row: missing fields first, then an unusable timestamp."""
    missing = None
    for c in required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    return (
        F.when(missing, F.lit(MISSING_FIELD))
        .when(epoch_millis(F.col("timestamp")).isNull(), F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(KEPT))
    )


def drop_incomplete(raw: DataFrame, required=REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Drop rows where visitor, timestamp or event is NULL; item and transaction may be NULL."""
    return raw.dropna(subset=list(required))


def parse_event_time(raw: DataFrame) -> DataFrame:
    """Replace the epoch-millisecond text by ``event_time``; unusable text becomes NULL."""
    return raw.withColumn("event_time", millis_to_time(epoch_millis(F.col("timestamp")))).drop(
        "timestamp"
    )


def normalize_event_type(df: DataFrame) -> DataFrame:
    """Lower-case the event name. It is not trimmed: 'view ' stays a type of its own."""
    return df.withColumn("event", F.lower(F.col("event")))


def add_event_date(df: DataFrame) -> DataFrame:
    """UTC calendar day of the event."""
    return df.withColumn("event_date", event_date_of(F.col("event_time")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Kept rows of the raw log, typed: visitorid, event, itemid, transactionid, event_time, event_date.

    Rows without visitor, timestamp or event are dropped, and so are rows whose timestamp is not
    integer epoch-millisecond text within years 1 to 9999. Repeated rows are all kept; visitor,
    item and transaction ids pass through untouched. Extra input columns pass through as well.
    """
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    df = drop_incomplete(raw)
    df = parse_event_time(df).where(F.col("event_time").isNotNull())
    df = add_event_date(normalize_event_type(df))
    return df.select(*CLEAN_COLUMNS, *extra)


def classify_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their cleaning ``reason`` column (kept, missing_field, bad_timestamp)."""
    return raw.withColumn("reason", outcome())


def rejected_events(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning rejects, unchanged, with its reason. Repeats are repeated."""
    return (
        classify_rows(raw)
        .where(F.col("reason") != KEPT)
        .select(*RAW_COLUMNS, "reason")
    )


def rejection_summary(raw: DataFrame) -> DataFrame:
    """Exactly three rows (outcome, rows): kept, missing_field and bad_timestamp, zeros included.

    One pass with three conditional counts and an unpivot: a single global aggregate whose
    partial counts are combined map-side, so the shuffle carries one row per task.
    """
    reason = outcome()
    counts = raw.agg(
        *[F.count_if(reason == F.lit(o)).alias(o) for o in OUTCOMES]
    )
    return counts.unpivot([], list(OUTCOMES), "outcome", "rows").select(
        "outcome", F.col("rows").cast("long").alias("rows")
    )
