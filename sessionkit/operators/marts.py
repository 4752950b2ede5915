"""Staging projection and the marts: event fact, session fact and visitor dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sessionkit.config import LOOKBACK_DAYS
from sessionkit.functions.columns import utc_date
from sessionkit.operators.sessionize import session_id

# Typed schema of the sessionized staging table, in table order.
STAGING_SCHEMA = StructType(
    [
        StructField("visitorid", StringType()),
        StructField("event", StringType()),
        StructField("itemid", StringType()),
        StructField("transactionid", StringType()),
        StructField("event_time", TimestampType()),
        StructField("event_ts", LongType()),
        StructField("prev_event_ts", LongType()),
        StructField("new_session", LongType()),
        StructField("session_number", LongType()),
        StructField("session_id", StringType()),
        StructField("event_date", DateType()),
    ]
)

# Staging column renamed to its warehouse name.
STAGE_RENAMES = {
    "visitorid": "visitor_id",
    "event": "event_type",
    "itemid": "item_id",
    "transactionid": "transaction_id",
}

# Staged rows under warehouse names, in staging order.
STAGED_SCHEMA = StructType(
    [StructField(STAGE_RENAMES.get(f.name, f.name), f.dataType) for f in STAGING_SCHEMA.fields]
)

FCT_EVENTS_COLUMNS = (
    "event_time",
    "event_date",
    "visitor_id",
    "event_type",
    "item_id",
    "transaction_id",
    "session_id",
    "session_number",
    "new_session",
    "event_ts",
    "prev_event_ts",
)

FCT_EVENTS_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_date", DateType()),
        StructField("visitor_id", StringType()),
        StructField("event_type", StringType()),
        StructField("item_id", StringType()),
        StructField("transaction_id", StringType()),
        StructField("session_id", StringType()),
        StructField("session_number", LongType()),
        StructField("new_session", LongType()),
        StructField("event_ts", LongType()),
        StructField("prev_event_ts", LongType()),
    ]
)

FCT_SESSIONS_SCHEMA = StructType(
    [
        StructField("session_id", StringType()),
        StructField("visitor_id", StringType()),
        StructField("session_start_time", TimestampType()),
        StructField("session_end_time", TimestampType()),
        StructField("event_count", LongType()),
        StructField("first_event", StringType()),
        StructField("last_event", StringType()),
        StructField("session_start_date", DateType()),
    ]
)


def stage_events(sessionized: DataFrame) -> DataFrame:
    """Staging view: the eleven sessionized columns, four renamed to warehouse names."""
    cols = [
        F.col(f.name).alias(STAGE_RENAMES.get(f.name, f.name)) for f in STAGING_SCHEMA.fields
    ]
    return sessionized.select(*cols)


def fct_events(staged: DataFrame) -> DataFrame:
    """Event fact: one row per staged row, in fact column order."""
    return staged.select(*FCT_EVENTS_COLUMNS)


def recent_events(df: DataFrame, as_of: dt.date | str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``days`` (future dates included).

    A literal bound on the partition column, so the scan reads only those date folders.
    """
    bound = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    return df.where(F.col("event_date") >= bound)


def session_endpoints(staged: DataFrame) -> DataFrame:
    """Event type of each session's earliest and latest event.

    Ties at the earliest time give the smallest event type, ties at the latest the largest.
    """
    return staged.groupBy("session_id", "visitor_id").agg(
        F.min(F.struct("event_time", "event_type")).getField("event_type").alias("first_event"),
        F.max(F.struct("event_time", "event_type")).getField("event_type").alias("last_event"),
    )


def fct_sessions(staged: DataFrame) -> DataFrame:
    """Session fact: one row per (session_id, visitor_id).

    Start and end are the least and greatest event time; the count includes repeated rows. Rows are
    first reduced to one for each session and event type, with plain hash aggregates that combine
    before the shuffle. Only those few rows are compared as (time, type) pairs, which takes a sort.
    A session is known by its visitor and number, of which its id is made (``name_sessions``).
    """
    return name_sessions(numbered_sessions(staged))


def name_sessions(numbered: DataFrame) -> DataFrame:
    """Session fact rows from ``numbered_sessions``; ids repeat the visitor's, so they are added after the shuffles."""
    id = session_id(F.col("visitor_id"), F.col("session_number")).alias("session_id")
    return numbered.select(id, *[c for c in FCT_SESSIONS_SCHEMA.fieldNames() if c != "session_id"])


def numbered_sessions(staged: DataFrame) -> DataFrame:
    """The session fact with ``session_number`` in place of the id."""
    by_type = staged.groupBy("visitor_id", "session_number", "event_type").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
    )
    first = F.min(F.struct("first_time", "event_type"))
    last = F.max(F.struct("last_time", "event_type"))
    return (
        by_type.groupBy("visitor_id", "session_number")
        .agg(first.alias("first"), last.alias("last"), F.sum("events").alias("event_count"))
        .select(
            "visitor_id",
            "session_number",
            F.col("first.first_time").alias("session_start_time"),
            F.col("last.last_time").alias("session_end_time"),
            "event_count",
            F.col("first.event_type").alias("first_event"),
            F.col("last.event_type").alias("last_event"),
        )
        .withColumn("session_start_date", utc_date(F.col("session_start_time")))
    )


def dim_users(staged: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Visitor dimension: one row per distinct visitor id (exact text).

    ``user_key`` is the lower-case hex MD5 of the id's UTF-8 bytes; ``created_at`` is the build
    time ``as_of`` on every row.
    """
    return (
        staged.select("visitor_id")
        .distinct()
        .select(
            "visitor_id",
            F.md5(F.col("visitor_id")).alias("user_key"),
            F.lit(str(as_of)).cast("timestamp").alias("created_at"),
        )
    )
