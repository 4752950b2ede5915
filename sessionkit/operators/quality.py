"""Declared data checks (not-null, unique, freshness) run as Spark jobs that return result rows.

Each check yields rows (relation, rule, column_name, failures, status). Several not-null rules on
one relation share one aggregate pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.config import FRESHNESS_WARN_HOURS

RESULT_DDL = "relation string, rule string, column_name string, failures bigint, status string"


def check_not_null(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: the number of rows holding NULL there."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "failures")
    return stacked.select(
        F.lit(relation).alias("relation"),
        F.lit("not_null").alias("rule"),
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found on more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_unique(df: DataFrame, relation: str, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values that repeat."""
    return repeated_keys(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"),
        F.lit("unique").alias("rule"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def check_freshness(
    df: DataFrame,
    relation: str,
    column: str,
    as_of: dt.datetime | str,
    warn_after_hours: int = FRESHNESS_WARN_HOURS,
) -> DataFrame:
    """One row: failures 1 (status 'warn') when ``as_of`` is more than the limit past the newest
    value, else 0 ('pass'). There is no error level."""
    as_of_ts = F.lit(str(as_of)).cast("timestamp")
    late = as_of_ts > F.max(column) + F.expr(f"INTERVAL {int(warn_after_hours)} HOURS")
    return df.agg(F.coalesce(late, F.lit(False)).cast("long").alias("failures")).select(
        F.lit(relation).alias("relation"),
        F.lit("freshness").alias("rule"),
        F.lit(column).alias("column_name"),
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("warn").alias("status"),
    )


def run_quality_checks(
    staged: DataFrame,
    dim_users: DataFrame,
    fct_events: DataFrame,
    fct_sessions: DataFrame,
    sessionized: DataFrame,
    as_of: dt.datetime | str,
) -> DataFrame:
    """The thirteen declared checks over the staging view and the marts."""
    parts = [
        check_not_null(staged, "stg_sessionized_events", ["session_id", "visitor_id", "event_time"]),
        check_not_null(dim_users, "dim_users", ["visitor_id"]),
        check_unique(dim_users, "dim_users", "visitor_id"),
        check_not_null(fct_events, "fct_events", ["event_time", "event_type", "session_id"]),
        check_not_null(fct_sessions, "fct_sessions", ["session_id", "session_start_time", "event_count"]),
        check_unique(fct_sessions, "fct_sessions", "session_id"),
        check_freshness(sessionized, "sessionized_events", "event_time", as_of),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
