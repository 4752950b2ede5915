"""How busy the shop is: open sessions per hour, active visitors, session durations, counts by any mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.operators.kpis import attach_cohort

ROLLING_DAYS = 28
# Sketches of 2^16 registers have a standard error of 0.4%, so that 2% hold on every day.
VISITOR_LG_K = 16
PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """The largest number of sessions open at one instant of each hour; hours without any have no row.

    A session is open from its first to its last event, both included. Starts and ends are first counted
    by instant, so an hour has a bounded number of rows however many sessions it sees. A running count
    within the hour is added to the number still open from earlier hours, one row each.
    """
    span = sessions.agg(
        F.date_trunc("hour", F.min("session_start_time")).alias("first"), F.max("session_end_time").alias("last")
    ).dropna()
    # Every hour's first instant counts too: sessions may go on through hours without any event.
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("at"), F.lit(0).alias("starts"), F.lit(0).alias("ends"))
    starts = sessions.select(F.col("session_start_time").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = sessions.select(F.col("session_end_time").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    marks = starts.unionAll(ends).unionAll(hours).groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    marks = marks.withColumn("hour_start", F.date_trunc("hour", "at"))
    so_far = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # A session still counts at the instant that it ends.
    open_now = F.sum("starts").over(so_far) - F.sum("ends").over(so_far) + F.col("ends")
    by_hour = marks.withColumn("open", open_now).groupBy("hour_start").agg(
        F.max("open").alias("most"), F.sum(F.col("starts") - F.col("ends")).alias("more")
    )
    before = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    peak = (F.col("most") + F.coalesce(F.sum("more").over(before), F.lit(0))).cast("long")
    return by_hour.select("hour_start", peak.alias("peak_sessions")).where("peak_sessions > 0")


def daily_visitor_sketches(staged: DataFrame) -> DataFrame:
    """(event_date, visitors): a mergeable distinct-count sketch of each day's visitors."""
    # The sketch skips empty strings, and an id can be one: a prefix lets it count.
    id = F.concat(F.lit("="), "visitor_id")
    return staged.groupBy("event_date").agg(F.hll_sketch_agg(id, VISITOR_LG_K).alias("visitors"))


def rolling_active_visitors(sketches: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Approximate distinct visitors of each stored day and the ``days - 1`` before it."""
    reached = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    spread = sketches.select("event_date", "visitors", reached).select(F.date_add("event_date", F.col("ahead")).alias("event_date"), "visitors")
    merged = spread.join(sketches.select("event_date"), "event_date", "left_semi").groupBy("event_date")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("active_visitors"))


def session_duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Sessions per start day, and the median, 90th and 99th percentile of their durations in seconds.

    Each percentile is one of the day's durations, within a hundredth of a percent in rank. The
    summaries merge, so a day's sessions are reduced in every task before they meet.
    """
    millis = F.unix_millis("session_end_time") - F.unix_millis("session_start_time")
    found = sessions.groupBy(F.col("session_start_date").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.percentile_approx(millis, list(PERCENTILES.values()), 10_000).alias("found")
    )
    return found.select("session_date", "sessions", *[(F.col("found")[i] / 1000).alias(n) for i, n in enumerate(PERCENTILES)])


def session_counts_by_any_mix(sessions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct sessions and visitors for every mix of start day, first event and signup month.

    A feature that is NULL stands for all its values. Each id's mixes are put together where its sessions
    meet, once each, and then only counted: no group's ids meet in one task, and no id moves once per mix.
    With ``tasks`` the ids are dealt over that many.
    """
    features = ["session_date", "first_event", "signup_month"]
    if tasks:
        sessions = sessions.repartition(tasks, "visitor_id")
    rows = attach_cohort(sessions).withColumnRenamed("session_start_date", "session_date")
    counts = []
    for id, name in (("session_id", "sessions"), ("visitor_id", "visitors")):
        once = rows.select(*features, id)
        if tasks and id == "session_id":
            once = once.repartition(tasks, id)
        found = once.groupBy(id).agg(F.collect_set(F.struct(*features)).alias("found"))
        mixes = F.array_distinct(F.flatten(F.transform("found", lambda row: _mixes(row, features))))
        counts.append(found.select(F.explode(mixes).alias("mix")).groupBy("mix").agg(F.count(F.lit(1)).alias(name)))
    return counts[0].join(counts[1], "mix").select("mix.*", "sessions", "visitors")


def _mixes(row: Column, features: list[str]) -> Column:
    """An array of the row's features with every subset of them set to NULL."""
    subsets = []
    for kept in range(1 << len(features)):
        shown = [F.when(F.lit(bool(kept >> i & 1)), row[f]).alias(f) for i, f in enumerate(features)]
        subsets.append(F.struct(*shown))
    return F.array(*subsets)
