"""Properties of the sliced sessionizer, checked against the one-window definition."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionkit.operators.sessionize import (
    ISOLATED,
    MERGED,
    SESSIONIZED_COLUMNS,
    session_counts_by_gap,
    session_ids_by_gap,
    sessionize,
)

# Made-up events: a few visitors (one very active), seconds chosen to hit ties, exact gaps and
# slice edges, and a small set of event names.
events = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "b_0", "crawler"]),
        st.integers(min_value=0, max_value=20_000).map(lambda s: s * 500),
        st.sampled_from(["view", "addtocart", "transaction", "search"]),
        st.sampled_from([None, "1", "2"]),
    ),
    min_size=0,
    max_size=40,
)


def _one_window(clean, gap, mode):
    order = Window.partitionBy("visitorid").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("event_time", "event", "itemid", "transactionid")]
    )
    upto = Window.partitionBy("visitorid").orderBy("event_time").rangeBetween(Window.unboundedPreceding, 0)
    flag = ((F.col("event_ts") - F.col("prev_event_ts")) > gap).cast("long")
    if mode == MERGED:
        flag = F.coalesce(flag, F.lit(0))
    return (
        clean.withColumn("event_ts", F.unix_seconds("event_time"))
        .withColumn("prev_event_ts", F.lag("event_ts").over(order))
        .withColumn("new_session", flag)
        .withColumn("session_number", F.sum("new_session").over(upto))
        .withColumn("session_id", F.concat_ws("_", "visitorid", F.col("session_number").cast("string")))
        .select(*SESSIONIZED_COLUMNS)
    )


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, gap=st.sampled_from([600, 1800]), slice_seconds=st.sampled_from([1, 7, 300, 1800]),
       mode=st.sampled_from([ISOLATED, MERGED]))
def test_sliced_equals_one_window(spark, rows, gap, slice_seconds, mode):
    df = spark.createDataFrame(
        [(v, ms, e, i, None) for v, ms, e, i in rows],
        "visitorid string, ms long, event string, itemid string, transactionid string",
    )
    clean = df.select(
        "visitorid", "event", "itemid", "transactionid",
        F.timestamp_millis("ms").alias("event_time"),
        F.to_date(F.timestamp_millis("ms")).alias("event_date"),
    )
    got = sessionize(clean, gap, mode, slice_seconds)
    want = _one_window(clean, gap, mode)
    assert got.count() == len(rows)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, slice_seconds=st.sampled_from([7, 300]), since_day=st.integers(min_value=0, max_value=2))
def test_since_keeps_tags_of_later_rows(spark, rows, slice_seconds, since_day):
    # Made-up events spread over about three days, so a window can cut through them.
    df = spark.createDataFrame(
        [(v, ms * 12, e, i, None) for v, ms, e, i in rows],
        "visitorid string, ms long, event string, itemid string, transactionid string",
    )
    clean = df.select(
        "visitorid", "event", "itemid", "transactionid",
        F.timestamp_millis("ms").alias("event_time"),
        F.to_date(F.timestamp_millis("ms")).alias("event_date"),
    )
    since = f"1970-01-0{1 + since_day}"
    late = F.col("event_date") >= F.lit(since).cast("date")
    got = sessionize(clean, slice_seconds=slice_seconds, since=since).where(late)
    want = sessionize(clean, slice_seconds=slice_seconds).where(late)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=events, delivered=events)
def test_restaging_touched_visitors_equals_full_restage(spark, history, delivered):
    from sessionkit.operators.marts import stage_events
    from sessionkit.plans.batch import restage_with_deliveries, stage_history

    def clean_of(rows):
        df = spark.createDataFrame(
            [(v, ms, e, i, None) for v, ms, e, i in rows],
            "visitorid string, ms long, event string, itemid string, transactionid string",
        )
        return df.select(
            "visitorid", "event", "itemid", "transactionid",
            F.timestamp_millis("ms").alias("event_time"),
            F.to_date(F.timestamp_millis("ms")).alias("event_date"),
        )

    base, late = clean_of(history), clean_of(delivered)
    staged_base = stage_events(sessionize(base))
    got = restage_with_deliveries(staged_base, base, late)
    want = stage_history(base.unionByName(late))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_days_leave_together_and_in_order(spark):
    """Grouped by day, the rows keep their tags and need no shuffle before a write by date."""
    # Made-up visits: forty visitors, one event every 20 minutes over five days.
    clean = spark.range(360, numPartitions=4).select(
        F.concat(F.lit("v"), (F.col("id") * 7 % 40).cast("string")).alias("visitorid"),
        F.lit("view").alias("event"),
        F.lit(None).cast("string").alias("itemid"),
        F.lit(None).cast("string").alias("transactionid"),
        F.timestamp_seconds(1_700_000_000 + F.col("id") * 1200).alias("event_time"),
    ).withColumn("event_date", F.to_date("event_time"))
    grouped = sessionize(clean, slice_seconds=1800, parts_per_day=1)
    rows = grouped.withColumn("task", F.spark_partition_id()).collect()
    placed = [(r.visitorid, r.event_date, r.task) for r in rows]
    assert len({r[1:] for r in placed}) == len({r[1] for r in placed})
    runs = [r for r, after in zip(placed, [None, *placed]) if r != after]
    assert len(runs) == len(set(placed))  # a visitor's rows of a day follow one another
    for parts in (1, 3):
        got = sessionize(clean, slice_seconds=1800, parts_per_day=parts)
        assert got.count() == 360
        assert got.exceptAll(_one_window(clean, 1800, ISOLATED)).count() == 0


def test_counts_by_gap_equal_those_of_tagged_events(spark):
    # Visitor b_0's first event shares its session id with the first later session of visitor b.
    seconds = {"b": [0, 0, 400, 5000, 90_000], "b_0": [7, 9000], "c": [3, 3, 3], "d": [299, 300, 600, 901]}
    rows = [(v, s) for v, times in seconds.items() for s in times]
    clean = spark.createDataFrame(rows, "visitorid string, s bigint").select(
        "visitorid", F.lit("view").alias("event"), F.lit(None).cast("string").alias("itemid"),
        F.lit(None).cast("string").alias("transactionid"), F.timestamp_seconds("s").alias("event_time"),
    )
    gaps = (300, 1800, 86_400)
    ids = session_ids_by_gap(clean, gaps).groupBy("gap_seconds", "mode", "session_id").count().collect()
    want = {}
    for r in ids:
        sessions, single = want.get((r.gap_seconds, r.mode), (0, 0))
        want[r.gap_seconds, r.mode] = (sessions + 1, single + (r["count"] == 1))
    got = {(r.gap_seconds, r.mode): (r.sessions, r.one_event_sessions) for r in session_counts_by_gap(clean, gaps).collect()}
    assert got == want and len(got) == 6
    empty = session_counts_by_gap(clean.limit(0), gaps).collect()
    assert len(empty) == 6 and {(r.sessions, r.one_event_sessions) for r in empty} == {(0, 0)}
