"""Cleaning, sessionizing, marts and reports on the hand-made edge rows, with hand-derived results."""

from __future__ import annotations

import datetime as dt

import pytest
from edge_rows import EDGE_ROWS, edge_raw
from pyspark.sql import functions as F

from sessionkit.operators import kpis, quality
from sessionkit.operators.cleaning import clean_events, rejected_events, rejection_summary
from sessionkit.operators.marts import dim_users, fct_events, fct_sessions, recent_events, stage_events
from sessionkit.operators.sessionize import MERGED, sessionize
from sessionkit.sources.files import export_sessionized, write_partitions


def _tags(df):
    rows = df.orderBy("visitorid", "event_time", "event").collect()
    return [(r.visitorid, r.new_session, r.session_number, r.session_id) for r in rows]


def test_cleaning_keeps_fourteen_rows_and_quarantines_four(spark):
    raw = edge_raw(spark)
    clean = clean_events(raw)
    assert clean.count() == 14
    assert clean.where(F.col("event") == "addtocart").count() == 2
    reasons = {r.reason for r in rejected_events(raw).collect()}
    assert reasons == {"missing_field", "bad_timestamp"}
    summary = {r.outcome: r.rows for r in rejection_summary(raw).collect()}
    assert summary == {"kept": 14, "missing_field": 3, "bad_timestamp": 1}
    assert sum(summary.values()) == len(EDGE_ROWS)


@pytest.mark.parametrize("slice_seconds", [1, 60, 300, 1800])
def test_isolated_session_tags(spark, slice_seconds):
    tagged = sessionize(clean_events(edge_raw(spark)), slice_seconds=slice_seconds)
    assert _tags(tagged) == [
        ("1", None, None, "1"),
        ("1", 0, 0, "1_0"),
        ("1", 0, 0, "1_0"),
        ("1", 1, 1, "1_1"),
        ("2", None, None, "2"),
        ("3", None, 0, "3_0"),
        ("3", 0, 0, "3_0"),
        ("4", None, None, "4"),
        ("4", 1, 1, "4_1"),
        ("4", 0, 1, "4_1"),
        ("5", None, None, "5"),
        ("5", 0, 0, "5_0"),
        ("5", 0, 0, "5_0"),
        ("5", 0, 0, "5_0"),
    ]


def test_merged_session_ids(spark):
    tagged = sessionize(clean_events(edge_raw(spark)), first_event=MERGED)
    ids = [t[3] for t in _tags(tagged)]
    assert ids == ["1_0", "1_0", "1_0", "1_1", "2_0", "3_0", "3_0", "4_0", "4_1", "4_1",
                   "5_0", "5_0", "5_0", "5_0"]


def _staged(spark, mode="isolated"):
    return stage_events(sessionize(clean_events(edge_raw(spark)), first_event=mode))


def test_reports_isolated(spark):
    staged = _staged(spark)
    events = fct_events(staged)
    sessions = fct_sessions(staged)
    assert kpis.kpi_conversion_rate(events).first().conversion_rate == pytest.approx(3 / 9)
    funnel = {r.event_type: r.sessions for r in kpis.kpi_funnel_summary(events).collect()}
    assert funnel == {"view": 6, "addtocart": 2, "transaction": 3}
    drop = [(r.stage, r.sessions) for r in kpis.kpi_dropoff_funnel(events).collect()]
    assert drop == [("1_view", 6), ("2_addtocart", 2), ("3_purchase", 3)]
    cohorts = [(str(r.session_date), r.signup_month, r.sessions)
               for r in kpis.kpi_sessions_by_signup_cohort(sessions).collect()]
    assert cohorts == [("2024-01-31", "2024-01", 6), ("2024-02-01", "2024-01", 1),
                       ("2024-02-01", "2024-02", 2)]
    daily = {str(r.session_date): r.sessions for r in kpis.kpi_daily_sessions(sessions).collect()}
    assert daily == {"2024-01-31": 6, "2024-02-01": 3}
    touch = {str(r.session_date): r.sessions
             for r in kpis.kpi_daily_active_sessions_touch(sessions).collect()}
    assert touch["2024-01-31"] >= daily["2024-01-31"] and touch["2024-02-01"] >= daily["2024-02-01"]
    s10 = sessions.where(F.col("session_id") == "1_0").first()
    assert (s10.event_count, s10.first_event, s10.last_event) == (2, "addtocart", "transaction")
    s30 = sessions.where(F.col("session_id") == "3_0").first()
    assert (s30.event_count, s30.first_event, s30.last_event) == (2, "addtocart", "view")
    top = [(r.item_id, r.purchase_count) for r in kpis.kpi_top_products(events).collect()]
    assert top == [("10", 3), ("20", 1), (None, 1)]
    volume = [(str(r.event_date), r.event_type, r.event_count)
              for r in kpis.kpi_event_volume_by_type(events).collect()]
    assert volume == [
        ("2024-01-31", "addtocart", 2), ("2024-01-31", "transaction", 1), ("2024-01-31", "view", 5),
        ("2024-02-01", "transaction", 4), ("2024-02-01", "view", 1),
    ]


def test_reports_merged(spark):
    events = fct_events(_staged(spark, MERGED))
    assert kpis.kpi_conversion_rate(events).first().conversion_rate == pytest.approx(3 / 7)
    sessions = fct_sessions(_staged(spark, MERGED))
    daily = {str(r.session_date): r.sessions for r in kpis.kpi_daily_sessions(sessions).collect()}
    assert daily == {"2024-01-31": 5, "2024-02-01": 2}


def test_top_products_named_falls_back(spark):
    events = fct_events(_staged(spark))
    # Made-up catalog: one named item, one item with a NULL name.
    names = spark.createDataFrame([("10", " Mouse "), ("20", None)], "item_id string, product_name string")
    rows = [(r.item_id, r.product_name) for r in
            kpis.kpi_top_products_named(kpis.kpi_top_products(events), names).collect()]
    assert rows == [("10", " Mouse "), ("20", "Unknown Product"), (None, "Unknown Product")]


def test_empty_stages_and_empty_input(spark):
    one = edge_raw(spark, [EDGE_ROWS[4]])
    events = fct_events(stage_events(sessionize(clean_events(one))))
    assert [(r.stage, r.sessions) for r in kpis.kpi_dropoff_funnel(events).collect()] == [("1_view", 1)]
    funnel = {r.event_type: r.sessions for r in kpis.kpi_funnel_summary(events).collect()}
    assert funnel == {"view": 1, "addtocart": 0, "transaction": 0}
    empty = fct_events(stage_events(sessionize(clean_events(edge_raw(spark, [])))))
    assert kpis.kpi_conversion_rate(empty).first().conversion_rate is None
    assert kpis.kpi_dropoff_funnel(empty).count() == 0
    zeros = {r.event_type: r.sessions for r in kpis.kpi_funnel_summary(empty).collect()}
    assert zeros == {"view": 0, "addtocart": 0, "transaction": 0}


def test_late_event_merges_sessions(spark):
    late = edge_raw(spark, EDGE_ROWS + [("1706744700000", "1", "view", "10", None)])
    ids = {r.session_id for r in sessionize(clean_events(late)).where(F.col("visitorid") == "1").collect()}
    assert ids == {"1", "1_0"}


def test_lookback_window(spark):
    staged = _staged(spark)
    counts = [recent_events(staged, d).count() for d in ("2024-02-02", "2024-02-03", "2024-02-04")]
    assert counts == [14, 6, 0]


def test_partial_overwrite_keeps_other_dates(spark, scratch):
    clean = clean_events(edge_raw(spark))
    write_partitions(clean, f"{scratch}/clean", "event_date")
    write_partitions(clean.where(F.col("event_date") == "2024-02-01"), f"{scratch}/clean", "event_date")
    back = spark.read.parquet(f"{scratch}/clean")
    assert back.count() == 14
    assert back.where(F.col("event_date") == "2024-01-31").count() == 8


def test_freshness_boundary(spark):
    staged = _staged(spark)
    ok = quality.check_freshness(staged, "s", "event_time", "2024-02-01 07:00:20").first()
    late = quality.check_freshness(staged, "s", "event_time", "2024-02-01 07:00:21").first()
    assert (ok.failures, ok.status) == (0, "pass")
    assert (late.failures, late.status) == (1, "warn")


def test_id_collision_found(spark):
    rows = EDGE_ROWS + [("1706742000000", "1_0", "view", "10", None)]
    sessions = fct_sessions(stage_events(sessionize(clean_events(edge_raw(spark, rows)))))
    found = [(r.session_id, r.visitors) for r in kpis.session_id_collisions(sessions).collect()]
    assert found == [("1_0", 2)]
    unique = quality.check_unique(sessions, "fct_sessions", "session_id").first()
    assert (unique.failures, unique.status) == (1, "fail")


def test_dim_users(spark):
    dim = dim_users(_staged(spark), dt.datetime(2024, 2, 2))
    rows = {r.visitor_id: r.user_key for r in dim.collect()}
    assert set(rows) == {"1", "2", "3", "4", "5"}
    assert rows["1"] == "c4ca4238a0b923820dcc509a6f75849b"


def test_time_range_edges(spark, scratch):
    # Made-up rows at the edges of the accepted range, and one millisecond past it.
    rows = [
        ("-62135596800000", "1", "view", None, None),
        ("253402300799999", "1", "view", None, None),
        ("+1000", "2", "view", None, None),
        ("253402300800000", "3", "view", None, None),
        ("1.7e12", "4", "view", None, None),
        (" 1706742000000", "5", "view", None, None),
    ]
    clean = clean_events(edge_raw(spark, rows))
    export_sessionized(sessionize(clean), f"{scratch}/x")
    got = spark.read.parquet(f"{scratch}/x").selectExpr(
        "visitorid", "cast(event_time as string) AS t", "session_id", "cast(event_date as string) AS d"
    ).orderBy("t").collect()
    assert [tuple(r) for r in got] == [
        ("1", "0001-01-01 00:00:00", "1", "0001-01-01"),
        ("2", "1970-01-01 00:00:01", "2", "1970-01-01"),
        ("1", "9999-12-31 23:59:59.999", "1_1", "9999-12-31"),
    ]


def test_filters_slice_reports_after_computing_them(spark):
    staged = _staged(spark)
    volume = kpis.kpi_event_volume_by_type(fct_events(staged))
    one_day = kpis.filter_kpi(volume, dates=("2024-02-01", "2024-02-01"), labels=["Page View"])
    assert [(str(r.event_date), r.event_count) for r in one_day.collect()] == [("2024-02-01", 1)]
    assert kpis.filter_kpi(volume, labels=[]).count() == 0
    cohorts = kpis.kpi_sessions_by_signup_cohort(fct_sessions(staged))
    feb = kpis.filter_kpi(cohorts, dates=("2024-02-01", "2024-02-01"), date_col="session_date",
                          signup_months=["2024-01"])
    # Visitor 1's session on 02-01 keeps its January cohort after the date filter.
    assert [(r.signup_month, r.sessions) for r in feb.collect()] == [("2024-01", 1)]
