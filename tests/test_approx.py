"""Approximate reports stay within their promised error of the exact reports."""

from __future__ import annotations

import pytest

from sessionkit.plans import jobs


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_count_estimates(spark, d):
    exact_rate = jobs.kpi_conversion_rate(spark, d).first().conversion_rate
    approx_rate = jobs.approx_conversion_rate(spark, d).first().conversion_rate
    assert approx_rate == pytest.approx(exact_rate, rel=0.05)

    exact = {r.stage: r.sessions for r in jobs.kpi_dropoff_funnel(spark, d).collect()}
    approx = {r.stage: r.sessions_estimate for r in jobs.approx_dropoff_funnel(spark, d).collect()}
    assert set(approx) == set(exact)
    for stage, n in exact.items():
        assert approx[stage] == pytest.approx(n, rel=0.05)

    exact_days = {r.session_date: r.sessions for r in jobs.kpi_daily_sessions(spark, d).collect()}
    approx_days = {r.session_date: r.sessions_estimate for r in jobs.approx_daily_sessions(spark, d).collect()}
    assert set(approx_days) == set(exact_days)
    assert all(approx_days[k] == pytest.approx(v, rel=0.05) for k, v in exact_days.items())

    cohorts = {(r.session_date, r.signup_month): r.sessions
               for r in jobs.kpi_sessions_by_signup_cohort(spark, d).collect()}
    approx_cohorts = {(r.session_date, r.signup_month): r.sessions_estimate
                      for r in jobs.approx_sessions_by_signup_cohort(spark, d).collect()}
    assert set(approx_cohorts) == set(cohorts)
    assert all(approx_cohorts[k] == pytest.approx(v, rel=0.05) for k, v in cohorts.items())

    visitors = jobs.build_dim_users(spark, d).count()
    assert jobs.approx_distinct_visitors(spark, d).first().visitors_estimate == pytest.approx(visitors, rel=0.02)


def test_frequent_items_bounds(spark, d):
    counts = {r.item_id: r.purchase_count for r in jobs.product_purchase_counts(spark, d).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c10 = ranked[9] if len(ranked) >= 10 else 0
    got = {r.item_id: r.purchase_count_estimate for r in jobs.approx_top_products(spark, d).collect()}
    assert len(got) == min(10, len(counts))
    for item, estimate in got.items():
        assert abs(estimate - counts[item]) <= 0.01 * total
        assert counts[item] >= c10 - 0.02 * total
    for item, n in counts.items():
        if n > c10 + 0.02 * total:
            assert item in got
