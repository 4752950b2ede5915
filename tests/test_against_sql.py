"""Every batch job against its plain-SQL statement, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest
from oracle import duckdb_result, rows_of, same_multiset, spark_rows

from sessionkit.plans import jobs
from sessionkit.plans.sql_statements import JOB_SQL


@pytest.mark.parametrize(
    "name",
    ["clean_clickstream", "quarantine_rejected_events", "sessionize_clickstream", "sessionize_merged",
     "kpi_conversion_rate", "kpi_top_products", "session_count_by_gap", "late_event_session_changes"],
)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd rows beside the scale folders")
    got = spark_rows(getattr(jobs, name)(spark, odd))
    want = rows_of(duckdb_result(odd, JOB_SQL[name]))
    ok, why = same_multiset(got, want)
    assert ok, why
