"""Stored tables stay right: repeats are merged, deliveries applied once, erased visitors stay away."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from edge_rows import edge_raw
from oracle import rows_of, same_multiset

from sessionkit.operators.cleaning import clean_events
from sessionkit.plans import erasure
from sessionkit.plans.warehouse import Warehouse
from sessionkit.session import session_conf
from pyspark.sql import functions as F

AS_OF = dt.datetime(2024, 2, 2)
# Made-up late rows: a repeat, one that joins two sessions of visitor 1, and a new visitor the next day.
LATE_ROWS = [
    ("1706749210000", "5", "Transaction", "10", "t3"),
    ("1706744700000", "1", "view", "10", None),
    ("1706832000000", "8", "view", "10", None),
]


def same(left, right) -> None:
    ok, why = same_multiset(rows_of(left.toPandas()), rows_of(right.select(*left.columns).toPandas()))
    assert ok, why


def files_of(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def tables(spark, wh):
    return {t.name: t.rows for t in erasure.stored_tables(spark, wh)}


def delivered(spark, rows, number):
    return clean_events(edge_raw(spark, rows)).withColumn("delivery", F.lit(number).cast("long"))


def test_erased_ids_are_found_without_sorting(spark, scratch):
    wh = Warehouse(f"{scratch}/wh", catalog=False)
    spark.createDataFrame([("1",)], "visitorid string").write.parquet(wh.erased)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as with very many ids
        left = erasure.without_erased(edge_raw(spark), wh)
        assert left.where("visitorid = '1'").isEmpty() and not left.isEmpty()
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
