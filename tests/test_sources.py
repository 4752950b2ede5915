"""Raw CSV binding by header, required columns, and partition-preserving writes and loads."""

from __future__ import annotations

import glob

import pytest
from edge_rows import edge_raw
from pyspark.sql import functions as F

from sessionkit.operators.cleaning import clean_events
from sessionkit.sources.catalog import audit_load, create_event_table, load_partitions
from sessionkit.sources.files import export_sessionized, list_partitions, read_events
from sessionkit.sources.raw import read_raw_events
from sessionkit.operators.sessionize import sessionize
from sessionkit.operators.marts import STAGING_SCHEMA
from sessionkit.plans.warehouse import EXPORT_SCHEMA


def _write_csv(path: str, header: str, lines: list[str]) -> None:
    import os

    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write(header + "\n" + "\n".join(lines) + "\n")


def test_csv_binds_by_header_name(spark, scratch):
    # Made-up rows, with the columns in another order than usual.
    _write_csv(f"{scratch}/raw", "event,itemid,visitorid,transactionid,timestamp",
               ["view,10,1,,1706742000000", "Transaction,10,1,t1,1706742060000"])
    raw = read_raw_events(spark, f"{scratch}/raw")
    rows = clean_events(raw).orderBy("event_time").collect()
    assert [(r.visitorid, r.event, r.itemid) for r in rows] == [("1", "view", "10"), ("1", "transaction", "10")]
    assert dict(raw.dtypes)["timestamp"] == "string"


def test_missing_required_column_fails(spark, scratch):
    _write_csv(f"{scratch}/raw", "visitorid,event,itemid", ["1,view,10"])
    with pytest.raises(ValueError, match="timestamp"):
        read_raw_events(spark, f"{scratch}/raw")


def test_export_keeps_date_inside_files_and_loads_requested_dates(spark, scratch):
    tagged = sessionize(clean_events(edge_raw(spark)))
    export_sessionized(tagged, f"{scratch}/export")
    files_only = spark.read.parquet(f"{scratch}/export/event_date_part=2024-01-31")
    assert "event_date" in files_only.columns
    dates = sorted(str(r[0]) for r in list_partitions(spark, f"{scratch}/export").collect())
    assert dates == ["2024-01-31", "2024-02-01"]

    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_load LOCATION '{scratch}/db'")
    create_event_table(spark, "test_load.events", STAGING_SCHEMA, f"{scratch}/table")
    export = read_events(spark, f"{scratch}/export", EXPORT_SCHEMA)
    first = {str(r.event_date): r.rows for r in load_partitions(spark, export, "test_load.events").collect()}
    assert first == {"2024-01-31": 8, "2024-02-01": 6}
    # Reloading one date replaces only that date.
    again = load_partitions(spark, export, "test_load.events", ["2024-02-01"]).collect()
    assert [(str(r.event_date), r.rows) for r in again] == [("2024-02-01", 6)]
    assert audit_load(spark, "test_load.events").first().table_rows == 14
    none = load_partitions(spark, export, "test_load.events", ["2030-01-01"])
    assert none.count() == 0
    assert spark.table("test_load.events").where(F.col("event_date") == "2024-01-31").count() == 8


def test_dates_come_from_folder_names(spark, scratch):
    assert list_partitions(spark, f"{scratch}/none").collect() == []
    export_sessionized(sessionize(clean_events(edge_raw(spark, []))), f"{scratch}/empty")
    assert list_partitions(spark, f"{scratch}/empty").collect() == []
    export_sessionized(sessionize(clean_events(edge_raw(spark))), f"{scratch}/export")
    for file in glob.glob(f"{scratch}/export/*/*.parquet"):  # files that nobody can read
        with open(file, "w") as f:
            f.write("not Parquet")
    assert sorted(str(r[0]) for r in list_partitions(spark, f"{scratch}/export").collect()) == ["2024-01-31", "2024-02-01"]
