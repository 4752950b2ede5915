"""The batch from raw rows to marts: reruns after a stop leave the same tables as one run."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq
from edge_rows import edge_raw
from oracle import rows_of, same_multiset

from sessionkit.operators.cleaning import clean_events
from sessionkit.operators.marts import stage_events
from sessionkit.plans import batch
from sessionkit.plans.warehouse import Warehouse

AS_OF = "2024-02-02 00:00:00"


def _tables(spark, wh):
    return {
        "clean": wh.read_clean(spark),
        "staging": wh.read_staging(spark),
        "fct_events": wh.read_fct_events(spark),
        "fct_sessions": wh.read_fct_sessions(spark),
        "dim_users": wh.read_dim_users(spark),
    }


def test_rerun_after_stop_equals_one_run(spark, scratch):
    raw = edge_raw(spark)
    once = Warehouse(f"{scratch}/once", catalog=False)
    batch.build_marts(spark, raw, once, AS_OF)

    again = Warehouse(f"{scratch}/again", catalog=False)
    batch.build_marts(spark, raw, again, AS_OF, stages=("clean", "sessionize", "load_staging", "fct_events"))
    # What a write stopped halfway could leave behind: a duplicated data file in one date folder
    # and a temporary folder of uncommitted task output.
    folder = sorted(glob.glob(f"{again.fct_events}/event_date=*"))[0]
    data_file = sorted(glob.glob(f"{folder}/*.parquet"))[0]
    shutil.copy(data_file, data_file.replace("part-", "part-stopped-"))
    os.makedirs(f"{again.clean}/_temporary/0", exist_ok=True)

    counts = {r.table_name: r.rows for r in batch.build_marts(spark, raw, again, AS_OF).collect()}
    assert counts == {"clean_events": 14, "sessionized_events": 14, "fct_events": 14,
                      "fct_sessions": 9, "dim_users": 5}
    first, second = _tables(spark, once), _tables(spark, again)
    for name in first:
        ok, why = same_multiset(rows_of(first[name].toPandas()), rows_of(second[name].toPandas()))
        assert ok, f"{name}: {why}"


def test_tables_store_times_in_eight_bytes(spark, scratch):
    wh = Warehouse(f"{scratch}/wh", catalog=False)
    batch.build_marts(spark, edge_raw(spark), wh, AS_OF)
    for path, column in ((wh.clean, "event_time"), (wh.fct_events, "event_time"), (wh.fct_sessions, "session_start_time")):
        schema = pq.ParquetFile(glob.glob(f"{path}/*/*.parquet")[0]).schema
        assert schema.column(schema.names.index(column)).physical_type == "INT64"


def test_incremental_run_rewrites_only_the_window(spark, scratch):
    raw = edge_raw(spark)
    wh = Warehouse(f"{scratch}/wh", catalog=False)
    batch.build_marts(spark, raw, wh, AS_OF)
    staged = stage_events(wh.read_staging(spark))
    # A late row for visitor 1 on 01-31 merges its sessions; a run dated 02-03 (window from 02-01)
    # must restate 02-01 but leave 01-31 as it was.
    late = edge_raw(spark, [("1706744700000", "1", "view", "10", None)])
    restaged = batch.restage_with_deliveries(staged, wh.read_clean(spark), clean_events(late))
    batch.refresh_fct_events(spark, restaged, wh, as_of="2024-02-03")
    after = wh.read_fct_events(spark)
    assert after.count() == 14
    ids_0201 = {r.session_id for r in after.where("event_date = '2024-02-01' AND visitor_id = '1'").collect()}
    assert ids_0201 == {"1_0"}
    ids_0131 = {r.session_id for r in after.where("event_date = '2024-01-31' AND visitor_id = '1'").collect()}
    assert ids_0131 == {"1", "1_0"}
