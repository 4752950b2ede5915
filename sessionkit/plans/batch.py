"""The batch from raw log to marts, and the incremental runs that keep the event fact current.

Stages share data only through stored tables: clean events, the sessionized export, the staging
table, then the marts. Every write replaces what it covers (a date partition or a whole table),
so any stage can be rerun, and a batch stopped partway is repaired by running it again from the
first stage: nothing is appended, so nothing is duplicated.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_SECONDS, HISTORY_SLICE_SECONDS, LOOKBACK_DAYS, ROWS_PER_TASK
from sessionkit.operators.cleaning import clean_events, rejected_events
from sessionkit.operators.marts import (
    FCT_EVENTS_SCHEMA,
    FCT_SESSIONS_SCHEMA,
    STAGING_SCHEMA,
    dim_users,
    fct_events,
    name_sessions,
    numbered_sessions,
    recent_events,
    stage_events,
)
from sessionkit.operators.sessionize import ISOLATED, merge_slices, sessionize, slice_summary
from sessionkit.plans.erasure import without_erased
from sessionkit.plans.warehouse import Warehouse
from sessionkit.session import sized_shuffles
from sessionkit.sources.catalog import create_event_table, insert_partitions, publish_events
from sessionkit.sources.files import (
    by_date,
    clustered,
    export_sessionized,
    path_exists,
    replace_table_files,
    write_partitions,
)

log = logging.getLogger(__name__)

STAGES = ("clean", "sessionize", "load_staging", "fct_events", "fct_sessions", "dim_users")
# Most visitors with delivered rows that are sent to every task, as hashes of eight bytes.
BROADCAST_VISITORS = 8_000_000
TABLES = ("clean_events", "sessionized_events", "fct_events", "fct_sessions", "dim_users")


def clean_stage(raw: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Write clean events by date (replacing only the dates present) and the quarantine table.

    Visitors that were erased from this warehouse are left out of both.

    Returns the rejected-row counts by reason (``missing_field``, ``bad_timestamp``), gathered by
    an observation while the quarantine is written, so counting costs no extra pass.
    """
    raw = without_erased(raw, wh)
    write_partitions(clean_events(raw), wh.clean, "event_date")
    seen = Observation("rejected")
    rejected = rejected_events(raw).observe(
        seen,
        F.count_if(F.col("reason") == "missing_field").alias("missing_field"),
        F.count_if(F.col("reason") == "bad_timestamp").alias("bad_timestamp"),
    )
    # Rejected rows are few and spread over every scan task; gather them into few files.
    replace_table_files(rejected.hint("rebalance"), wh.quarantine)
    counts = {k: int(v) for k, v in seen.get.items()}
    log.info("cleaning rejected %s", counts)
    return counts


def day_parts(clean: DataFrame) -> int:
    """Groups to cut each day of a stored history into, so that a task can sort one."""
    busiest = clean.groupBy("event_date").count().agg(F.max("count")).first()[0] or 0
    return 1 + busiest // ROWS_PER_TASK


def sessionize_stage(
    spark: SparkSession,
    wh: Warehouse,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    first_event: str = ISOLATED,
    slice_seconds: int = HISTORY_SLICE_SECONDS,
) -> None:
    """Sessionize the whole stored clean history and export it by ``event_date_part``.

    Each visitor's rows lie together and in order in a date's files, which the staging table and the
    event fact take over as they copy them. The number of rows a day comes from the files' footers.
    """
    clean = wh.read_clean(spark)
    tagged = sessionize(clean, gap_seconds, first_event, slice_seconds, parts_per_day=day_parts(clean))
    export_sessionized(tagged, wh.export, compact=False)


def load_staging_stage(spark: SparkSession, wh: Warehouse) -> None:
    """Drop and recreate the typed staging table and overwrite it from the whole export."""
    export = wh.read_export(spark)
    if wh.catalog:
        wh.ensure_databases(spark)
        table = wh.table("staging", "sessionized_events")
        create_event_table(spark, table, STAGING_SCHEMA, wh.staging, "event_date")
        publish_events(export, table)
    else:
        replace_table_files(export.drop("event_date_part"), wh.staging, "event_date")


def write_fct_events(spark: SparkSession, wh: Warehouse, rows: DataFrame, replace: str, in_order: bool = False) -> None:
    """Write event-fact rows by date, each visitor's rows together within a date's files.

    ``replace="static"`` replaces the whole table, ``"dynamic"`` only the dates in ``rows``. Rows read
    from a table that has this layout are ``in_order``: they are copied without a shuffle.

    The range layout samples its input in a job of its own. An incremental run's rows (a
    lookback window, re-tagged against the whole history) are therefore kept on the executors
    for the write, so the sampling and the write do not both recompute them; a full rewrite is
    not kept, as it is as large as the history.
    """
    rows = rows.select(*FCT_EVENTS_SCHEMA.fieldNames())
    if in_order:
        _write_fct_events(spark, wh, rows, replace)
        return
    kept = None
    if replace == "dynamic":
        kept = rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_fct_events(spark, wh, clustered(rows, "event_date", ["visitor_id"]), replace)
    finally:
        if kept is not None:
            kept.unpersist()


def _write_fct_events(spark: SparkSession, wh: Warehouse, rows: DataFrame, replace: str) -> None:
    if wh.catalog:
        table = wh.table("marts", "fct_events")
        if replace == "static" or not spark.catalog.tableExists(table):
            wh.ensure_databases(spark)
            create_event_table(spark, table, FCT_EVENTS_SCHEMA, wh.fct_events, "event_date")
        insert_partitions(rows, table, replace=replace)
    elif replace == "static":
        replace_table_files(rows, wh.fct_events, "event_date")
    else:
        write_partitions(rows, wh.fct_events, "event_date")


def write_fct_sessions(spark: SparkSession, wh: Warehouse, staged: DataFrame) -> None:
    """Replace the whole session fact, partitioned by start date: no stale date survives."""
    rows = name_sessions(by_date(numbered_sessions(staged), "session_start_date"))
    if wh.catalog:
        wh.ensure_databases(spark)
        table = wh.table("marts", "fct_sessions")
        create_event_table(spark, table, FCT_SESSIONS_SCHEMA, wh.fct_sessions, "session_start_date")
        insert_partitions(rows, table, replace="static")
    else:
        replace_table_files(rows, wh.fct_sessions, "session_start_date")


def write_dim_users(spark: SparkSession, wh: Warehouse, staged: DataFrame, as_of) -> None:
    """Rebuild the whole visitor dimension."""
    rows = dim_users(staged, as_of)
    if wh.catalog:
        wh.ensure_databases(spark)
        table = wh.table("marts", "dim_users")
        create_event_table(spark, table, rows.schema, wh.dim_users, None)
        insert_partitions(rows, table, replace="static")
    else:
        replace_table_files(rows, wh.dim_users)


def table_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(table_name, rows) for those of the five batch tables that have been written, empty ones too."""
    readers = {
        "clean_events": wh.read_clean,
        "sessionized_events": wh.read_staging,
        "fct_events": wh.read_fct_events,
        "fct_sessions": wh.read_fct_sessions,
        "dim_users": wh.read_dim_users,
    }
    paths = {
        "clean_events": wh.clean,
        "sessionized_events": wh.staging,
        "fct_events": wh.fct_events,
        "fct_sessions": wh.fct_sessions,
        "dim_users": wh.dim_users,
    }
    parts = [
        readers[name](spark).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in TABLES
        if path_exists(spark, paths[name])
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_marts(
    spark: SparkSession,
    raw: DataFrame,
    wh: Warehouse,
    as_of: dt.datetime | str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    first_event: str = ISOLATED,
    stages: Sequence[str] = STAGES,
    slice_seconds: int = HISTORY_SLICE_SECONDS,
) -> DataFrame:
    """Raw log to marts in one application; returns (table_name, rows) of the written tables.

    Stages run in order, each reading what the previous one stored. ``stages`` runs a prefix or
    subset (for example to redo only the marts); every stage replaces its own output.
    """
    if "clean" in stages:
        clean_stage(raw, wh)
    rows = wh.read_clean(spark).count()  # from the files' footers
    with sized_shuffles(spark, rows):
        _build_from_clean(spark, wh, as_of, gap_seconds, first_event, stages, slice_seconds)
    return table_counts(spark, wh)


def _build_from_clean(spark: SparkSession, wh: Warehouse, as_of, gap_seconds, first_event, stages, slice_seconds) -> None:
    if "sessionize" in stages:
        sessionize_stage(spark, wh, gap_seconds, first_event, slice_seconds)
    if "load_staging" in stages:
        load_staging_stage(spark, wh)
    marts = [s for s in ("fct_events", "fct_sessions", "dim_users") if s in stages]
    staged = stage_events(wh.read_staging(spark)) if marts else None
    if "fct_events" in stages:
        write_fct_events(spark, wh, fct_events(staged), replace="static", in_order=True)
    if "fct_sessions" in stages:
        write_fct_sessions(spark, wh, staged)
    if "dim_users" in stages:
        # Every visitor has a session, and there are fewer of these than events.
        sessions = wh.read_fct_sessions(spark) if "fct_sessions" in stages else staged
        write_dim_users(spark, wh, sessions, as_of)


def stage_history(
    clean: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    first_event: str = ISOLATED,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    since=None,
    slices: DataFrame | None = None,
    parts_per_day: int = 0,
) -> DataFrame:
    """Clean events to staged (warehouse-named) sessionized rows, with no write in between.

    With ``since`` only rows dated on or after it are returned (tagged against all history).
    """
    tagged = sessionize(
        clean, gap_seconds, first_event, slice_seconds, since=since, slices=slices, parts_per_day=parts_per_day
    )
    if since is not None:
        tagged = tagged.where(F.col("event_date") >= F.lit(str(since)).cast("date"))
    return stage_events(tagged)


def with_visitors(rows: DataFrame, visitors: DataFrame, how: str = "left_semi", visitor: str = "visitorid") -> DataFrame:
    """Rows of the given visitors (``touched_visitors``), or with ``how="left_anti"`` of all others."""
    return rows.join(visitors, F.xxhash64(visitor) == F.col("_visitor_hash"), how)


def touched_visitors(delivered: DataFrame, window: DataFrame | None = None, broadcast_limit: int = BROADCAST_VISITORS) -> DataFrame:
    """Hashes of the visitors with delivered rows; with ``window`` only those that have rows there too.

    They choose whose history is sessionized again. Another visitor with the same hash is sessionized
    again as well, which changes nothing. Up to ``broadcast_limit`` hashes (counted first) go to every task;
    more are joined by a shuffle, without sorting the history.
    """
    hashes = F.xxhash64("visitorid").alias("_visitor_hash")
    touched = delivered.select(hashes).distinct()
    if window is not None:
        touched = touched.join(window.select(hashes).distinct(), "_visitor_hash", "left_semi")
    return F.broadcast(touched) if touched.count() <= broadcast_limit else touched.hint("shuffle_hash")


def restage_with_deliveries(
    staged_history: DataFrame,
    clean_history: DataFrame,
    delivered: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    first_event: str = ISOLATED,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    broadcast_limit: int = BROADCAST_VISITORS,
    since=None,
    slices: DataFrame | None = None,
    parts_per_day: int = 0,
) -> DataFrame:
    """Staged rows of ``clean_history`` plus ``delivered``, re-tagging only touched visitors.

    A visitor without delivered rows has the same history, hence the same session tags, as in
    ``staged_history`` (the staged form of ``clean_history``); only visitors with delivered rows
    are sessionized again, over their whole history. The result equals restaging everything.
    A filter on ``event_date`` applied to the result reaches the untouched side's scan, so a
    lookback run reads only its window's date folders of the stored history.

    With ``since`` (a date) only rows dated on or after it are returned: the stored side is
    pruned to those date folders and the re-tagged side tags only those rows. With ``slices`` too,
    the stored slice summary of ``clean_history``, no older event is read on either side. Visitors
    without rows since then are left out.

    With ``parts_per_day`` the rows can be written by date as they come (see ``sessionize``), if those of
    ``staged_history`` can.
    """
    delivered = delivered.select(*clean_history.columns)
    history = clean_history.unionByName(delivered)
    window = None if since is None else history.where(F.col("event_date") >= F.lit(str(since)).cast("date"))
    touched = touched_visitors(delivered, window, broadcast_limit)
    untouched = with_visitors(staged_history, touched, "left_anti", "visitor_id")
    if slices is not None:
        delivered = with_visitors(delivered, touched)
        slices = merge_slices(with_visitors(slices, touched).unionByName(slice_summary(delivered, slice_seconds)))
    retagged = stage_history(
        with_visitors(history, touched), gap_seconds, first_event, slice_seconds, since, slices, parts_per_day
    )
    if since is not None:
        untouched = untouched.where(F.col("event_date") >= F.lit(str(since)).cast("date"))
    return untouched.select(*retagged.columns).unionByName(retagged)


def store_slices(
    spark: SparkSession, clean_history: DataFrame, path: str, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Store the slice summary of a history, for runs that then need none of its events."""
    with sized_shuffles(spark, clean_history.count()):
        replace_table_files(slice_summary(clean_history, slice_seconds), path)
    return read_slices(spark, path)


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """A stored slice summary."""
    return spark.read.schema("visitorid string, _slice bigint, _first_ts bigint, _last_ts bigint").parquet(path)


def refresh_fct_events(
    spark: SparkSession,
    staged: DataFrame,
    wh: Warehouse,
    as_of: dt.date | str | None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
    complete: bool = True,
    in_order: bool = False,
) -> None:
    """One incremental run of the event fact.

    The first run (no table yet), a ``full_refresh`` or ``as_of=None`` writes every date of
    ``staged``; otherwise only dates on or after ``as_of`` minus ``lookback_days`` are replaced
    and older dates keep what earlier runs wrote. Session ids are ordinals over a visitor's whole
    history, so ``staged`` must be tagged against all of it. With ``complete=False`` it holds only
    the window's rows: such a run never writes the whole table, and fails if there is none.
    ``in_order`` says that ``staged`` is read from a table laid out like the fact (``write_fct_events``).
    """
    exists = (
        spark.catalog.tableExists(wh.table("marts", "fct_events"))
        if wh.catalog
        else path_exists(spark, wh.fct_events)
    )
    rows = fct_events(staged)
    if full_refresh or as_of is None or not exists:
        if not complete:
            raise ValueError("rows of a lookback window can't replace the whole event fact")
        write_fct_events(spark, wh, rows, replace="static", in_order=in_order)
    else:
        write_fct_events(spark, wh, recent_events(rows, as_of, lookback_days), replace="dynamic")


def refresh_fct_sessions(spark: SparkSession, staged: DataFrame, wh: Warehouse) -> None:
    """Rebuild the session fact from the complete staged history, replacing the whole table."""
    write_fct_sessions(spark, wh, staged)
