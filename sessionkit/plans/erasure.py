"""Erasing visitors from every stored table, and keeping them out of later rebuilds.

The ids go into a list beside the tables first; cleaning leaves out whoever is on it, so a rebuild from
the raw log brings nobody back. Each table is then rewritten only on the dates that hold a row of an
erased visitor. The dates' remaining rows are written beside the table before they replace anything: a
run that stops can be started again, and never reads a folder that it was replacing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.plans.warehouse import Warehouse
from sessionkit.sources.files import path_exists, replace_table_files, write_partitions


@dataclass(frozen=True)
class StoredTable:
    """A table with visitors: its folder, its rows, the visitor column and the partition column, if any."""

    name: str
    path: str
    rows: DataFrame
    visitor: str
    part: str | None


def stored_tables(spark: SparkSession, wh: Warehouse) -> list[StoredTable]:
    """Every table of the batch that holds visitor ids, in the order they are written."""
    return [
        StoredTable("clean_events", wh.clean, wh.read_clean(spark), "visitorid", "event_date"),
        StoredTable("quarantined_events", wh.quarantine, wh.read_quarantine(spark), "visitorid", None),
        StoredTable("sessionized_export", wh.export, wh.read_export(spark), "visitorid", "event_date_part"),
        StoredTable("sessionized_events", wh.staging, wh.read_staging(spark), "visitorid", "event_date"),
        StoredTable("fct_events", wh.fct_events, wh.read_fct_events(spark), "visitor_id", "event_date"),
        StoredTable("fct_sessions", wh.fct_sessions, wh.read_fct_sessions(spark), "visitor_id", "session_start_date"),
        StoredTable("dim_users", wh.dim_users, wh.read_dim_users(spark), "visitor_id", None),
    ]


def distinct_ids(erased: DataFrame, visitor: str = "visitorid") -> DataFrame:
    """Each erased id once, for joins with tables of any size.

    The ids may be too many to broadcast. Each task then keeps its part of them in memory, so that a
    table's rows needn't be sorted to find them.
    """
    return erased.select(F.col("visitorid").alias(visitor)).distinct().hint("shuffle_hash")


def erase_from(spark: SparkSession, table: StoredTable, erased: DataFrame, beside: str) -> tuple[int, int]:
    """Remove the rows of ``erased`` (visitorid) from one table; (rows removed, rows left).

    Ids are compared as exact text, and rows without one stay. ``beside`` is the folder for the rows that
    replace the affected dates. If it is complete already, an earlier try stopped later on: then these
    rows replace the dates once more.
    """
    part = F.col(table.part) if table.part else F.lit(None).cast("date")
    if not path_exists(spark, f"{beside}/rows/_SUCCESS"):
        gone = distinct_ids(erased, table.visitor)
        hit = table.rows.join(gone, table.visitor, "left_semi").groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
        hit.coalesce(1).write.mode("overwrite").parquet(f"{beside}/dates")  # a row per affected date
        days = [r.part for r in spark.read.schema("part date, n bigint").parquet(f"{beside}/dates").collect()]
        kept = table.rows.where(part.isin(days)) if table.part else table.rows.where(F.lit(bool(days)))
        kept.join(gone, table.visitor, "left_anti").write.mode("overwrite").parquet(f"{beside}/rows")
    hit = spark.read.schema("part date, n bigint").parquet(f"{beside}/dates").collect()
    rows = spark.read.schema(table.rows.schema).parquet(f"{beside}/rows")
    if hit and table.part:
        write_partitions(rows, table.path, table.part, compact=True)
        left = {r[0] for r in rows.select(table.part).distinct().collect()}
        for day in {r.part for r in hit} - left:  # nobody else was there that day
            rows.drop(table.part).limit(0).write.mode("overwrite").parquet(f"{table.path}/{table.part}={day}")
    elif hit:
        replace_table_files(rows, table.path)
    # No second copy of the other visitors' rows stays behind; without dates it can't replace anything.
    spark.createDataFrame([], "part date, n bigint").write.mode("overwrite").parquet(f"{beside}/dates")
    rows.limit(0).write.mode("overwrite").parquet(f"{beside}/rows")
    spark.catalog.refreshByPath(table.path)
    return sum(r.n for r in hit), spark.read.schema(table.rows.schema).parquet(table.path).count()


def erase_visitors(spark: SparkSession, wh: Warehouse, visitors: DataFrame, run_dir: str) -> DataFrame:
    """Erase the ids in ``visitors`` (visitorid) from all tables; (table_name, rows_removed, rows_left).

    ``run_dir`` is a new folder in shared storage, or that of a run that stopped. ``visitors`` may be read
    from the tables themselves: it is stored before anything is removed. Erasing again removes nothing.
    """
    visitors.select(F.col("visitorid").cast("string")).dropna().distinct().write.mode("append").parquet(wh.erased)
    erased = spark.read.schema("visitorid string").parquet(wh.erased)
    counts = [(t.name, *erase_from(spark, t, erased, f"{run_dir}/{t.name}")) for t in stored_tables(spark, wh)]
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_left bigint")


def without_erased(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Raw rows but those of visitors on the warehouse's list of erased ids."""
    spark = raw.sparkSession
    if not path_exists(spark, wh.erased):
        return raw
    erased = spark.read.schema("visitorid string").parquet(wh.erased)
    return raw.join(distinct_ids(erased), "visitorid", "left_anti").select(*raw.columns)
