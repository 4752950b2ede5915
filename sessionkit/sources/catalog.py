"""Catalog tables over Parquet folders in the shared warehouse.

Tables are external (their data lives at an explicit location in the shared warehouse folder), so
dropping a table never deletes data and every executor reads the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionkit.session import session_conf
from sessionkit.sources.files import TABLE_WRITES


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog namespace whose default location is in the shared warehouse."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_event_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partitioned_by: str | None = "event_date",
) -> None:
    """Drop and recreate a typed Parquet table at ``location``.

    The location must be new or empty: the table starts with no rows. Parquet tables cannot be
    created with CREATE OR REPLACE, hence the drop first.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partition = f"PARTITIONED BY (`{partitioned_by}`)" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet {partition} LOCATION '{location}'"
    )


def insert_partitions(df: DataFrame, table: str, replace: str = "dynamic") -> None:
    """Insert ``df`` into ``table``, binding columns by name.

    ``replace="dynamic"`` replaces only the partitions present in ``df``; ``"static"`` replaces
    the whole table. ``insertInto`` ignores the per-write overwrite option and binds columns by
    position, so the session setting is switched for the write and the columns are reordered to
    the table's order first.
    """
    spark = df.sparkSession
    target = spark.table(table)
    ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
    with session_conf(spark, {**TABLE_WRITES, "spark.sql.sources.partitionOverwriteMode": replace}):
        ordered.write.insertInto(table, overwrite=True)


def publish_events(df: DataFrame, table: str, drop=("event_date_part",)) -> None:
    """Overwrite the whole staging table from the sessionized export, dropping helper columns."""
    insert_partitions(df.drop(*drop), table, replace="static")


def load_partitions(
    spark: SparkSession,
    export: DataFrame,
    table: str,
    dates: list | None = None,
    by: str = "event_date",
    part_col: str = "event_date_part",
) -> DataFrame:
    """Load the export's requested dates into ``table`` in one write; other dates keep their rows.

    ``dates`` defaults to every date in the export. The scan is pruned to the requested folders
    and all of them are written by one dynamic overwrite, never one write per date. Returns the
    rows written per date (``event_date``, ``rows``), computed from the table after the write.
    An empty selection writes nothing.
    """
    selected = export if dates is None else export.where(F.col(part_col).isin(list(dates)))
    selected = selected.drop(part_col)
    if selected.isEmpty():
        return spark.createDataFrame([], f"{by} date, rows bigint")
    insert_partitions(selected, table, replace="dynamic")
    loaded = selected.select(by).distinct()
    return (
        spark.table(table)
        .join(loaded, by, "left_semi")
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def audit_load(spark: SparkSession, table: str) -> DataFrame:
    """One row holding the table's row count after a load."""
    return spark.table(table).agg(F.count(F.lit(1)).alias("table_rows"))


def materialize_table(df: DataFrame, name: str, location: str, partitioned_by: str | None = None) -> None:
    """Rebuild a whole table from ``df`` at a fresh ``location``."""
    create_event_table(df.sparkSession, name, df.schema, location, partitioned_by)
    insert_partitions(df, name, replace="static")
