"""Day-partitioned Parquet folders: writes that replace only the dates they carry, and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionkit.session import session_conf

# A task keeps the files of this many dates open before it sorts its rows by date: a sort of a whole
# scan's rows doesn't fit in memory. Zstandard, timestamps of eight bytes, and differences instead of
# dictionaries (rows are mostly in order of visitors and times) keep the files small.
TABLE_WRITES = {
    "spark.sql.maxConcurrentOutputFileWriters": "400",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def by_date(df: DataFrame, by: str = "event_date") -> DataFrame:
    """Gather each date's rows into few tasks before a partitioned write.

    Rows that come out of a shuffle on another key hold every date in every task, which would
    write one small file per task and date. The rebalance hint lets adaptive execution group the
    rows by date, splitting a large date and packing small ones, so each date is written as a
    few files of a reasonable size.
    """
    return df.hint("rebalance", by)


def write_partitions(df: DataFrame, path: str, by: str = "event_date", compact: bool = False) -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions present in ``df``.

    Other dates under ``path`` stay as they are. The per-write option is used, so the session's
    own overwrite mode does not matter. ``compact`` groups rows by date first (see ``by_date``).
    """
    if compact:
        df = by_date(df, by)
    with session_conf(df.sparkSession, TABLE_WRITES):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def replace_table_files(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write ``df`` as the whole content of ``path``: partitions it lacks are gone afterwards."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(by)
    with session_conf(df.sparkSession, TABLE_WRITES):
        writer.parquet(path)


def export_sessionized(df: DataFrame, path: str, compact: bool = True) -> None:
    """Write sessionized events partitioned by ``event_date_part``, a copy of ``event_date``.

    ``event_date`` stays inside the files for readers that ignore folder names; only the dates
    present in ``df`` are replaced. Rows that are grouped by date already need no ``compact``.
    """
    write_partitions(
        df.withColumn("event_date_part", F.col("event_date")), path, "event_date_part", compact=compact
    )


def clustered(df: DataFrame, by: str, cluster_by=("visitor_id",), split_by: str = "event_time") -> DataFrame:
    """Rows of one date and visitor together, in few files per date.

    Range partitioning on (date, visitor, time) gives each task a contiguous slice of dates and
    visitors, so a date is written as a handful of files instead of one per task, and sorting
    within the task keeps each visitor's rows together. The time key lets the range bounds split
    even one very active visitor's day across tasks.
    """
    keys = [by, *cluster_by, split_by]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, by: str = "event_date", cluster_by=("visitor_id",)) -> None:
    """Write by date with each visitor's rows kept together inside a date's files."""
    write_partitions(clustered(df, by, cluster_by), path, by)


def read_events(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan partitioned Parquet, recovering the partition column from folder names.

    With ``schema`` the partition column gets its declared type instead of an inferred one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, empty tables included; a store that can't be asked raises an error."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def list_partitions(spark: SparkSession, path: str, by: str = "event_date_part") -> DataFrame:
    """Distinct non-NULL dates stored under ``path`` (one column, ``by``), taken from the folder names.

    No data file is opened. An empty or missing table has none.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = []
    if path_exists(spark, path):
        store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in store.listStatus(folder) if status.isDirectory()]
    prefix = f"{by}="
    dates = [(n[len(prefix):],) for n in names if n.startswith(prefix) and "__HIVE_DEFAULT_PARTITION__" not in n]
    return spark.createDataFrame(dates, f"{by} string").select(F.col(by).cast("date").alias(by))
