"""Streaming scans of the raw log and of deliveries, with the raw schema declared up front."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

RAW_SCHEMA = "timestamp string, visitorid string, event string, itemid string, transactionid string"
DROPS_SCHEMA = RAW_SCHEMA + ", drop_seq bigint"


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder (or a glob); a single ``.parquet`` file is turned into a glob
    that matches only itself, so the stream can start from one table file as well.
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows as a stream of Parquet files under ``path`` (a folder, a glob or one file)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def drops_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a stream; each file holds whole deliveries."""
    reader = spark.readStream.schema(DROPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
