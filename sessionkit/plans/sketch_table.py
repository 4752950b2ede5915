"""Stored daily sketches of visitors: a new day is added without reading the events of earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.operators.activity import daily_visitor_sketches
from sessionkit.sources.files import path_exists, write_partitions

SKETCH_DDL = "visitors binary, event_date date"


def refresh_sketches(staged: DataFrame, path: str, dates: Sequence | None = None) -> None:
    """Replace the sketches of ``dates`` (default: of all dates in ``staged``); the others stay."""
    if dates is not None:
        staged = staged.where(F.col("event_date").isin(list(dates)))
    write_partitions(daily_visitor_sketches(staged), path, compact=True)


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """(visitors, event_date) of every stored day."""
    return spark.read.schema(SKETCH_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SKETCH_DDL)
