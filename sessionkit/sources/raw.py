"""Scans of the raw interaction log and of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import RAW_COLUMNS, REQUIRED_RAW_COLUMNS


def require_columns(df: DataFrame, required=REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Fail fast when a required column is missing from the input."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"raw events lack required columns: {', '.join(missing)}")
    return df


def read_raw_events(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Raw log with every column as a string, bound by header name, not by position.

    CSV is read with its header and no type inference, so a file whose columns come in another
    order still binds correctly. Parquet input is cast to strings the same way. Missing optional
    columns (item, transaction) are added as NULL; a missing required column is an error.
    """
    if fmt == "csv":
        df = spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False)
    else:
        df = spark.read.format(fmt).load(path)
    require_columns(df)
    cols = [
        (F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
        for c in RAW_COLUMNS
    ]
    extra = [c for c in df.columns if c not in RAW_COLUMNS]
    return df.select(*cols, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
