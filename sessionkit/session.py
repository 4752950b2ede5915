"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from sessionkit.config import ROWS_PER_TASK


def use_utc(spark: SparkSession) -> None:
    """All dates in this package are UTC calendar dates; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables that jobs write for later stages live below it, so every executor can read them and a
    lost executor loses nothing. A machine-local temporary folder would not survive that.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/sessionkit/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Number of shuffle partitions for ``rows``: the session's own, or more if tasks would get too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def sized_shuffles(spark: SparkSession, rows: int) -> contextlib.AbstractContextManager:
    """Shuffles of a block fit ``rows``, so that sorts and groups stay in memory however long the history is."""
    return session_conf(spark, {"spark.sql.shuffle.partitions": str(tasks_for(spark, rows))})


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session options for the duration of a block, then restore them."""
    previous = {}
    for name, value in settings.items():
        previous[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
