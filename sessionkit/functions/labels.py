"""The fixed label tables: dashboard names of event types and funnel stage labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import EVENT_LABELS, FUNNEL_STAGES


def event_type_lookup(
    spark: SparkSession, labels: tuple[tuple[str, str], ...] = EVENT_LABELS
) -> DataFrame:
    """Literal table (event_type, display_name) of the known event types.

    It is a local relation of three rows, so joins against it broadcast without a size check.
    """
    return spark.createDataFrame(list(labels), "event_type string, display_name string")


def funnel_stage(event_type: Column, stages: tuple[tuple[str, str], ...] = FUNNEL_STAGES) -> Column:
    """Sortable stage label of a known event type, NULL for any other type."""
    expr = None
    for event, stage in stages:
        expr = (F.when if expr is None else expr.when)(event_type == event, F.lit(stage))
    return expr
