"""Joining each row to the nearest earlier (or later) row of another table with the same keys.

One window over all rows of a key would put a very active visitor in one task. Rows are therefore grouped
by key and day: a window finds the match within the day, and a summary with one row per key and day
carries the last match of earlier days along. A key's summary is bounded by the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def nearest(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, name: str, later: bool = False) -> DataFrame:
    """``left`` with ``name``: the row of ``right`` nearest before it in time, as a struct, or NULL.

    Matches are strictly earlier than ``time`` (strictly later with ``later``) and agree in all ``by``
    columns; a NULL there matches nothing. Among rows at the same time the one with the greatest
    values (smallest with ``later``), in column order, is taken, so repeated rows don't matter.
    """
    sign = -1 if later else 1
    values = F.struct(time, *[c for c in right.columns if c not in (time, *by)])
    best = F.min("_hit") if later else F.max("_hit")
    moment = (F.unix_micros(F.col(time)) * sign).alias("_at")
    hits = right.dropna(subset=list(by)).select(*by, moment, values.alias("_hit")).groupBy(*by, "_at").agg(best.alias("_hit"))
    rows = left.select(*by, moment, F.struct(*left.columns).alias("_row"))
    # At equal times the rows to be matched come first, so that they don't see those hits.
    both = rows.withColumn("_hit", F.lit(None).cast(hits.schema["_hit"].dataType)).unionByName(hits, allowMissingColumns=True)
    both = both.withColumn("_day", F.floor(F.col("_at") / DAY_MICROS)).withColumn("_second", F.col("_row").isNull())
    in_day = Window.partitionBy(*by, "_day").orderBy("_at", "_second").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_found", F.last("_hit", ignorenulls=True).over(in_day)).where("_row IS NOT NULL")
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*by, "_day").agg(F.max_by("_hit", F.when(F.col("_second"), F.col("_at"))).alias("_latest"))
    carried = days.select(*by, "_day", F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"))
    joined = found.join(carried, [*by, "_day"], "left")
    return joined.select("_row.*", F.coalesce("_found", "_carried").alias(name))
