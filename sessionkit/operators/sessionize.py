"""Cutting each visitor's events into sessions at inactivity gaps.

Rule, per visitor (exact id text), events ordered by time, then event, item and transaction
(NULLs first):

* ``event_ts`` is the event time in whole epoch seconds, rounded down;
* ``prev_event_ts`` is the previous event's ``event_ts``, NULL on the visitor's first event;
* ``new_session`` is 1 when ``event_ts - prev_event_ts`` exceeds the gap, else 0;
* ``session_number`` sums ``new_session`` over the visitor's events at or before this event's
  time (simultaneous events included);
* ``session_id`` is ``<visitor>_<session_number>``, or the bare visitor when the number is NULL.

Two first-event rules exist. ``isolated`` leaves ``new_session`` NULL on the first event, so a
visitor's first event is a session of its own (id ``<visitor>``) unless another event shares its
time. ``merged`` is the textbook rule: the first event has ``new_session`` 0 and opens session 0.

Plan. A window over all of one visitor's events puts that visitor in one task; a crawler holding
a large share of the log would then be one enormous straggler. Events are therefore split into
(visitor, time slice) groups, with slices no wider than the gap, so a session can only start on
a slice's first event. A per-slice summary (first and last second, a map-side combined hash
aggregate) is ordered per visitor to carry the previous slice's last event and the running
session count across slices. The summary has at most one row per visitor and slice, so a visitor's summary is bounded by the
history's length, not by its event count. Its rows are stacked onto the events, where each comes
first in its slice: one shuffle and one sort then give every event its tags. The result equals
the single-window definition exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.config import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_SECONDS
from sessionkit.functions.columns import whole_seconds

ISOLATED = "isolated"
MERGED = "merged"
MODES = (ISOLATED, MERGED)

SESSIONIZED_COLUMNS = (
    "visitorid",
    "event",
    "itemid",
    "transactionid",
    "event_time",
    "event_ts",
    "prev_event_ts",
    "new_session",
    "session_number",
    "session_id",
    "event_date",
)

_TIE_ORDER = ("event_time", "event", "itemid", "transactionid")


def _gap_flag(ts: Column, prev: Column, gap: int) -> Column:
    return ((ts - prev) > F.lit(gap)).cast("long")


def _since_seconds(since) -> int:
    """Epoch seconds of the start (UTC) of a date given as a date or 'YYYY-MM-DD' text."""
    day = since if isinstance(since, dt.date) else dt.date.fromisoformat(str(since)[:10])
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def slice_summary(clean: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS, visitor: str = "visitorid") -> DataFrame:
    """First and last event second of each visitor's time slices, all that later rows need to know of them.

    It can be stored: summaries of two sets of rows are merged by ``merge_slices``.
    """
    ts = whole_seconds(F.col("event_time"))
    slices = F.floor(ts / F.lit(slice_seconds)).cast("long").alias("_slice")
    seconds = clean.select(visitor, slices, ts.alias("_ts"))
    return seconds.groupBy(visitor, "_slice").agg(F.min("_ts").alias("_first_ts"), F.max("_ts").alias("_last_ts"))


def merge_slices(summaries: DataFrame, visitor: str = "visitorid") -> DataFrame:
    """One row per visitor and slice from the summaries of several sets of rows.

    A visitor's slices meet in one task, where they are then put in order without another shuffle.
    """
    return summaries.repartition(visitor).groupBy(visitor, "_slice").agg(F.min("_first_ts").alias("_first_ts"), F.max("_last_ts").alias("_last_ts"))


def _tag_columns(
    df: DataFrame,
    gaps: Sequence[int],
    visitor: str,
    slice_seconds: int,
    since=None,
    slices: DataFrame | None = None,
    parts_per_day: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Per-row ingredients of the session tags for each gap (suffix ``_<gap>``).

    Slices are never wider than the smallest gap, so two events of one slice are always less
    than a gap apart: a session can only start on the first event of a slice. The per-slice
    summary therefore needs just the first and last second of the slice, a hash aggregate that
    combines map-side, and the row pass needs only the in-slice predecessor.

    Output columns, besides the input: ``event_ts``, ``prev_event_ts``, ``_alone`` (the row is
    its visitor's earliest and no other row shares its time) and per gap ``_flag_<g>`` (NULL only
    on the visitor's first row) and ``_num_<g>`` (running count of session starts, never NULL).
    """
    width = max(1, min([int(slice_seconds), *[int(g) for g in gaps]]))
    if slices is not None and width != slice_seconds:
        raise ValueError(f"stored slices of {slice_seconds} s are wider than the gap")
    slice_col = "_slice"
    df = df.drop("event_ts")
    slice_of_row = F.floor(whole_seconds(F.col("event_time")) / F.lit(width)).cast("long")

    # Slice summary: first and last second, then carried across the visitor's slices in order.
    summary = slice_summary(df, width, visitor) if slices is None else slices
    by_slice = Window.partitionBy(visitor).orderBy(slice_col)
    upto = by_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("event_ts", F.lag("_last_ts").over(by_slice))
    starts = {g: F.coalesce(_gap_flag(F.col("_first_ts"), F.col("event_ts"), g), F.lit(0)) for g in gaps}
    summary = summary.select("*", *[start.alias(f"_num_{g}") for g, start in starts.items()])
    counts = [F.sum(f"_num_{g}").over(upto).alias(f"_num_{g}") for g in gaps]
    before = summary.select(visitor, slice_col, "event_ts", *counts)

    # A row's tags depend only on its own slice and what came before that, so with ``since`` only
    # slices reaching that date are tagged.
    df = df.where(F.col(visitor).isNotNull() & F.col("event_time").isNotNull())
    if since is not None:
        first_slice = _since_seconds(since) // width
        df = df.where(slice_of_row >= F.lit(first_slice))
        before = before.where(F.col(slice_col) >= F.lit(first_slice))
        if "event_date" in df.columns:  # the partition column: older date folders are then not read
            first_day = dt.datetime.fromtimestamp(first_slice * width, dt.timezone.utc).date()
            df = df.where(F.col("event_date") >= F.lit(first_day))

    # The row that stands for the time before a slice has no event time, so it comes first. What follows
    # from an event's time is computed after the shuffle, so that it needn't be moved.
    both = df.unionByName(before, allowMissingColumns=True)
    slice_of_row = F.coalesce(F.col(slice_col), slice_of_row)
    keys = {visitor: F.col(visitor), slice_col: slice_of_row}
    if parts_per_day:
        day = F.floor(slice_of_row * F.lit(width) / F.lit(86_400))
        keys = {"_day": day, "_part": F.pmod(F.hash(visitor), F.lit(parts_per_day)), **keys}
    dealt_by = list(keys.values())[:2]
    seconds = F.coalesce(F.col("event_ts"), whole_seconds(F.col("event_time"))).alias("event_ts")
    numbers = [f"_num_{g}" for g in gaps]
    by = list(keys)
    both = (both.repartition(tasks, *dealt_by) if tasks else both.repartition(*dealt_by)).select(
        *[c for c in df.columns if c != visitor], seconds, *numbers, *[key.alias(name) for name, key in keys.items()]
    )
    rows_w = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in _TIE_ORDER])
    so_far = rows_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = both.select(
        *df.columns,
        "event_ts",
        F.lag("event_ts").over(rows_w).alias("prev_event_ts"),
        F.lead("event_time").over(rows_w).alias("_next_time"),
        *[F.first(f"_num_{g}").over(so_far).alias(f"_num_{g}") for g in gaps],
    ).where(F.col("event_time").isNotNull())
    alone = F.col("prev_event_ts").isNull() & ~F.col("_next_time").eqNullSafe(F.col("event_time"))
    flags = [_gap_flag(F.col("event_ts"), F.col("prev_event_ts"), g).alias(f"_flag_{g}") for g in gaps]
    return tagged.select("*", alone.alias("_alone"), *flags)


def session_id(visitor: Column, number: Column) -> Column:
    """``<visitor>_<number>``, or the bare visitor when the number is NULL."""
    return F.concat_ws("_", visitor, number.cast("string"))


def flag_session_start(df: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``new_session``: 1 when ``event_ts - prev_event_ts`` exceeds the gap, 0 otherwise, NULL
    when there is no previous event (the comparison is strict and in whole seconds)."""
    return df.withColumn("new_session", _gap_flag(F.col("event_ts"), F.col("prev_event_ts"), gap_seconds))


def assign_session_id(df: DataFrame, visitor: str = "visitorid") -> DataFrame:
    """``session_id``: ``<visitor>_<session_number>``, or the bare visitor when the number is NULL."""
    return df.withColumn("session_id", session_id(F.col(visitor), F.col("session_number")))


def _mode_tags(gap: int, mode: str) -> tuple[Column, Column]:
    """(new_session, session_number) of one gap under one first-event rule."""
    flag, num = F.col(f"_flag_{gap}"), F.col(f"_num_{gap}")
    if mode == ISOLATED:
        return flag, F.when(~F.col("_alone"), num)
    if mode == MERGED:
        return F.coalesce(flag, F.lit(0)), num
    raise ValueError(f"unknown first-event rule {mode!r}; use one of {MODES}")


def sessionize(
    clean: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    first_event: str = ISOLATED,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    visitor: str = "visitorid",
    since=None,
    slices: DataFrame | None = None,
    parts_per_day: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Tag every clean event with its session; one output row per input row, repeats kept.

    Output columns: the eleven sessionized columns (see the module docstring), in order.
    Sessions may cross midnight and have no maximum length.

    ``since`` (a date) restricts the output to the time slices that reach that date, a superset
    of the rows dated on or after it, still tagged against the whole history. Only the small
    per-slice summary then reads earlier rows, which is what an incremental run over a lookback
    window needs. With ``slices``, the summary of the whole history (see ``slice_summary``, same
    ``slice_seconds``), no earlier rows are read at all.

    With ``parts_per_day`` each day's rows leave in that many groups, every visitor's rows together
    and in order, so that a write by date needs no further shuffle. A group must fit one task.
    ``tasks`` is the number of tasks that sort the events, by default the session's for any shuffle.
    """
    tagged = _tag_columns(clean, [gap_seconds], visitor, slice_seconds, since, slices, parts_per_day, tasks)
    new_session, number = _mode_tags(gap_seconds, first_event)
    out = tagged.withColumn("new_session", new_session).withColumn("session_number", number)
    return assign_session_id(out, visitor).select(*SESSIONIZED_COLUMNS)


def previous_event(clean: DataFrame, visitor: str = "visitorid") -> DataFrame:
    """``event_ts`` and the visitor's ``prev_event_ts`` (NULL on the first event).

    The running session count over a visitor's history (the session number) has no separate
    function: ``sessionize`` computes it from the per-slice summary, which keeps a very active
    visitor off a single task.
    """
    return sessionize(clean, visitor=visitor).select(
        *clean.columns, "event_ts", "prev_event_ts"
    )


def session_ids_by_gap(
    clean: DataFrame,
    gaps: Sequence[int],
    modes: Sequence[str] = MODES,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    visitor: str = "visitorid",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows (gap_seconds, mode, session_id, *keep) for every clean row under every gap and rule.

    All gaps and rules share one shuffle and one sort: only the gap comparison differs.
    """
    gaps = list(dict.fromkeys(int(g) for g in gaps))
    tagged = _tag_columns(clean, gaps, visitor, slice_seconds)
    variants = []
    for g in gaps:
        for m in modes:
            _, number = _mode_tags(g, m)
            variants.append(
                F.struct(
                    F.lit(g).cast("long").alias("gap_seconds"),
                    F.lit(m).alias("mode"),
                    session_id(F.col(visitor), number).alias("session_id"),
                    *[F.col(c) for c in keep],
                )
            )
    return tagged.select(F.inline(F.array(*variants)))


def session_counts_by_gap(
    clean: DataFrame, gaps: Sequence[int], slice_seconds: int = DEFAULT_SLICE_SECONDS, visitor: str = "visitorid"
) -> DataFrame:
    """(gap_seconds, mode, sessions, one_event_sessions) for every gap and rule, without any event too.

    A slice's events share their session but for a visitor's first event, so slices with their number of
    rows are counted instead of events. A session id moves once with its rows under all gaps and rules;
    ids are compared as text, since two visitors may share one.
    """
    gaps = list(dict.fromkeys(int(g) for g in gaps))
    width = max(1, min([int(slice_seconds), *gaps]))
    slice_of_row = F.floor(whole_seconds(F.col("event_time")) / F.lit(width)).cast("long")
    rows = clean.where(F.col(visitor).isNotNull() & F.col("event_time").isNotNull()).select(visitor, "event_time")
    rows = rows.repartition(F.col(visitor), slice_of_row).select("*", slice_of_row.alias("_slice"))
    moments = rows.groupBy(visitor, "_slice", "event_time").agg(F.count(F.lit(1)).alias("n"))
    slices = moments.groupBy(visitor, "_slice").agg(
        whole_seconds(F.min("event_time")).alias("first_ts"),
        whole_seconds(F.max("event_time")).alias("last_ts"),
        F.min_by("n", "event_time").alias("at_first"),
        F.sum("n").alias("n"),
    )
    by_slice = Window.partitionBy(visitor).orderBy("_slice")
    upto = by_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("before", F.lag("last_ts").over(by_slice))
    starts = [F.coalesce(_gap_flag(F.col("first_ts"), F.col("before"), g), F.lit(0)).alias(f"start_{g}") for g in gaps]
    alone = (F.col("before").isNull() & (F.col("at_first") == 1)).cast("long").alias("alone")
    slices = slices.select(visitor, "_slice", "n", alone, *starts)
    numbers = [F.sum(f"start_{g}").over(upto).alias(f"number_{g}") for g in gaps]
    slices = slices.select(visitor, "n", "alone", *numbers)

    # Rows of each session number; a first event that is a session of its own has none, whatever the gap.
    def part(number: Column, gap: int, merged: Column, isolated: Column) -> Column:
        return F.struct(number.alias("number"), F.lit(gap).alias("gap"), merged.alias(MERGED), isolated.alias(ISOLATED))

    parts = [part(F.col(f"number_{g}"), g, F.col("n"), F.col("n") - F.col("alone")) for g in gaps]
    parts.append(part(F.lit(None).cast("long"), -1, F.lit(0).cast("long"), F.col("alone")))
    sessions = slices.select(visitor, F.inline(F.array(*parts))).where(F.col(MERGED) + F.col(ISOLATED) > 0)
    variants = [(g, m) for g in gaps for m in MODES]
    rows_of = [F.sum(F.when(F.col("gap").isin(g, -1), F.col(m)).otherwise(0)).alias(f"{m}_{g}") for g, m in variants]
    sessions = sessions.groupBy(visitor, "number").agg(*rows_of)
    same_id = sessions.groupBy(session_id(F.col(visitor), F.col("number")).alias("session_id"))
    counted = same_id.agg(*[F.sum(f"{m}_{g}").alias(f"{m}_{g}") for g, m in variants]).agg(
        *[F.count_if(F.col(f"{m}_{g}") > 0).alias(f"sessions_{m}_{g}") for g, m in variants],
        *[F.count_if(F.col(f"{m}_{g}") == 1).alias(f"single_{m}_{g}") for g, m in variants],
    )
    result = [
        F.struct(
            F.lit(g).cast("long").alias("gap_seconds"),
            F.lit(m).alias("mode"),
            F.col(f"sessions_{m}_{g}").alias("sessions"),
            F.col(f"single_{m}_{g}").alias("one_event_sessions"),
        )
        for g, m in variants
    ]
    return counted.select(F.inline(F.array(*result)))
