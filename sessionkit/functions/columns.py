"""Scalar column expressions. All are Spark built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionkit.config import MAX_EPOCH_MILLIS, MIN_EPOCH_MILLIS

# Optionally signed base-10 digits, nothing else (no spaces, line ends, points, exponents or letters).
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def epoch_millis(text: Column) -> Column:
    """Epoch milliseconds from integer text, or NULL when the text is not a usable time.

    Only plain integer text within years 1 to 9999 is accepted. A bare ``try_cast`` is not
    enough: Spark's cast trims spaces and drops a fractional part, and would overflow on years
    beyond 9999 when turned into a timestamp.
    """
    millis = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))
    return F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)


def is_epoch_millis_text(text: Column) -> Column:
    """True when ``epoch_millis`` accepts the text."""
    return epoch_millis(text).isNotNull()


def millis_to_time(millis: Column) -> Column:
    """The UTC instant of epoch milliseconds, at millisecond precision."""
    return F.timestamp_millis(millis)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(ts)


def event_date_of(ts: Column) -> Column:
    """Partition date of an event."""
    return utc_date(ts)


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds, rounded down (also before 1970)."""
    return F.unix_seconds(ts)
