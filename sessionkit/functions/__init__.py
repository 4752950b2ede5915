"""Column expressions shared by the operators, written once so every rule has one definition."""

from sessionkit.functions.columns import (
    epoch_millis,
    event_date_of,
    is_epoch_millis_text,
    millis_to_time,
    utc_date,
    whole_seconds,
)
from sessionkit.functions.labels import event_type_lookup, funnel_stage

__all__ = [
    "epoch_millis",
    "event_date_of",
    "event_type_lookup",
    "funnel_stage",
    "is_epoch_millis_text",
    "millis_to_time",
    "utc_date",
    "whole_seconds",
]
