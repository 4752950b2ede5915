"""What a Python worker keeps between tasks.

Workers live on from one stage to the next. An operator may keep something that is costly to make, such as
known token ids; it is let go as soon as another operator runs in the same worker.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any] = object) -> Any:
    """The object kept under ``key``, made if it isn't there; objects under other keys are let go."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
