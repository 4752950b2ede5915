"""sessionkit: clickstream cleaning, sessionization, marts and KPI reports on Apache Spark.

The package turns a raw e-commerce interaction log (visitor views, cart additions and purchases)
into clean day-partitioned events, inactivity-gap sessions, an event fact, a session fact and a
visitor dimension, and reports conversion, funnels, top products, daily activity and signup
cohorts over them. Every step is a DataFrame-to-DataFrame function, so Catalyst plans the whole
chain; I/O happens only at the edges (``sessionkit.sources``) and in the batch plans
(``sessionkit.plans``).
"""

from sessionkit.config import (
    CONVERSION_EVENT,
    DEFAULT_GAP_SECONDS,
    EVENT_LABELS,
    FUNNEL_STAGES,
)

__all__ = [
    "CONVERSION_EVENT",
    "DEFAULT_GAP_SECONDS",
    "EVENT_LABELS",
    "FUNNEL_STAGES",
]
