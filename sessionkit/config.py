"""Defaults shared by every job. Each one is also a function argument where it matters."""

from __future__ import annotations

# Inactivity gap that closes a session, in whole seconds (30 minutes).
DEFAULT_GAP_SECONDS = 1800

# Raw columns a row needs to be usable; item and transaction may be missing.
REQUIRED_RAW_COLUMNS = ("visitorid", "timestamp", "event")
RAW_COLUMNS = ("timestamp", "visitorid", "event", "itemid", "transactionid")

# Event type counted as a purchase.
CONVERSION_EVENT = "transaction"

# Known event types and their dashboard labels.
EVENT_LABELS = (
    ("view", "Page View"),
    ("addtocart", "Added to Cart"),
    ("transaction", "Completed Transaction"),
)

# Funnel stage labels, sortable in funnel order, keyed by event type.
FUNNEL_STAGES = (
    ("view", "1_view"),
    ("addtocart", "2_addtocart"),
    ("transaction", "3_purchase"),
)

# Label for top products without a catalog name.
UNKNOWN_PRODUCT = "Unknown Product"

# Size of the top products report.
TOP_K = 10

# Days before the run date that an incremental event-fact run rewrites.
LOOKBACK_DAYS = 2

# Age of the newest event after which freshness warns.
FRESHNESS_WARN_HOURS = 6

# Width of the time slices that split one visitor's events across tasks during sessionization.
# Any width up to the gap gives the same sessions; smaller slices spread a very active visitor (a
# crawler) over more tasks at the cost of a larger per-slice summary.
DEFAULT_SLICE_SECONDS = 300

# The same for a whole history, where a third fewer slices matter more.
HISTORY_SLICE_SECONDS = 1800

# Rows that one task sorts or groups: a longer history gets more tasks, not larger ones.
ROWS_PER_TASK = 500_000

# Epoch-millisecond bounds of years 1 to 9999 (0001-01-01T00:00:00Z to 9999-12-31T23:59:59.999Z).
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999
