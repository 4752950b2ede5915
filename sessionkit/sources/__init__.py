"""Reading raw logs and writing day-partitioned Parquet and catalog tables."""

from sessionkit.sources.catalog import (
    audit_load,
    create_event_table,
    load_partitions,
    materialize_table,
    publish_events,
)
from sessionkit.sources.files import (
    export_sessionized,
    list_partitions,
    read_events,
    write_clustered,
    write_partitions,
)
from sessionkit.sources.raw import read_raw_events, read_table, require_columns

__all__ = [
    "audit_load",
    "create_event_table",
    "export_sessionized",
    "list_partitions",
    "load_partitions",
    "materialize_table",
    "publish_events",
    "read_events",
    "read_raw_events",
    "read_table",
    "require_columns",
    "write_clustered",
    "write_partitions",
]
