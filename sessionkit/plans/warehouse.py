"""Where the batch writes its tables: one root folder in shared storage, plus catalog names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from sessionkit.operators.cleaning import CLEAN_COLUMNS
from sessionkit.operators.marts import (
    FCT_EVENTS_SCHEMA,
    FCT_SESSIONS_SCHEMA,
    STAGING_SCHEMA,
)
from sessionkit.sources.catalog import ensure_database

CLEAN_SCHEMA = StructType([STAGING_SCHEMA[c] for c in CLEAN_COLUMNS])
EXPORT_SCHEMA = StructType([*STAGING_SCHEMA.fields, StructField("event_date_part", DateType())])
QUARANTINE_DDL = "timestamp string, visitorid string, event string, itemid string, transactionid string, reason string"
DIM_USERS_DDL = "visitor_id string, user_key string, created_at timestamp"


def _without_scheme(location: str) -> str:
    """A location without its file-system scheme or trailing slash, for comparing two spellings."""
    path = location.split(":", 1)[1] if ":" in location.split("/", 1)[0] else location
    return path.rstrip("/")


def _location_of(spark: SparkSession, table: str) -> str | None:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return _without_scheme(row["data_type"]) if row is not None else None


@dataclass(frozen=True)
class Warehouse:
    """Table locations below ``root`` and the catalog namespaces that expose them.

    ``staging_db``, ``marts_db`` and ``insights_db`` are the three layers SQL users see. With
    ``catalog=False`` the tables exist only as folders (used by isolated what-if runs).
    """

    root: str
    staging_db: str = "staging"
    marts_db: str = "marts"
    insights_db: str = "insights"
    catalog: bool = True

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine_events"

    @property
    def export(self) -> str:
        return f"{self.root}/sessionized_export"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging/sessionized_events"

    @property
    def fct_events(self) -> str:
        return f"{self.root}/marts/fct_events"

    @property
    def fct_sessions(self) -> str:
        return f"{self.root}/marts/fct_sessions"

    @property
    def dim_users(self) -> str:
        return f"{self.root}/marts/dim_users"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality_results"

    @property
    def erased(self) -> str:
        """Ids of visitors that were erased and must not come back."""
        return f"{self.root}/erased_visitors"

    @property
    def runs(self) -> str:
        """The log of applied deliveries."""
        return f"{self.root}/applied_runs"

    @property
    def pending(self) -> str:
        """Rows that are about to replace dates of the staging table, by delivery."""
        return f"{self.root}/pending"

    def table(self, layer: str, name: str) -> str:
        db = {"staging": self.staging_db, "marts": self.marts_db, "insights": self.insights_db}[layer]
        return f"{db}.{name}"

    def ensure_databases(self, spark: SparkSession) -> None:
        if not self.catalog:
            return
        for layer in ("staging", "marts", "insights"):
            db = self.table(layer, "x").split(".")[0]
            ensure_database(spark, db, f"{self.root}/{layer}.db")

    def attach(self, spark: SparkSession) -> None:
        """Point the catalog tables at this warehouse's folders (for SQL users and views).

        Another build may have re-pointed the shared names; the tables are external, so
        re-creating them moves no data, and their date partitions are recovered from the folders.
        """
        if not self.catalog:
            return
        self.ensure_databases(spark)
        tables = (
            ("staging", "sessionized_events", self.staging, STAGING_SCHEMA, "event_date"),
            ("marts", "fct_events", self.fct_events, FCT_EVENTS_SCHEMA, "event_date"),
            ("marts", "fct_sessions", self.fct_sessions, FCT_SESSIONS_SCHEMA, "session_start_date"),
            ("marts", "dim_users", self.dim_users, None, None),
        )
        for layer, name, location, schema, part in tables:
            table = self.table(layer, name)
            if spark.catalog.tableExists(table):
                if _location_of(spark, table) == _without_scheme(location):
                    continue
                spark.sql(f"DROP TABLE {table}")
            if schema is None:
                spark.sql(f"CREATE TABLE {table} ({DIM_USERS_DDL}) USING parquet LOCATION '{location}'")
            else:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
                spark.sql(
                    f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (`{part}`) LOCATION '{location}'"
                )
                spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    # Readers with declared schemas, so partition columns keep their types.
    def read_clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CLEAN_SCHEMA).parquet(self.clean)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(QUARANTINE_DDL).parquet(self.quarantine)

    def read_export(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(EXPORT_SCHEMA).parquet(self.export).select(*EXPORT_SCHEMA.fieldNames())

    def read_staging(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STAGING_SCHEMA).parquet(self.staging)

    def read_fct_events(self, spark: SparkSession) -> DataFrame:
        df = spark.read.schema(FCT_EVENTS_SCHEMA).parquet(self.fct_events)
        return df.select(*FCT_EVENTS_SCHEMA.fieldNames())

    def read_fct_sessions(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FCT_SESSIONS_SCHEMA).parquet(self.fct_sessions)

    def read_dim_users(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(DIM_USERS_DDL).parquet(self.dim_users)
