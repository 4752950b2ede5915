"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds ``raw_events.parquet`` and, for the
delivery jobs, ``event_drops.parquet`` and ``drop_manifest.parquet``, plus ``product_catalog.parquet``
for product names. Jobs that need stored tables write them below the shared folder named by
``spark.checkpoint.dir``. The marts of one input folder are built once per application and then
read by every report, as a dashboard reads a warehouse.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import DEFAULT_GAP_SECONDS, HISTORY_SLICE_SECONDS, LOOKBACK_DAYS
from sessionkit.operators import approx, kpis, quality
from sessionkit.operators import history as history_ops
from sessionkit.operators.cleaning import clean_events, rejection_summary
from sessionkit.operators.marts import STAGED_SCHEMA, stage_events
from sessionkit.operators.sessionize import MERGED, SESSIONIZED_COLUMNS, session_counts_by_gap, sessionize
from sessionkit.plans import batch
from sessionkit.plans.views import publish_insight_views as publish_views
from sessionkit.plans.views import register_staging_view
from sessionkit.plans.warehouse import Warehouse
from sessionkit.session import new_run_dir, sized_shuffles, tasks_for, use_utc
from sessionkit.sources.catalog import audit_load, create_event_table, load_partitions
from sessionkit.sources.files import list_partitions, path_exists, write_partitions
from sessionkit.sources.raw import read_raw_events, read_table

# Build time of the marts: the end of the history delivered in raw_events.
HISTORY_AS_OF = "2025-07-13 00:00:00"

# Gaps compared when choosing the session gap, in seconds.
GAP_CHOICES = (300, 900, 1800, 3600, 86400)

_lock = threading.RLock()
_built: dict[tuple[str, str], Warehouse] = {}
_refreshed: dict[tuple[str, str], Warehouse] = {}
_full: dict[tuple[str, str], str] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"))


def raw_events(spark: SparkSession, data_dir: str, name: str = "raw_events") -> DataFrame:
    """The raw log (all columns as strings) of an input folder."""
    use_utc(spark)
    return read_raw_events(spark, f"{data_dir.rstrip('/')}/{name}.parquet", fmt="parquet")


def drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later deliveries of the log, raw, with their ``drop_seq``."""
    return raw_events(spark, data_dir, "event_drops")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries (drop_seq, delivered_at), one row each."""
    return read_table(spark, data_dir, "drop_manifest").select(
        F.col("drop_seq").cast("long"), F.col("delivered_at").cast("timestamp")
    )


def run_build(spark: SparkSession, data_dir: str, stages=batch.STAGES, root: str | None = None):
    """Run the batch for ``data_dir`` into a fresh (or given) warehouse root."""
    use_utc(spark)
    wh = Warehouse(root or new_run_dir(spark, "marts"))
    counts = batch.build_marts(spark, raw_events(spark, data_dir), wh, HISTORY_AS_OF, stages=stages)
    return wh, counts


def marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse built from ``data_dir`` in this application, building it on first use."""
    key = _key(spark, data_dir)
    with _lock:
        wh = _built.get(key)
        if wh is None or not path_exists(spark, wh.fct_sessions):
            wh, _ = run_build(spark, data_dir)
            _built[key] = wh
    use_utc(spark)
    return wh


# ---------------------------------------------------------------- cleaning and sessionizing


def clean_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events as stored by the batch, partitioned by event_date."""
    return marts(spark, data_dir).read_clean(spark)


def quarantine_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning rejected, with the reason, as stored beside the clean events."""
    return marts(spark, data_dir).read_quarantine(spark)


def clean_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and rejected by cleaning, by outcome."""
    return rejection_summary(raw_events(spark, data_dir))


def sessionize_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessionized export (isolated first events, 30-minute gap)."""
    return marts(spark, data_dir).read_export(spark).select(*SESSIONIZED_COLUMNS)


def sessionize_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events sessionized with the textbook first-event rule."""
    return sessionize(marts(spark, data_dir).read_clean(spark), DEFAULT_GAP_SECONDS, MERGED)


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content of the typed staging table after loading the export.

    The table (``staging.sessionized_events``) is attached to this build's folder; the rows are
    read from that folder directly, so the result cannot change if another build later re-points
    the shared table name.
    """
    wh = marts(spark, data_dir)
    wh.attach(spark)
    return wh.read_staging(spark)


def load_event_partitions(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Load the export's dates into an empty staging table in one write and audit the counts."""
    wh = marts(spark, data_dir)
    target = Warehouse(new_run_dir(spark, "partition-load"), staging_db="staging_load")
    target.ensure_databases(spark)
    table = target.table("staging", "sessionized_events")
    create_event_table(spark, table, wh.read_staging(spark).schema, target.staging, "event_date")
    if dates is None:
        # The dates stored under the export: one value per day, read from the folder names.
        dates = [r[0] for r in list_partitions(spark, wh.export, "event_date_part").collect()]
    loaded = load_partitions(spark, wh.read_export(spark), table, dates)
    # The audit is one row per loaded date plus one total, taken now so later loads into the
    # same table name cannot change it.
    total = audit_load(spark, table).first()["table_rows"]
    per_date = [(r["event_date"], r["rows"], total) for r in loaded.collect()]
    return spark.createDataFrame(per_date, "event_date date, rows bigint, table_rows bigint")


def stage_sessionized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table under warehouse column names, registered as stg_sessionized_events."""
    wh = marts(spark, data_dir)
    wh.attach(spark)
    register_staging_view(spark, wh)
    return stage_events(wh.read_staging(spark))


# ---------------------------------------------------------------- marts and incremental runs


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch into a fresh warehouse; (table_name, rows) of each written table."""
    wh, counts = run_build(spark, data_dir)
    with _lock:
        _built[_key(spark, data_dir)] = wh
    return counts


def build_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor dimension as rebuilt by the batch."""
    return marts(spark, data_dir).read_dim_users(spark)


def _clean_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(drops(spark, data_dir))


def full_history_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw events plus every delivery, sessionized and staged as one history.

    Only visitors with delivered rows are sessionized again; the others keep the tags the batch
    stored for the raw history, which are the same. The result is stored once per input folder
    (by date, in the shared folder) and read by every job that needs it.
    """
    key = _key(spark, data_dir)
    with _lock:
        path = _full.get(key)
        if path is None or not path_exists(spark, path):
            wh = marts(spark, data_dir)
            clean = wh.read_clean(spark)
            staged = batch.restage_with_deliveries(
                stage_events(wh.read_staging(spark)),
                clean,
                _clean_drops(spark, data_dir).drop("drop_seq"),
                slice_seconds=HISTORY_SLICE_SECONDS,
                parts_per_day=batch.day_parts(clean),
            )
            path = f"{new_run_dir(spark, 'full-history')}/staged"
            with sized_shuffles(spark, clean.count()):
                write_partitions(staged, path, "event_date")
            _full[key] = path
    return spark.read.schema(STAGED_SCHEMA).parquet(path).select(*STAGED_SCHEMA.fieldNames())


def delivery_runs(spark: SparkSession, data_dir: str) -> Warehouse:
    """Run 0 on raw events, then one incremental event-fact run per delivery, in order.

    Run k restages raw events plus deliveries 1..k and replaces only dates on or after the UTC
    date of delivery k minus the lookback. Events before that are known by their stored slice
    summary, so a run doesn't read them. The delivery list is the manifest (one row per
    delivery), the only thing read on the driver.
    """
    key = _key(spark, data_dir)
    with _lock:
        if key in _refreshed and path_exists(spark, _refreshed[key].fct_events):
            return _refreshed[key]
    wh = marts(spark, data_dir)
    target = Warehouse(new_run_dir(spark, "delivery-runs"), catalog=False)
    clean_history = wh.read_clean(spark)
    staged_history = stage_events(wh.read_staging(spark))
    clean_drops = _clean_drops(spark, data_dir)
    batch.refresh_fct_events(spark, staged_history, target, as_of=None, in_order=True)
    slices = batch.store_slices(spark, clean_history, f"{target.root}/slices", HISTORY_SLICE_SECONDS)
    for row in manifest(spark, data_dir).orderBy("drop_seq").collect():
        delivered = clean_drops.where(F.col("drop_seq") <= row["drop_seq"]).drop("drop_seq")
        as_of = row["delivered_at"].date()
        since = as_of - dt.timedelta(days=LOOKBACK_DAYS)
        staged = batch.restage_with_deliveries(
            staged_history, clean_history, delivered, slice_seconds=HISTORY_SLICE_SECONDS, since=since, slices=slices
        )
        batch.refresh_fct_events(spark, staged, target, as_of=as_of, lookback_days=LOOKBACK_DAYS, complete=False)
    with _lock:
        _refreshed[key] = target
    return target


def refresh_fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event fact after run 0 and the ten delivery runs."""
    return delivery_runs(spark, data_dir).read_fct_events(spark)


def refresh_fct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session fact rebuilt from raw events plus every delivery."""
    target = Warehouse(new_run_dir(spark, "sessions-refresh"), catalog=False)
    staged = full_history_staged(spark, data_dir)
    with sized_shuffles(spark, staged.count()):
        batch.refresh_fct_sessions(spark, staged, target)
    return target.read_fct_sessions(spark)


def full_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fact rebuilt from all delivered history, every partition replaced."""
    target = Warehouse(new_run_dir(spark, "full-refresh"), catalog=False)
    staged = full_history_staged(spark, data_dir)
    with sized_shuffles(spark, staged.count()):
        batch.refresh_fct_events(spark, staged, target, as_of=None, full_refresh=True, in_order=True)
        batch.refresh_fct_sessions(spark, staged, target)
        batch.write_dim_users(spark, target, target.read_fct_sessions(spark), HISTORY_AS_OF)
    return target.read_fct_events(spark)


def reconcile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per date in clean events, export, staging table and event fact, and whether they match."""
    wh = marts(spark, data_dir)
    sources = {
        "clean_rows": wh.read_clean(spark),
        "sessionized_rows": wh.read_export(spark),
        "staging_rows": wh.read_staging(spark),
        "fact_rows": wh.read_fct_events(spark),
    }
    stacked = None
    for name, df in sources.items():
        part = df.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit(name))
        stacked = part if stacked is None else stacked.unionByName(part)
    wide = stacked.groupBy("event_date").pivot("src", list(sources)).agg(F.first("n"))
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in sources]
    out = wide.select("event_date", *cols)
    same = None
    for c in list(sources)[1:]:
        cond = F.col(c) == F.col("clean_rows")
        same = cond if same is None else same & cond
    return out.withColumn("matches", same)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch stopped after sessionizing, then started again from the first stage.

    The rerun writes into the same warehouse root; every stage replaces what the stopped attempt
    left, so the tables equal those of one uninterrupted run.
    """
    root = new_run_dir(spark, "resume")
    run_build(spark, data_dir, stages=("clean", "sessionize"), root=root)
    _, counts = run_build(spark, data_dir, root=root)
    return counts


# ---------------------------------------------------------------- reports over the marts


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts(spark, data_dir).read_fct_events(spark)


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts(spark, data_dir).read_fct_sessions(spark)


def kpi_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions (distinct ids) with at least one purchase row, over the event fact."""
    return kpis.kpi_conversion_rate(_events(spark, data_dir))


def kpi_conversion_rate_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate when each visitor's first event joins the following session."""
    return kpis.kpi_conversion_rate(sessionize_merged(spark, data_dir), event_col="event")


def kpi_dropoff_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions reaching each non-empty funnel stage, ordered by stage."""
    return kpis.kpi_dropoff_funnel(_events(spark, data_dir))


def kpi_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sessions reaching view, cart and purchase; always three rows."""
    return kpis.kpi_funnel_summary(_events(spark, data_dir))


def kpi_event_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows per known event type with labels, ordered by date and label."""
    return kpis.kpi_event_volume_by_type(_events(spark, data_dir))


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the most purchase rows, in rank order."""
    return kpis.kpi_top_products(_events(spark, data_dir))


def product_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog names (item_id, product_name), ids unique."""
    return read_table(spark, data_dir, "product_catalog").select(
        F.col("item_id").cast("string"), F.col("product_name").cast("string")
    )


def kpi_top_products_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten items with catalog names, 'Unknown Product' when unnamed."""
    top = kpis.kpi_top_products(_events(spark, data_dir))
    return kpis.kpi_top_products_named(top, product_catalog_names(spark, data_dir))


def kpi_sessions_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per start day and signup month (month of the visitor's first session)."""
    return kpis.kpi_sessions_by_signup_cohort(_sessions(spark, data_dir))


def kpi_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per start day."""
    return kpis.kpi_daily_sessions(_sessions(spark, data_dir))


def kpi_daily_active_sessions_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions active on each day between their start and end dates."""
    return kpis.kpi_daily_active_sessions_touch(_sessions(spark, data_dir))


def filter_event_volume(
    spark: SparkSession,
    data_dir: str,
    dates=("2025-05-01", "2025-05-31"),
    labels=("Page View", "Completed Transaction"),
) -> DataFrame:
    """The daily volume report sliced by an inclusive date range and event labels."""
    report = kpis.kpi_event_volume_by_type(_events(spark, data_dir))
    return kpis.filter_kpi(report, dates=dates, date_col="event_date", labels=labels)


def filter_signup_cohorts(
    spark: SparkSession,
    data_dir: str,
    signup_months=("2025-03", "2025-05"),
    dates=("2025-04-01", "2025-06-30"),
) -> DataFrame:
    """The cohort report sliced by signup months and session dates, after cohorts are fixed."""
    report = kpis.kpi_sessions_by_signup_cohort(_sessions(spark, data_dir))
    return kpis.filter_kpi(report, dates=dates, date_col="session_date", signup_months=signup_months)


def session_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, 0/1 flags for a view, a cart addition and a purchase."""
    return kpis.session_stage_flags(_events(spark, data_dir))


def product_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per item for every purchased item (NULL item is one group)."""
    return kpis.product_purchase_counts(_events(spark, data_dir))


def visitor_first_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's first session start and signup month."""
    return kpis.first_session(_sessions(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by event-count and duration bucket, to see how the gap shapes sessions."""
    return kpis.session_length_distribution(_sessions(spark, data_dir))


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids shared by several visitors, with the number of visitors."""
    return kpis.session_id_collisions(_sessions(spark, data_dir))


def session_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, visitors, sessions and funnel reach under the isolated and the merged rule."""
    return kpis.session_mode_summary(marts(spark, data_dir).read_clean(spark))


def session_count_by_gap(spark: SparkSession, data_dir: str, gaps=GAP_CHOICES) -> DataFrame:
    """Sessions and one-event sessions for each candidate gap under both first-event rules."""
    return session_counts_by_gap(marts(spark, data_dir).read_clean(spark), gaps)


def late_event_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose session the deliveries merge, split or renumber.

    Only visitors with delivered rows can change: everyone else has the same history, hence the
    same ids, before and after. Both sides are therefore limited to those visitors, and only
    their histories are sessionized again.
    """
    wh = marts(spark, data_dir)
    delivered = _clean_drops(spark, data_dir).drop("drop_seq")
    touched = batch.touched_visitors(delivered)
    before = batch.with_visitors(wh.read_export(spark).select(*SESSIONIZED_COLUMNS), touched)
    clean = wh.read_clean(spark)
    tasks = tasks_for(spark, clean.count())
    history = batch.with_visitors(clean, touched)
    after = sessionize(history.unionByName(delivered), slice_seconds=HISTORY_SLICE_SECONDS, tasks=tasks)
    return history_ops.late_event_session_changes(before, after, tasks)


def fact_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, rows the incremental event fact misses or tags with stale session ids."""
    fact = refresh_fct_events(spark, data_dir)
    full = full_history_staged(spark, data_dir)
    return history_ops.fact_drift(fact, full, tasks_for(spark, full.count()))


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness status at each delivery."""
    wh = marts(spark, data_dir)
    history_newest = wh.read_clean(spark).agg(F.max("event_time").alias("newest"))
    drops_newest = _clean_drops(spark, data_dir).groupBy("drop_seq").agg(F.max("event_time").alias("newest"))
    return history_ops.delivery_freshness(history_newest, drops_newest, manifest(spark, data_dir))


def publish_insight_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view and nine insight views; rows each view returns."""
    catalog = f"{data_dir.rstrip('/')}/product_catalog.parquet"
    wh = marts(spark, data_dir)
    wh.attach(spark)
    return publish_views(spark, wh, catalog)


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen declared checks after the batch; the result is kept per run."""
    wh = marts(spark, data_dir)
    staged = stage_events(wh.read_staging(spark))
    result = quality.run_quality_checks(
        staged,
        wh.read_dim_users(spark),
        wh.read_fct_events(spark),
        wh.read_fct_sessions(spark),
        wh.read_staging(spark),
        HISTORY_AS_OF,
    )
    run_at = dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S.%f")
    result.withColumn("run_at", F.lit(run_at)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_at").parquet(wh.quality)
    return spark.read.parquet(wh.quality).where(F.col("run_at") == run_at).drop("run_at")


# ---------------------------------------------------------------- approximate reports


def approx_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate from distinct-count sketches (within 5%)."""
    return approx.approx_conversion_rate(_events(spark, data_dir))


def approx_dropoff_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel stage reach from distinct-count sketches (each within 5%)."""
    return approx.approx_dropoff_funnel(_events(spark, data_dir))


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions from distinct-count sketches (each within 5%)."""
    return approx.approx_daily_sessions(_sessions(spark, data_dir))


def approx_sessions_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sessions with exact cohorts and sketch counts (each within 5%)."""
    return approx.approx_sessions_by_signup_cohort(_sessions(spark, data_dir))


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors from a distinct-count sketch (within 2%)."""
    return approx.approx_distinct_visitors(stage_events(marts(spark, data_dir).read_staging(spark)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most purchased items from a bounded frequent-items summary."""
    return approx.approx_top_products(_events(spark, data_dir))
