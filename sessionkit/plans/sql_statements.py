"""Plain-SQL statements of what the jobs return, for checking them with an independent engine.

Each constant states one job's result in portable SQL over the input tables (``raw_events``,
``event_drops``, ``drop_manifest``, ``product_catalog``) registered as views. They are written
the simple way — one window over each visitor's whole history — which is exactly what the
sliced Spark plan must reproduce. The dialect is DuckDB's: ``//`` is floor division, string
comparison is binary, and integer sums are cast back to BIGINT.
"""

from __future__ import annotations

from sessionkit.config import (
    DEFAULT_GAP_SECONDS,
    MAX_EPOCH_MILLIS,
    MIN_EPOCH_MILLIS,
    UNKNOWN_PRODUCT,
)

HISTORY_AS_OF = "2025-07-13 00:00:00"


def clean_sql(source: str, extra: str = "") -> str:
    """Kept rows of a raw table, typed."""
    return f"""
    SELECT visitorid, lower(event) AS event, itemid, transactionid,
           epoch_ms(ms) AS event_time, CAST(epoch_ms(ms) AS DATE) AS event_date{extra}
    FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+')
                         THEN TRY_CAST("timestamp" AS BIGINT) END AS ms
          FROM {source})
    WHERE visitorid IS NOT NULL AND "timestamp" IS NOT NULL AND event IS NOT NULL
      AND ms BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS}"""


def sessionize_sql(source: str, gap: int = DEFAULT_GAP_SECONDS, merged: bool = False, part: str = "") -> str:
    """Sessionized rows of a clean relation, with one window over each visitor's history."""
    by = f"{part}, visitorid" if part else "visitorid"
    keep = f"{part}, " if part else ""
    flag = f"CAST(event_ts - prev_event_ts > {gap} AS BIGINT)"
    if merged:
        flag = f"coalesce({flag}, 0)"
    return f"""
    SELECT {keep}visitorid, event, itemid, transactionid, event_time, event_ts, prev_event_ts,
           new_session, session_number,
           CASE WHEN session_number IS NULL THEN visitorid
                ELSE visitorid || '_' || CAST(session_number AS VARCHAR) END AS session_id,
           event_date
    FROM (
      SELECT *, CAST(sum(new_session) OVER (PARTITION BY {by} ORDER BY event_time
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_number
      FROM (
        SELECT *, {flag} AS new_session
        FROM (
          SELECT *, lag(event_ts) OVER (PARTITION BY {by} ORDER BY event_time,
                        event NULLS FIRST, itemid NULLS FIRST, transactionid NULLS FIRST)
                    AS prev_event_ts
          FROM (SELECT *, epoch_ms(event_time) // 1000 AS event_ts FROM ({source})))))"""


def stage_sql(source: str, keep: str = "") -> str:
    return f"""
    SELECT {keep}visitorid AS visitor_id, event AS event_type, itemid AS item_id,
           transactionid AS transaction_id, event_time, event_ts, prev_event_ts, new_session,
           session_number, session_id, event_date
    FROM ({source})"""


def fct_events_sql(source: str) -> str:
    return f"""
    SELECT event_time, event_date, visitor_id, event_type, item_id, transaction_id, session_id,
           session_number, new_session, event_ts, prev_event_ts
    FROM ({source})"""


def fct_sessions_sql(staged: str) -> str:
    return f"""
    SELECT session_id, visitor_id, min(event_time) AS session_start_time,
           max(event_time) AS session_end_time, count(*) AS event_count,
           arg_min(event_type, (event_time, event_type)) AS first_event,
           arg_max(event_type, (event_time, event_type)) AS last_event,
           CAST(min(event_time) AS DATE) AS session_start_date
    FROM ({staged}) GROUP BY session_id, visitor_id"""


CLEAN = clean_sql("raw_events")
CLEAN_DROPS = clean_sql("event_drops", ", drop_seq")
SESSIONIZED = sessionize_sql(CLEAN)
STAGED = stage_sql(SESSIONIZED)
FCT_EVENTS = fct_events_sql(STAGED)
FCT_SESSIONS = fct_sessions_sql(STAGED)
FULL_HISTORY = f"SELECT * FROM ({CLEAN}) UNION ALL SELECT * EXCLUDE (drop_seq) FROM ({CLEAN_DROPS})"
FULL_STAGED = stage_sql(sessionize_sql(FULL_HISTORY))

_REASON = f"""
    CASE WHEN visitorid IS NULL OR "timestamp" IS NULL OR event IS NULL THEN 'missing_field'
         WHEN NOT coalesce((CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+')
                                 THEN TRY_CAST("timestamp" AS BIGINT) END)
                           BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS}, false)
              THEN 'bad_timestamp'
         ELSE 'kept' END"""

CLEAN_CLICKSTREAM = CLEAN

QUARANTINE_REJECTED_EVENTS = f"""
    SELECT "timestamp", visitorid, event, itemid, transactionid, reason
    FROM (SELECT *, {_REASON} AS reason FROM raw_events) WHERE reason <> 'kept'"""

CLEAN_REJECTION_SUMMARY = f"""
    SELECT o.outcome, CAST(count(r.reason) AS BIGINT) AS rows
    FROM (VALUES ('kept'), ('missing_field'), ('bad_timestamp')) o(outcome)
    LEFT JOIN (SELECT {_REASON} AS reason FROM raw_events) r ON r.reason = o.outcome
    GROUP BY o.outcome"""

SESSIONIZE_CLICKSTREAM = SESSIONIZED
SESSIONIZE_MERGED = sessionize_sql(CLEAN, merged=True)
LOAD_STAGING_EVENTS = SESSIONIZED
STAGE_SESSIONIZED_EVENTS = STAGED

LOAD_EVENT_PARTITIONS = f"""
    SELECT event_date, count(*) AS rows, (SELECT count(*) FROM ({SESSIONIZED})) AS table_rows
    FROM ({SESSIONIZED}) GROUP BY event_date"""

BUILD_DIM_USERS = f"""
    SELECT DISTINCT visitor_id, md5(visitor_id) AS user_key,
           TIMESTAMP '{HISTORY_AS_OF}' AS created_at
    FROM ({STAGED})"""

BUILD_MARTS = f"""
    SELECT 'clean_events' AS table_name, (SELECT count(*) FROM ({CLEAN})) AS rows
    UNION ALL SELECT 'sessionized_events', (SELECT count(*) FROM ({CLEAN}))
    UNION ALL SELECT 'fct_events', (SELECT count(*) FROM ({CLEAN}))
    UNION ALL SELECT 'fct_sessions', (SELECT count(*) FROM ({FCT_SESSIONS}))
    UNION ALL SELECT 'dim_users', (SELECT count(DISTINCT visitorid) FROM ({CLEAN}))"""

RESUME_AFTER_STOP = BUILD_MARTS

RECONCILE_STAGE_COUNTS = f"""
    SELECT event_date, count(*) AS clean_rows, count(*) AS sessionized_rows,
           count(*) AS staging_rows, count(*) AS fact_rows, true AS matches
    FROM ({CLEAN}) GROUP BY event_date"""

KPI_CONVERSION_RATE = f"""
    SELECT CASE WHEN count(*) = 0 THEN NULL
                ELSE CAST(count_if(converted) AS DOUBLE) / count(*) END AS conversion_rate
    FROM (SELECT session_id, bool_or(event_type = 'transaction') AS converted
          FROM ({FCT_EVENTS}) GROUP BY session_id)"""

KPI_CONVERSION_RATE_MERGED = f"""
    SELECT CASE WHEN count(*) = 0 THEN NULL
                ELSE CAST(count_if(converted) AS DOUBLE) / count(*) END AS conversion_rate
    FROM (SELECT session_id, bool_or(event = 'transaction') AS converted
          FROM ({SESSIONIZE_MERGED}) GROUP BY session_id)"""

KPI_DROPOFF_FUNNEL = f"""
    SELECT stage, count(DISTINCT session_id) AS sessions
    FROM (SELECT session_id, CASE event_type WHEN 'view' THEN '1_view'
                                             WHEN 'addtocart' THEN '2_addtocart'
                                             WHEN 'transaction' THEN '3_purchase' END AS stage
          FROM ({FCT_EVENTS}))
    WHERE stage IS NOT NULL GROUP BY stage ORDER BY stage"""

SESSION_STAGE_FLAGS = f"""
    SELECT session_id,
           CAST(max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS INTEGER) AS seen_view,
           CAST(max(CASE WHEN event_type = 'addtocart' THEN 1 ELSE 0 END) AS INTEGER) AS seen_cart,
           CAST(max(CASE WHEN event_type = 'transaction' THEN 1 ELSE 0 END) AS INTEGER) AS seen_txn
    FROM ({FCT_EVENTS}) GROUP BY session_id"""

EVENT_TYPE_LOOKUP = """
    SELECT * FROM (VALUES ('view', 'Page View'), ('addtocart', 'Added to Cart'),
                          ('transaction', 'Completed Transaction')) t(event_type, display_name)"""

KPI_FUNNEL_SUMMARY = f"""
    SELECT l.event_type, l.display_name,
           CAST(CASE l.event_type WHEN 'view' THEN coalesce(sum(f.seen_view), 0)
                                  WHEN 'addtocart' THEN coalesce(sum(f.seen_cart), 0)
                                  ELSE coalesce(sum(f.seen_txn), 0) END AS BIGINT) AS sessions
    FROM ({EVENT_TYPE_LOOKUP}) l LEFT JOIN ({SESSION_STAGE_FLAGS}) f ON true
    GROUP BY l.event_type, l.display_name"""

KPI_EVENT_VOLUME_BY_TYPE = f"""
    SELECT e.event_date, e.event_type, l.display_name, count(*) AS event_count
    FROM ({FCT_EVENTS}) e JOIN ({EVENT_TYPE_LOOKUP}) l ON e.event_type = l.event_type
    GROUP BY e.event_date, e.event_type, l.display_name
    ORDER BY e.event_date, l.display_name"""

PRODUCT_PURCHASE_COUNTS = f"""
    SELECT item_id, count(*) AS purchase_count
    FROM ({FCT_EVENTS}) WHERE event_type = 'transaction' GROUP BY item_id"""

KPI_TOP_PRODUCTS = f"""
    SELECT item_id, purchase_count FROM ({PRODUCT_PURCHASE_COUNTS})
    ORDER BY purchase_count DESC, item_id ASC NULLS LAST LIMIT 10"""

KPI_TOP_PRODUCTS_NAMED = f"""
    SELECT t.item_id, coalesce(c.product_name, '{UNKNOWN_PRODUCT}') AS product_name, t.purchase_count
    FROM ({KPI_TOP_PRODUCTS}) t LEFT JOIN product_catalog c ON t.item_id = c.item_id
    ORDER BY t.purchase_count DESC, t.item_id ASC NULLS LAST"""

VISITOR_FIRST_SESSION = f"""
    SELECT visitor_id, min(session_start_time) AS first_session_ts,
           strftime(CAST(min(session_start_time) AS DATE), '%Y-%m') AS signup_month
    FROM ({FCT_SESSIONS}) GROUP BY visitor_id"""

KPI_SESSIONS_BY_SIGNUP_COHORT = f"""
    SELECT CAST(s.session_start_time AS DATE) AS session_date, f.signup_month,
           count(DISTINCT s.session_id) AS sessions
    FROM ({FCT_SESSIONS}) s JOIN ({VISITOR_FIRST_SESSION}) f ON s.visitor_id = f.visitor_id
    GROUP BY 1, 2 ORDER BY 1, 2"""

KPI_DAILY_SESSIONS = f"""
    SELECT CAST(session_start_time AS DATE) AS session_date, count(DISTINCT session_id) AS sessions
    FROM ({FCT_SESSIONS}) GROUP BY 1"""

KPI_DAILY_ACTIVE_SESSIONS_TOUCH = f"""
    SELECT CAST(d AS DATE) AS session_date, count(DISTINCT session_id) AS sessions
    FROM ({FCT_SESSIONS}) s,
         unnest(generate_series(CAST(CAST(session_start_time AS DATE) AS TIMESTAMP),
                                CAST(CAST(session_end_time AS DATE) AS TIMESTAMP),
                                INTERVAL 1 DAY)) t(d)
    GROUP BY 1"""

FILTER_EVENT_VOLUME = f"""
    SELECT * FROM ({KPI_EVENT_VOLUME_BY_TYPE})
    WHERE event_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
      AND display_name IN ('Page View', 'Completed Transaction')"""

FILTER_SIGNUP_COHORTS = f"""
    SELECT * FROM ({KPI_SESSIONS_BY_SIGNUP_COHORT})
    WHERE signup_month IN ('2025-03', '2025-05')
      AND session_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'"""

SESSION_LENGTH_DISTRIBUTION = f"""
    SELECT CASE WHEN event_count <= 1 THEN '1' WHEN event_count <= 3 THEN '2-3'
                WHEN event_count <= 10 THEN '4-10' WHEN event_count <= 100 THEN '11-100'
                ELSE '101+' END AS events_bucket,
           CASE WHEN ms < 1 THEN '0s' WHEN ms < 60000 THEN '<1m' WHEN ms < 600000 THEN '1-10m'
                WHEN ms < 3600000 THEN '10-60m' ELSE '1h+' END AS duration_bucket,
           count(*) AS sessions
    FROM (SELECT event_count, epoch_ms(session_end_time) - epoch_ms(session_start_time) AS ms
          FROM ({FCT_SESSIONS}))
    GROUP BY 1, 2"""

SESSION_ID_COLLISIONS = f"""
    SELECT session_id, count(DISTINCT visitor_id) AS visitors
    FROM ({FCT_SESSIONS}) GROUP BY session_id HAVING count(DISTINCT visitor_id) > 1"""


def mode_counts_sql(mode: str, sessionized: str) -> str:
    return f"""
    SELECT '{mode}' AS mode, count(*) AS events, count(DISTINCT visitorid) AS visitors,
           count(DISTINCT session_id) AS sessions,
           count(DISTINCT CASE WHEN event = 'view' THEN session_id END) AS with_view,
           count(DISTINCT CASE WHEN event = 'addtocart' THEN session_id END) AS with_cart,
           count(DISTINCT CASE WHEN event = 'transaction' THEN session_id END) AS with_purchase
    FROM ({sessionized})"""


SESSION_MODE_SUMMARY = (
    mode_counts_sql("isolated", SESSIONIZED) + " UNION ALL " + mode_counts_sql("merged", SESSIONIZE_MERGED)
)


def _gap_counts(gap: int, mode: str) -> str:
    body = sessionize_sql(CLEAN, gap=gap, merged=(mode == "merged"))
    return f"""
    SELECT CAST({gap} AS BIGINT) AS gap_seconds, '{mode}' AS mode, count(*) AS sessions,
           count_if(n = 1) AS one_event_sessions
    FROM (SELECT session_id, count(*) AS n FROM ({body}) GROUP BY session_id)"""


SESSION_COUNT_BY_GAP = " UNION ALL ".join(
    _gap_counts(g, m) for g in (300, 900, 1800, 3600, 86400) for m in ("isolated", "merged")
)

REFRESH_FCT_SESSIONS = fct_sessions_sql(FULL_STAGED)
FULL_REFRESH_MARTS = fct_events_sql(FULL_STAGED)

LATE_EVENT_SESSION_CHANGES = f"""
    WITH b AS (SELECT visitorid, event, itemid, transactionid, event_time,
                      any_value(session_id) AS sid, count(*) AS n
               FROM ({SESSIONIZED}) GROUP BY ALL),
         a AS (SELECT DISTINCT visitorid, event, itemid, transactionid, event_time, session_id AS sid
               FROM ({sessionize_sql(FULL_HISTORY)}))
    SELECT b.visitorid, b.sid AS before_session_id, a.sid AS after_session_id,
           CAST(sum(b.n) AS BIGINT) AS rows
    FROM b JOIN a ON b.visitorid = a.visitorid AND b.event = a.event
        AND b.itemid IS NOT DISTINCT FROM a.itemid
        AND b.transactionid IS NOT DISTINCT FROM a.transactionid AND b.event_time = a.event_time
    WHERE b.sid <> a.sid
    GROUP BY 1, 2, 3"""

_MANIFEST = """
    SELECT drop_seq, CAST(delivered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivered_at
    FROM drop_manifest"""

DELIVERY_FRESHNESS = f"""
    WITH m AS ({_MANIFEST}),
         newest AS (
           SELECT m.drop_seq, m.delivered_at,
                  greatest((SELECT max(event_time) FROM ({CLEAN})),
                           (SELECT max(event_time) FROM ({CLEAN_DROPS}) d WHERE d.drop_seq <= m.drop_seq))
                    AS newest_event_time
           FROM m)
    SELECT drop_seq, delivered_at, newest_event_time,
           CASE WHEN delivered_at > newest_event_time + INTERVAL 6 HOUR THEN 'warn' ELSE 'pass' END
             AS status
    FROM newest"""

# Runs 0..10: run k stages raw events plus deliveries 1..k; each date keeps the rows of the last
# run whose window (on or after the run's date minus two days) included it, else run 0.
DELIVERY_RUNS = f"""
    SELECT 0 AS k, CAST(NULL AS DATE) AS as_of
    UNION ALL SELECT drop_seq, CAST(delivered_at AS DATE) FROM ({_MANIFEST})"""

RUN_HISTORY = f"""
    SELECT r.k, h.* FROM ({DELIVERY_RUNS}) r, ({CLEAN}) h
    UNION ALL
    SELECT r.k, d.* EXCLUDE (drop_seq) FROM ({DELIVERY_RUNS}) r JOIN ({CLEAN_DROPS}) d ON d.drop_seq <= r.k"""

REFRESH_FCT_EVENTS = f"""
    WITH staged AS ({stage_sql(sessionize_sql(RUN_HISTORY, part='k'), keep='k, ')}),
         last_run AS (
           SELECT d.event_date,
                  coalesce(max(r.k) FILTER (WHERE r.k > 0 AND d.event_date >= r.as_of - 2), 0) AS k
           FROM (SELECT DISTINCT event_date FROM staged) d, ({DELIVERY_RUNS}) r
           GROUP BY d.event_date)
    SELECT s.event_time, s.event_date, s.visitor_id, s.event_type, s.item_id, s.transaction_id,
           s.session_id, s.session_number, s.new_session, s.event_ts, s.prev_event_ts
    FROM staged s JOIN last_run l ON s.k = l.k AND s.event_date = l.event_date"""

FACT_DRIFT_REPORT = f"""
    WITH f AS (SELECT visitor_id, event_type, item_id, transaction_id, event_time,
                      count(*) AS fn, any_value(session_id) AS fsid
               FROM ({REFRESH_FCT_EVENTS}) GROUP BY ALL),
         g AS (SELECT visitor_id, event_type, item_id, transaction_id, event_time,
                      count(*) AS gn, any_value(session_id) AS gsid
               FROM ({FULL_STAGED}) GROUP BY ALL),
         j AS (SELECT coalesce(f.event_time, g.event_time) AS event_time,
                      coalesce(fn, 0) AS fn, coalesce(gn, 0) AS gn, fsid, gsid
               FROM f FULL OUTER JOIN g ON f.visitor_id = g.visitor_id
                 AND f.event_type = g.event_type
                 AND f.item_id IS NOT DISTINCT FROM g.item_id
                 AND f.transaction_id IS NOT DISTINCT FROM g.transaction_id
                 AND f.event_time = g.event_time)
    SELECT CAST(event_time AS DATE) AS event_date, CAST(sum(fn) AS BIGINT) AS fact_rows,
           CAST(sum(gn) AS BIGINT) AS full_rows,
           CAST(sum(greatest(gn - fn, 0)) AS BIGINT) AS missing_rows,
           CAST(sum(CASE WHEN fn > 0 AND fsid IS DISTINCT FROM gsid THEN fn ELSE 0 END) AS BIGINT)
             AS stale_rows
    FROM j GROUP BY 1"""

RUN_QUALITY_CHECKS = f"""
    WITH st AS ({STAGED}), fs AS ({FCT_SESSIONS}),
         checks AS (
      SELECT 'stg_sessionized_events' AS relation, 'not_null' AS rule, 'session_id' AS column_name,
             (SELECT count(*) FROM st WHERE session_id IS NULL) AS failures
      UNION ALL SELECT 'stg_sessionized_events', 'not_null', 'visitor_id',
             (SELECT count(*) FROM st WHERE visitor_id IS NULL)
      UNION ALL SELECT 'stg_sessionized_events', 'not_null', 'event_time',
             (SELECT count(*) FROM st WHERE event_time IS NULL)
      UNION ALL SELECT 'dim_users', 'not_null', 'visitor_id', 0
      UNION ALL SELECT 'dim_users', 'unique', 'visitor_id', 0
      UNION ALL SELECT 'fct_events', 'not_null', 'event_time',
             (SELECT count(*) FROM st WHERE event_time IS NULL)
      UNION ALL SELECT 'fct_events', 'not_null', 'event_type',
             (SELECT count(*) FROM st WHERE event_type IS NULL)
      UNION ALL SELECT 'fct_events', 'not_null', 'session_id',
             (SELECT count(*) FROM st WHERE session_id IS NULL)
      UNION ALL SELECT 'fct_sessions', 'not_null', 'session_id',
             (SELECT count(*) FROM fs WHERE session_id IS NULL)
      UNION ALL SELECT 'fct_sessions', 'not_null', 'session_start_time',
             (SELECT count(*) FROM fs WHERE session_start_time IS NULL)
      UNION ALL SELECT 'fct_sessions', 'not_null', 'event_count',
             (SELECT count(*) FROM fs WHERE event_count IS NULL)
      UNION ALL SELECT 'fct_sessions', 'unique', 'session_id',
             (SELECT count(*) FROM (SELECT session_id FROM fs GROUP BY 1 HAVING count(*) > 1))
      UNION ALL SELECT 'sessionized_events', 'freshness', 'event_time',
             (SELECT CASE WHEN TIMESTAMP '{HISTORY_AS_OF}' > max(event_time) + INTERVAL 6 HOUR
                          THEN 1 ELSE 0 END FROM st))
    SELECT relation, rule, column_name, CAST(failures AS BIGINT) AS failures,
           CASE WHEN failures = 0 THEN 'pass' WHEN rule = 'freshness' THEN 'warn' ELSE 'fail' END
             AS status
    FROM checks"""

PUBLISH_INSIGHT_VIEWS = f"""
    SELECT 'stg_sessionized_events' AS view_name, (SELECT count(*) FROM ({CLEAN})) AS rows
    UNION ALL SELECT 'event_type_lookup', 3
    UNION ALL SELECT 'kpi_conversion_rate', 1
    UNION ALL SELECT 'kpi_dropoff_funnel', (SELECT count(*) FROM ({KPI_DROPOFF_FUNNEL}))
    UNION ALL SELECT 'kpi_funnel_summary', 3
    UNION ALL SELECT 'kpi_event_volume_by_type', (SELECT count(*) FROM ({KPI_EVENT_VOLUME_BY_TYPE}))
    UNION ALL SELECT 'kpi_top_products', (SELECT count(*) FROM ({KPI_TOP_PRODUCTS}))
    UNION ALL SELECT 'kpi_top_products_named', (SELECT count(*) FROM ({KPI_TOP_PRODUCTS}))
    UNION ALL SELECT 'kpi_sessions_by_signup_cohort',
                     (SELECT count(*) FROM ({KPI_SESSIONS_BY_SIGNUP_COHORT}))
    UNION ALL SELECT 'kpi_daily_sessions', (SELECT count(*) FROM ({KPI_DAILY_SESSIONS}))"""

# Stream sessions over the whole log read at once: the merged rule, keyed by visitor. (Rows more
# than the watermark delay behind earlier rows may be ignored by a stream read in many batches.)
STREAM_SESSIONS = f"""
    SELECT visitorid, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS event_count, bool_or(event = 'view') AS with_view,
           bool_or(event = 'addtocart') AS with_cart, bool_or(event = 'transaction') AS with_txn
    FROM ({SESSIONIZE_MERGED}) GROUP BY visitorid, session_id"""

STREAM_SESSION_WINDOWS = f"""
    SELECT visitorid, session_start, session_end, event_count FROM ({STREAM_SESSIONS})"""

STREAM_DAILY_SESSIONS = f"""
    SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions
    FROM ({STREAM_SESSIONS}) GROUP BY 1"""

STREAM_CONVERSION_RATE = f"""
    SELECT CASE WHEN count(*) = 0 THEN NULL
                ELSE CAST(count_if(with_txn) AS DOUBLE) / count(*) END AS conversion_rate
    FROM ({STREAM_SESSIONS})"""

STREAM_FUNNEL_SUMMARY = f"""
    SELECT l.event_type, l.display_name,
           CAST(CASE l.event_type WHEN 'view' THEN count_if(s.with_view)
                                  WHEN 'addtocart' THEN count_if(s.with_cart)
                                  ELSE count_if(s.with_txn) END AS BIGINT) AS sessions
    FROM ({EVENT_TYPE_LOOKUP}) l LEFT JOIN ({STREAM_SESSIONS}) s ON true
    GROUP BY l.event_type, l.display_name"""

STREAM_SESSION_WINDOWS_ISOLATED = f"""
    SELECT session_id, visitorid, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS event_count, count_if(event = 'transaction') > 0 AS has_purchase
    FROM ({SESSIONIZE_CLICKSTREAM}) GROUP BY session_id, visitorid"""

# Job name -> SQL statement of its result.
JOB_SQL = {
    "clean_clickstream": CLEAN_CLICKSTREAM,
    "quarantine_rejected_events": QUARANTINE_REJECTED_EVENTS,
    "clean_rejection_summary": CLEAN_REJECTION_SUMMARY,
    "sessionize_clickstream": SESSIONIZE_CLICKSTREAM,
    "sessionize_merged": SESSIONIZE_MERGED,
    "load_staging_events": LOAD_STAGING_EVENTS,
    "load_event_partitions": LOAD_EVENT_PARTITIONS,
    "stage_sessionized_events": STAGE_SESSIONIZED_EVENTS,
    "build_dim_users": BUILD_DIM_USERS,
    "build_marts": BUILD_MARTS,
    "resume_after_stop": RESUME_AFTER_STOP,
    "reconcile_stage_counts": RECONCILE_STAGE_COUNTS,
    "refresh_fct_events": REFRESH_FCT_EVENTS,
    "refresh_fct_sessions": REFRESH_FCT_SESSIONS,
    "full_refresh_marts": FULL_REFRESH_MARTS,
    "fact_drift_report": FACT_DRIFT_REPORT,
    "late_event_session_changes": LATE_EVENT_SESSION_CHANGES,
    "delivery_freshness": DELIVERY_FRESHNESS,
    "run_quality_checks": RUN_QUALITY_CHECKS,
    "publish_insight_views": PUBLISH_INSIGHT_VIEWS,
    "kpi_conversion_rate": KPI_CONVERSION_RATE,
    "kpi_conversion_rate_merged": KPI_CONVERSION_RATE_MERGED,
    "kpi_dropoff_funnel": KPI_DROPOFF_FUNNEL,
    "kpi_funnel_summary": KPI_FUNNEL_SUMMARY,
    "kpi_event_volume_by_type": KPI_EVENT_VOLUME_BY_TYPE,
    "kpi_top_products": KPI_TOP_PRODUCTS,
    "kpi_top_products_named": KPI_TOP_PRODUCTS_NAMED,
    "kpi_sessions_by_signup_cohort": KPI_SESSIONS_BY_SIGNUP_COHORT,
    "kpi_daily_sessions": KPI_DAILY_SESSIONS,
    "kpi_daily_active_sessions_touch": KPI_DAILY_ACTIVE_SESSIONS_TOUCH,
    "filter_event_volume": FILTER_EVENT_VOLUME,
    "filter_signup_cohorts": FILTER_SIGNUP_COHORTS,
    "session_stage_flags": SESSION_STAGE_FLAGS,
    "product_purchase_counts": PRODUCT_PURCHASE_COUNTS,
    "visitor_first_session": VISITOR_FIRST_SESSION,
    "session_id_collisions": SESSION_ID_COLLISIONS,
    "session_length_distribution": SESSION_LENGTH_DISTRIBUTION,
    "session_mode_summary": SESSION_MODE_SUMMARY,
    "session_count_by_gap": SESSION_COUNT_BY_GAP,
}
