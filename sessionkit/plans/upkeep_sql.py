"""Plain-SQL statements of what the upkeep jobs return (see ``sql_statements`` for the dialect)."""

from __future__ import annotations

from sessionkit.plans import sql_statements as base

AS_OF = "2025-07-15 18:00:00"
AS_OF_GAP = 900
RETENTION_START = "2025-04-14 00:00:00"

DEDUPLICATE_RESENT_EVENTS = f"""
    SELECT visitorid, event, itemid, transactionid, event_time, event_date,
           count(*) AS copies, min(delivery) AS first_delivery
    FROM (SELECT *, 0 AS delivery FROM ({base.CLEAN})
          UNION ALL SELECT * FROM ({base.CLEAN_DROPS}))
    GROUP BY ALL"""

# After run r, each date of the event fact holds the rows of the last run up to r whose window reached it.
APPLY_DELIVERIES_TO_MARTS = f"""
    WITH runs AS ({base.DELIVERY_RUNS}),
         staged AS ({base.stage_sql(base.sessionize_sql(base.RUN_HISTORY, part='k'), keep='k, ')}),
         last_run AS (
           SELECT r.k AS run, d.event_date,
                  coalesce(max(x.k) FILTER (WHERE x.k BETWEEN 1 AND r.k AND d.event_date >= x.as_of - 2), 0) AS k
           FROM runs r, (SELECT DISTINCT event_date FROM staged) d, runs x
           GROUP BY r.k, d.event_date),
         fact AS (SELECT l.run, s.session_id, s.event_type
                  FROM staged s JOIN last_run l ON s.k = l.k AND s.event_date = l.event_date),
         shown AS (SELECT run, count_if(event_type IN ('view', 'addtocart', 'transaction')) AS known_events,
                          count(DISTINCT session_id) FILTER (WHERE event_type = 'transaction')
                            / count(DISTINCT session_id) AS conversion_rate
                   FROM fact GROUP BY run),
         started AS (SELECT k, session_id, visitor_id, CAST(min(event_time) AS DATE) AS day
                     FROM staged GROUP BY k, session_id, visitor_id),
         days AS (SELECT k, count(DISTINCT (day, session_id)) AS sessions FROM started GROUP BY k),
         whole AS (SELECT k, count(*) AS staged_rows, count(DISTINCT visitor_id) AS visitors FROM staged GROUP BY k)
    SELECT k AS drop_seq, staged_rows, known_events, sessions, conversion_rate, visitors
    FROM whole JOIN days USING (k) JOIN shown ON run = k WHERE k > 0"""

_DELIVERED = f"""
    SELECT * FROM ({base.CLEAN})
    UNION ALL
    SELECT * EXCLUDE (drop_seq) FROM ({base.CLEAN_DROPS})
    WHERE drop_seq IN (SELECT drop_seq FROM drop_manifest WHERE delivered_at <= TIMESTAMP '{AS_OF}')"""
_AS_OF_STAGED = base.stage_sql(base.sessionize_sql(_DELIVERED, AS_OF_GAP))

REBUILD_MARTS_AS_OF = f"""
    SELECT visitor_id, TIMESTAMP '{AS_OF}' AS created_at, count(*) AS events,
           count(DISTINCT session_id) AS sessions
    FROM ({_AS_OF_STAGED}) GROUP BY visitor_id"""

_GONE = f"""
    SELECT visitorid FROM ({base.CLEAN}) GROUP BY visitorid
    HAVING max(event_time) < TIMESTAMP '{RETENTION_START}'"""


def _removed(name: str, rows: str, visitor: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, count_if(g.visitorid IS NOT NULL) AS rows_removed,
           count_if(g.visitorid IS NULL) AS rows_left
    FROM ({rows}) t LEFT JOIN ({_GONE}) g ON t.{visitor} = g.visitorid"""


ERASE_VISITORS = " UNION ALL ".join(
    [
        _removed("clean_events", base.CLEAN, "visitorid"),
        _removed("quarantined_events", base.QUARANTINE_REJECTED_EVENTS, "visitorid"),
        _removed("sessionized_events", base.CLEAN, "visitorid"),
        _removed("fct_events", base.CLEAN, "visitorid"),
        _removed("fct_sessions", base.FCT_SESSIONS, "visitor_id"),
        _removed("dim_users", f"SELECT DISTINCT visitorid FROM ({base.CLEAN})", "visitorid"),
    ]
)

EXCLUDE_CRAWLERS = f"""
    SELECT visitorid, count(*) AS events, max(n) AS peak_events
    FROM (SELECT visitorid, count(*) OVER (PARTITION BY visitorid ORDER BY event_time
                                           RANGE BETWEEN INTERVAL 1800 SECOND PRECEDING AND CURRENT ROW) AS n
          FROM ({base.CLEAN}))
    GROUP BY visitorid HAVING max(n) > 120"""

# Job name -> SQL statement of its result.
JOB_SQL = {
}
