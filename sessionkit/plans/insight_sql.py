"""Plain-SQL statements of what the insight jobs return (see ``sql_statements`` for the dialect).

They are written the direct way: every purchase looks through all views, every instant counts all open
sessions. Approximate reports are stated exactly here; tests allow for their error.
"""

from __future__ import annotations

from sessionkit.config import UNKNOWN_PRODUCT
from sessionkit.plans import sql_statements as base

_ITEMS = f"""
    SELECT DISTINCT transaction_id, item_id FROM ({base.STAGED})
    WHERE event_type = 'transaction' AND transaction_id IS NOT NULL AND item_id IS NOT NULL"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH i AS ({_ITEMS}), n AS (SELECT item_id, count(*) AS n FROM i GROUP BY item_id)
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS purchases,
           any_value(na.n) AS purchases_a, any_value(nb.n) AS purchases_b
    FROM i a JOIN i b ON a.transaction_id = b.transaction_id AND a.item_id < b.item_id
    JOIN n na ON na.item_id = a.item_id JOIN n nb ON nb.item_id = b.item_id
    GROUP BY a.item_id, b.item_id"""

RECOMMEND_PRODUCTS = f"""
    WITH p AS ({PRODUCTS_BOUGHT_TOGETHER}),
         b AS (SELECT DISTINCT visitor_id, item_id FROM ({base.STAGED})
               WHERE event_type IN ('addtocart', 'transaction') AND item_id IS NOT NULL),
         s AS (SELECT b.visitor_id, CASE WHEN b.item_id = p.item_a THEN p.item_b ELSE p.item_a END AS item_id,
                      sum(p.purchases) AS score
               FROM b JOIN p ON b.item_id IN (p.item_a, p.item_b) GROUP BY 1, 2),
         r AS (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, item_id) AS rank
               FROM s ANTI JOIN b USING (visitor_id, item_id))
    SELECT visitor_id, rank, item_id, coalesce(c.product_name, '{UNKNOWN_PRODUCT}') AS product_name, score
    FROM r LEFT JOIN product_catalog c USING (item_id) WHERE rank <= 5"""

KPI_PRODUCT_FUNNEL = f"""
    SELECT e.item_id, coalesce(any_value(c.product_name), '{UNKNOWN_PRODUCT}') AS product_name,
           count(DISTINCT session_id) FILTER (event_type = 'view') AS view_sessions,
           count(DISTINCT session_id) FILTER (event_type = 'addtocart') AS cart_sessions,
           count(DISTINCT session_id) FILTER (event_type = 'transaction') AS purchase_sessions
    FROM ({base.STAGED}) e LEFT JOIN product_catalog c ON c.item_id = e.item_id
    WHERE event_type IN ('view', 'addtocart', 'transaction') GROUP BY e.item_id"""

CREDIT_PURCHASES_TO_VIEWS = f"""
    WITH e AS ({base.STAGED}),
         p AS (SELECT *, row_number() OVER () AS n FROM e WHERE event_type = 'transaction')
    SELECT any_value(p.visitor_id) AS visitor_id, any_value(p.item_id) AS item_id,
           any_value(p.transaction_id) AS transaction_id, any_value(p.event_time) AS purchase_time,
           max(v.event_time) AS view_time, arg_max(v.session_id, v.event_time) AS view_session_id
    FROM p LEFT JOIN e v ON v.event_type = 'view' AND v.visitor_id = p.visitor_id
                        AND v.item_id = p.item_id AND v.event_time < p.event_time
    GROUP BY p.n"""

ORDERED_FUNNEL = f"""
    WITH e AS (SELECT DISTINCT visitor_id, event_type, event_time, event_date FROM ({base.STAGED})),
         v AS (SELECT * FROM e WHERE event_type = 'view'),
         c AS (SELECT v.event_date, v.visitor_id, v.event_time AS viewed, c.event_time AS carted
               FROM v JOIN e c ON c.visitor_id = v.visitor_id AND c.event_type = 'addtocart'
                AND c.event_time > v.event_time AND c.event_time <= v.event_time + INTERVAL 7 DAY),
         t AS (SELECT c.event_date, c.visitor_id
               FROM c JOIN e t ON t.visitor_id = c.visitor_id AND t.event_type = 'transaction'
                AND t.event_time > c.carted AND t.event_time <= c.viewed + INTERVAL 7 DAY)
    SELECT d.event_date, d.viewers,
           (SELECT count(DISTINCT visitor_id) FROM c WHERE c.event_date = d.event_date) AS carted,
           (SELECT count(DISTINCT visitor_id) FROM t WHERE t.event_date = d.event_date) AS bought
    FROM (SELECT event_date, count(DISTINCT visitor_id) AS viewers FROM v GROUP BY event_date) d"""

ABANDONED_CARTS = f"""
    WITH e AS ({base.STAGED}),
         c AS (SELECT visitor_id, item_id, max(event_time) AS last_cart_time FROM e
               WHERE event_type = 'addtocart' AND item_id IS NOT NULL GROUP BY ALL)
    SELECT c.visitor_id, c.item_id, coalesce(n.product_name, '{UNKNOWN_PRODUCT}') AS product_name, c.last_cart_time
    FROM c LEFT JOIN product_catalog n ON n.item_id = c.item_id
    WHERE NOT EXISTS (SELECT 1 FROM e t WHERE t.event_type = 'transaction' AND t.visitor_id = c.visitor_id
                      AND t.item_id = c.item_id AND t.event_time >= c.last_cart_time)"""

PEAK_CONCURRENT_SESSIONS = f"""
    WITH s AS ({base.FCT_SESSIONS}),
         h AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', session_start_time), session_end_time,
                                                      INTERVAL 1 HOUR)) AS hour_start FROM s),
         m AS (SELECT hour_start, hour_start AS at FROM h
               UNION SELECT date_trunc('hour', session_start_time), session_start_time FROM s)
    SELECT hour_start, max(n) AS peak_sessions
    FROM (SELECT m.hour_start, m.at, count(*) AS n
          FROM m JOIN s ON s.session_start_time <= m.at AND s.session_end_time >= m.at GROUP BY ALL)
    GROUP BY hour_start"""

ROLLING_ACTIVE_VISITORS = f"""
    WITH e AS (SELECT DISTINCT event_date, visitor_id FROM ({base.STAGED}))
    SELECT d.event_date, CAST(count(DISTINCT e.visitor_id) AS DOUBLE) AS active_visitors
    FROM (SELECT DISTINCT event_date FROM e) d
    JOIN e ON e.event_date BETWEEN d.event_date - 27 AND d.event_date
    GROUP BY d.event_date"""

SESSION_DURATIONS = f"""
    SELECT session_start_date AS session_date,
           (epoch_ms(session_end_time) - epoch_ms(session_start_time)) / 1000 AS seconds
    FROM ({base.FCT_SESSIONS})"""

SESSION_COUNTS_BY_ANY_MIX = f"""
    SELECT session_date, first_event, signup_month, count(DISTINCT session_id) AS sessions,
           count(DISTINCT visitor_id) AS visitors
    FROM (SELECT session_start_date AS session_date, first_event, session_id, visitor_id,
                 strftime(min(session_start_time) OVER (PARTITION BY visitor_id), '%Y-%m') AS signup_month
          FROM ({base.FCT_SESSIONS}))
    GROUP BY CUBE (session_date, first_event, signup_month)"""

# Job name -> SQL statement of its result, for those with an exact one.
JOB_SQL = {
}
