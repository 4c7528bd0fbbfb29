"""DuckDB reference SQL for the queries in `shelfwise.queries.reports`."""

from shelfwise.queries.features_sql import IN_WINDOW, PURCHASES, ROLLING_WINDOW
from shelfwise.queries.loading_sql import string_attribute_sql

SESSION_FUNNEL = f"""
    WITH steps AS (
        {ROLLING_WINDOW}
        AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL),
    looked AS (
        SELECT session_id, product_id, min(event_ts) AS viewed_at
        FROM steps WHERE event_type = 'view' GROUP BY ALL),
    added AS (
        SELECT session_id, product_id, min(event_ts) AS carted_at
        FROM steps JOIN looked USING (session_id, product_id)
        WHERE event_type = 'add_to_cart' AND event_ts >= viewed_at GROUP BY ALL),
    bought AS (
        SELECT session_id, product_id, min(event_ts) AS purchased_at
        FROM steps JOIN added USING (session_id, product_id)
        WHERE event_type = 'purchase' AND event_ts >= carted_at GROUP BY ALL)
    SELECT product_id, count(*) AS viewed, count(carted_at) AS carted,
           count(purchased_at) AS purchased, count(purchased_at) / count(*) AS conversion
    FROM looked LEFT JOIN added USING (session_id, product_id)
    LEFT JOIN bought USING (session_id, product_id) GROUP BY product_id"""

ABANDONED_CARTS = f"""
    WITH judged AS (
        SELECT *, NOT EXISTS (
            FROM fact_events bought
            WHERE bought.event_type = 'purchase' AND bought.user_id = added.user_id
              AND bought.product_id = added.product_id
              AND bought.event_ts BETWEEN added.event_ts AND added.event_ts + INTERVAL 24 HOUR
        ) AS left_behind
        FROM fact_events added
        WHERE event_type = 'add_to_cart' AND {IN_WINDOW} AND user_id IS NOT NULL
          AND product_id IS NOT NULL AND event_ts <= TIMESTAMPTZ '2026-03-30 22:00:00+00')
    SELECT event_date, currency, count(*) AS additions, count(*) FILTER (left_behind) AS abandoned,
           coalesce(sum(price * quantity) FILTER (left_behind), 0) AS abandoned_value
    FROM judged GROUP BY ALL"""

TRAFFIC_BY_CHANNEL = f"""
    SELECT (3 - grouping(source) - grouping(device) - grouping(referrer))::INT AS depth,
           source, device, referrer, count(*) AS events, {PURCHASES},
           count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
    FROM (
        SELECT *, {string_attribute_sql("device")} AS device, {string_attribute_sql("referrer")} AS referrer
        FROM fact_events WHERE {IN_WINDOW})
    GROUP BY ROLLUP (source, device, referrer) HAVING count(*) > 0"""

WEEKLY_RETENTION = """
    WITH weeks AS (
        SELECT user_id, date_trunc('week', event_date)::DATE AS monday,
               min(monday) OVER (PARTITION BY user_id) AS cohort_week
        FROM fact_events WHERE user_id IS NOT NULL AND event_date <= DATE '2026-03-31'),
    cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
           count(DISTINCT user_id) AS active_users, cohort_users,
           count(DISTINCT user_id) / cohort_users AS retention
    FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, monday, cohort_users"""

DAILY_ORDER_REVENUE = """
    SELECT order_date, currency, status, payment_method, count(*) AS order_count,
           count(DISTINCT user_id) AS buyers, sum(order_total) AS total, max(order_total) AS largest
    FROM (SELECT DISTINCT * FROM fact_orders) GROUP BY ALL"""

CATEGORY_REVENUE_BY_COUNTRY = """
    WITH completed AS (
        SELECT order_id, min(user_id) AS user_id FROM fact_orders GROUP BY order_id
        HAVING count(*) = count(*) FILTER (status = 'completed')),
    countries AS (SELECT user_id, min(country) AS country FROM dim_users GROUP BY ALL),
    categories AS (SELECT product_id, min(category) AS category FROM dim_products GROUP BY ALL)
    SELECT country, category, currency, count(DISTINCT order_id) AS order_count,
           sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS revenue
    FROM fact_order_items JOIN completed USING (order_id)
    LEFT JOIN countries USING (user_id) LEFT JOIN categories USING (product_id) GROUP BY ALL"""

BOUGHT_TOGETHER = """
    WITH lines AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
        FROM (SELECT DISTINCT order_id, product_id FROM fact_order_items
              WHERE order_id IS NOT NULL AND product_id IS NOT NULL))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
           count(*) / a.holding AS confidence,
           count(*) / a.holding / (b.holding / (SELECT count(DISTINCT order_id) FROM lines)) AS lift
    FROM lines a JOIN lines b USING (order_id) WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.holding, b.holding HAVING count(*) >= 2"""

PURCHASE_ATTRIBUTION = f"""
    WITH bought AS MATERIALIZED (
        SELECT row_number() OVER () AS purchase, user_id, event_ts, currency,
               coalesce(price * quantity, 0) AS worth
        FROM ({ROLLING_WINDOW}) WHERE event_type = 'purchase'),
    visits AS (
        SELECT user_id, session_id, source, min(epoch_us(event_ts)) AS began FROM fact_events
        WHERE session_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL),
    touches AS (
        SELECT began IS NOT NULL AS attributed, source, currency, worth,
               row_number() OVER (own ORDER BY began, source NULLS FIRST) = 1 AS is_first,
               row_number() OVER (own ORDER BY began DESC, source NULLS FIRST) = 1 AS is_last,
               1 / count(*) OVER own AS share
        FROM bought LEFT JOIN visits ON bought.user_id = visits.user_id
            AND epoch_us(event_ts) - began BETWEEN 0 AND 720 * 3600000000
        WINDOW own AS (PARTITION BY purchase))
    SELECT attributed, source, currency,
           count(*) FILTER (is_first) AS first_purchases,
           count(*) FILTER (is_last) AS last_purchases, sum(share) AS linear_purchases,
           sum(if(is_first, worth, 0)) AS first_revenue, sum(if(is_last, worth, 0)) AS last_revenue,
           sum(worth::DOUBLE * share) AS linear_revenue
    FROM touches GROUP BY ALL"""
