"""DuckDB batch reference queries for the final tables of `shelfwise.queries.streams`."""

from shelfwise.queries.features_sql import (
    CO_VISITATION,
    IN_WINDOW,
    PRODUCT_POPULARITY,
    co_visitation_sql,
    daily_activity_sql,
    popularity_sql,
)
from shelfwise.queries.loading_sql import ACCEPTED_MESSAGES, PARSED_MESSAGES
from shelfwise.queries.merges_sql import WINDOW_WITH_MESSAGES

STREAM_DAILY_ACTIVITY = daily_activity_sql(f"{ACCEPTED_MESSAGES} AND {IN_WINDOW}")
STREAM_PRODUCT_POPULARITY = (
    f"SELECT * EXCLUDE (partition_date) FROM ({PRODUCT_POPULARITY})"
)
STREAM_CO_VISITATION = CO_VISITATION
MESSAGES_TO_POPULARITY = popularity_sql(WINDOW_WITH_MESSAGES)


def _build_period_start_sql(timestamp: str, hours: int) -> str:
    return f"timezone('UTC', time_bucket(INTERVAL {hours} HOUR, timezone('UTC', {timestamp})))"


STREAM_TRENDING = f"""
    WITH totals AS (
        SELECT {_build_period_start_sql("event_ts", 6)} - to_hours(6 * back) AS window_start,
               product_id, count(*) AS views
        FROM fact_events, range(4) AS starts(back)
        WHERE event_type = 'view' AND product_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
    SELECT window_start,
           row_number() OVER (
               PARTITION BY window_start ORDER BY views DESC, product_id)::INT AS rank,
           product_id, views
    FROM totals QUALIFY rank <= 10"""

STREAM_INGEST_HEALTH = f"""
    SELECT {_build_period_start_sql("publish_ts", 1)} AS publish_hour,
           count(*) AS deliveries, count(DISTINCT message_id) AS messages,
           count(*) - count(reason) AS accepted, count(reason) AS rejected,
           count(*) FILTER (reason IS NULL AND event_id IS NULL) AS without_id,
           count(*) FILTER (reason IS NULL AND event_ts < publish_ts - INTERVAL 1 HOUR) AS late,
           count(*) FILTER (reason IS NULL AND event_ts > publish_ts) AS future
    FROM ({PARSED_MESSAGES}) GROUP BY ALL"""


def _build_feature_counts_sql(events_sql: str) -> str:
    return f"""
        SELECT 'user_daily_activity' AS table_name, user_id AS key_a, event_date::VARCHAR AS key_b,
               events AS total, purchases, revenue
        FROM ({daily_activity_sql(events_sql)})
        UNION ALL SELECT 'product_popularity', product_id, category, views, purchases, revenue
        FROM ({popularity_sql(events_sql)})
        UNION ALL SELECT 'co_visitation', *, NULL, NULL FROM ({co_visitation_sql(events_sql)})"""


ROLL_LIVE_FEATURES = f"""
    SELECT table_name, key_a, key_b, max(earlier) AS count_before, max(total) AS count_after,
           max(purchases) AS purchases, max(revenue) AS revenue
    FROM (
        SELECT table_name, key_a, key_b, total AS earlier
        FROM ({_build_feature_counts_sql("FROM fact_events WHERE event_date >= DATE '2026-02-22'")})
        UNION ALL BY NAME FROM ({_build_feature_counts_sql(WINDOW_WITH_MESSAGES)}))
    GROUP BY ALL"""
