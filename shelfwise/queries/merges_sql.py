"""DuckDB reference SQL for the queries in `shelfwise.queries.merges`, using full rebuilds."""

from shelfwise.queries.features_sql import (
    IN_WINDOW,
    ROLLING_WINDOW,
    USER_DAILY_ACTIVITY,
    co_visitation_sql,
    daily_activity_sql,
    interactions_sql,
)
from shelfwise.queries.loading_sql import ACCEPTED_MESSAGES
from shelfwise.queries.serving_sql import BROWSE_RESPONSES, RECOMMENDATION_RESPONSES

WINDOW_WITH_MESSAGES = f"""
    SELECT * FROM (FROM fact_events UNION ALL BY NAME ({ACCEPTED_MESSAGES})) WHERE {IN_WINDOW}"""

_INSERTED = f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({ACCEPTED_MESSAGES}))
    ANTI JOIN fact_events USING (event_id)
    QUALIFY event_id IS NULL OR message_id = min(message_id) OVER (PARTITION BY event_id)"""

MERGE_NEW_EVENTS = f"""
    WITH inserted AS ({_INSERTED})
    SELECT event_date, count(*) - count(message_id) AS rows_before,
           count(message_id) AS rows_inserted, count(*) AS rows_after,
           coalesce(sum(quantity) FILTER (message_id IS NOT NULL), 0)::BIGINT AS inserted_quantity
    FROM (FROM fact_events UNION ALL BY NAME FROM inserted) GROUP BY event_date"""

MERGE_RECENT_ACTIVITY = f"""
    WITH stored AS ({USER_DAILY_ACTIVITY}), fresh AS ({daily_activity_sql(WINDOW_WITH_MESSAGES)})
    SELECT *, 'kept' AS action FROM stored WHERE event_date < DATE '2026-03-30'
    UNION ALL
    SELECT fresh.*, if(stored.events IS NULL, 'inserted', 'replaced')
    FROM fresh LEFT JOIN stored
        ON fresh.user_id IS NOT DISTINCT FROM stored.user_id
        AND fresh.event_date = stored.event_date
    WHERE fresh.event_date >= DATE '2026-03-30'"""

MERGE_RECENT_INTERACTIONS = f"""
    SELECT fresh.*,
           CASE WHEN stored.interactions IS NULL THEN 'inserted'
                WHEN stored.interactions = fresh.interactions AND stored.purchases = fresh.purchases
                     AND stored.last_event_ts IS NOT DISTINCT FROM fresh.last_event_ts THEN 'kept'
                ELSE 'updated' END AS action
    FROM ({interactions_sql(WINDOW_WITH_MESSAGES)}) fresh
    LEFT JOIN ({interactions_sql("FROM fact_events WHERE event_date >= DATE '2026-02-28'")}) stored
        ON fresh.user_id IS NOT DISTINCT FROM stored.user_id
        AND fresh.product_id IS NOT DISTINCT FROM stored.product_id"""

MERGE_CO_VISITATION = f"""
    SELECT fresh.*, coalesce(stored.co_occurrences, 0) AS previous_count
    FROM ({co_visitation_sql(WINDOW_WITH_MESSAGES)}) fresh
    LEFT JOIN ({co_visitation_sql(ROLLING_WINDOW, min_count=1)}) stored
        ON fresh.product_a IS NOT DISTINCT FROM stored.product_a
        AND fresh.product_b IS NOT DISTINCT FROM stored.product_b"""

MERGE_AND_SERVE = f"""
    WITH merged_events AS MATERIALIZED (
        FROM fact_events UNION ALL BY NAME
        SELECT * REPLACE (coalesce(event_id, 'msg-' || message_id) AS event_id) FROM ({_INSERTED}))
    SELECT request_id, rank, 'recommend' AS endpoint, product_id, blended_score AS score, source,
           category, pop_score, blended_score
    FROM ({RECOMMENDATION_RESPONSES.replace("fact_events", "merged_events")})
    UNION ALL BY NAME
    FROM ({BROWSE_RESPONSES.replace("fact_events", "merged_events")})"""
