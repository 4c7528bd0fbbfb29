"""Brute-force DuckDB reference SQL for `shelfwise.queries.evaluation`."""

from shelfwise.queries.features_sql import (
    PURCHASES,
    RATED_EVENTS,
    VIEWS,
    co_visitation_sql,
)
from shelfwise.queries.serving_sql import PREDICTION, build_recommendations_sql
from shelfwise.queries.similarity_sql import build_top_edges_sql

_HISTORY = (
    "FROM fact_events WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-24'"
)
_LAST_WEEK = (
    "FROM fact_events WHERE event_date BETWEEN DATE '2026-03-25' AND DATE '2026-03-31'"
)
_SPLIT_EVENTS = f"""
    SELECT *, (('0x' || left(md5(user_id || '|' || product_id), 8))::BIGINT % 10)::INT AS bucket,
           if(bucket < 2, 'holdout', 'train') AS split
    FROM ({RATED_EVENTS})"""

HOLDOUT_SPLIT = (
    f"SELECT user_id, product_id, rating, bucket, split FROM ({_SPLIT_EVENTS})"
)

EVALUATE_POPULARITY_RANKING = f"""
    WITH events AS ({_SPLIT_EVENTS}),
    sizes AS (SELECT unnest([1, 5, 10, 30]) AS k),
    shown AS (
        SELECT product_id, {VIEWS}, {PURCHASES},
               row_number() OVER (ORDER BY views DESC, purchases DESC, product_id) AS place
        FROM events WHERE split = 'train' GROUP BY product_id),
    by_user AS (
        SELECT k, user_id, count(DISTINCT product_id) AS relevant,
               count(DISTINCT product_id) FILTER (place <= k) AS found
        FROM events LEFT JOIN shown USING (product_id), sizes WHERE split = 'holdout' GROUP BY ALL)
    SELECT k, count(user_id) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
           avg(found / k) AS mean_precision, avg(found / relevant) AS mean_recall
    FROM sizes LEFT JOIN by_user USING (k) GROUP BY k"""

EVALUATE_SIMILAR_ITEMS = f"""
    WITH steps AS (
        SELECT event_date, product_id AS went_to, lag(product_id) OVER (
            PARTITION BY session_id
            ORDER BY event_ts, event_id NULLS FIRST, product_id, event_date) AS came_from
        {_LAST_WEEK} AND session_id IS NOT NULL AND event_ts IS NOT NULL AND product_id IS NOT NULL)
    SELECT event_date, count(*) AS moves, count(rank) AS hits, count(rank) / count(*) AS hit_rate,
           avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank
    FROM steps LEFT JOIN ({build_top_edges_sql(co_visitation_sql(_HISTORY))})
        ON came_from = product_id AND went_to = similar_product
    WHERE came_from <> went_to GROUP BY event_date"""

BLEND_ALPHA_SWEEP = f"""
    WITH alphas AS (SELECT unnest([0, 0.3, 0.5, 0.7, 0.9, 1])::DOUBLE AS alpha),
    scores AS (
        SELECT product_id, views / nullif(max(views) OVER (), 0) AS pop_score
        FROM (SELECT product_id, {VIEWS} {_HISTORY} AND product_id IS NOT NULL GROUP BY ALL)),
    relevant AS (SELECT DISTINCT user_id, product_id {_LAST_WEEK} AND product_id IS NOT NULL),
    shown AS (
        SELECT alpha, user_id, product_id
        FROM ({build_recommendations_sql("FROM relevant", 30)}) LEFT JOIN scores USING (product_id), alphas
        QUALIFY row_number() OVER (PARTITION BY alpha, user_id ORDER BY
            alpha * predicted_rating + (1 - alpha) * coalesce(pop_score, 0) DESC,
            product_id) <= 10),
    by_user AS (
        SELECT alpha, user_id, count(*) AS wanted, count(shown.product_id) AS found
        FROM (FROM relevant SEMI JOIN user_embeddings USING (user_id), alphas)
        LEFT JOIN shown USING (alpha, user_id, product_id) GROUP BY ALL)
    SELECT alpha, count(user_id) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
           avg(found / wanted) AS mean_recall,
           (SELECT count(DISTINCT product_id) FROM shown WHERE shown.alpha = alphas.alpha)
               AS products_shown
    FROM alphas LEFT JOIN by_user USING (alpha) GROUP BY alpha"""

STORED_MODEL_DRIFT = f"""
    SELECT event_date, count(*) AS ratings, count({PREDICTION}) AS scored,
           count(*) - count(u.embedding) AS unknown_user,
           count(*) - count(p.embedding) AS unknown_product,
           sqrt(avg((rating - {PREDICTION}) ** 2)) AS rmse, avg(abs(rating - {PREDICTION})) AS mae
    FROM ({RATED_EVENTS})
    LEFT JOIN user_embeddings u USING (user_id) LEFT JOIN product_embeddings p USING (product_id)
    GROUP BY event_date"""
