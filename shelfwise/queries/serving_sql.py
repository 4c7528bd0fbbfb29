"""Brute-force DuckDB reference SQL for the queries in `shelfwise.queries.serving`."""

from shelfwise.queries.features_sql import (
    CO_VISITATION,
    INTERACTIONS_FOR_ML,
    POPULARITY_SCORES,
    PRODUCT_POPULARITY,
    popularity_sql,
)

POPULARITY_ORDER = """views DESC, purchases DESC, revenue DESC NULLS LAST,
                   product_id NULLS FIRST, category NULLS FIRST"""
PREDICTION = "list_dot_product(u.embedding, p.embedding)"
_RECENT_PRODUCT_POPULARITY = popularity_sql(
    "FROM fact_events WHERE event_date >= DATE '2026-03-29'"
)
_REQUESTING_USERS = """
    SELECT DISTINCT user_id FROM recommendation_requests
    WHERE endpoint = 'recommend' AND user_id IS NOT NULL"""
_WARM_USERS = f"SELECT user_id FROM user_embeddings SEMI JOIN ({INTERACTIONS_FOR_ML}) USING (user_id)"
_WARM_REQUESTING_USERS = f"({_REQUESTING_USERS}) INTERSECT ({_WARM_USERS})"
_COLD_REQUESTING_USERS = f"({_REQUESTING_USERS}) EXCEPT ({_WARM_USERS})"
_VALID_REQUESTS = """
    FROM (SELECT * REPLACE (coalesce(top_k, 10)::HUGEINT AS top_k, coalesce(alpha, 0.7) AS alpha,
                            coalesce(page_offset, 0)::HUGEINT AS page_offset)
          FROM recommendation_requests)
    WHERE top_k >= 1 AND alpha BETWEEN 0 AND 1 AND page_offset >= 0"""


def build_recommendations_sql(
    users_query: str, top_k: int | None, predicate: str = "true"
) -> str:
    """Build SQL that ranks eligible products per user, limited to `top_k` if set."""
    return f"""
        SELECT u.user_id,
               row_number() OVER (
                   PARTITION BY u.user_id ORDER BY {PREDICTION} DESC, p.product_id)::INT AS rank,
               p.product_id, {PREDICTION} AS predicted_rating
        FROM (FROM user_embeddings SEMI JOIN ({users_query}) USING (user_id)) u, product_embeddings p
        WHERE {predicate} QUALIFY {f"rank <= {top_k}" if top_k else "true"}"""


def _build_top_ten_sql(popularity_query: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {POPULARITY_ORDER})::INT AS rank,
               product_id, category, views, purchases, revenue
        FROM ({popularity_query}) QUALIFY rank <= 10"""


COLD_START_LIST = _build_top_ten_sql(PRODUCT_POPULARITY)
TRENDING_PRODUCTS = _build_top_ten_sql(_RECENT_PRODUCT_POPULARITY)

TOP_BY_CATEGORY = f"""
    SELECT category,
           row_number() OVER (PARTITION BY category ORDER BY {POPULARITY_ORDER})::INT AS rank,
           product_id, views, purchases, revenue
    FROM ({PRODUCT_POPULARITY}) QUALIFY rank <= 10"""

ROUTE_USERS = f"""
    SELECT user_id, user_id IN (SELECT user_id FROM ({INTERACTIONS_FOR_ML})) AS has_ratings,
           user_id IN (SELECT user_id FROM user_embeddings) AS has_vector,
           user_id IN ({_WARM_USERS}) AS is_warm
    FROM (SELECT user_id FROM dim_users UNION SELECT user_id FROM recommendation_requests)
    WHERE user_id IS NOT NULL"""

SCORE_USER_PRODUCTS = f"""
    SELECT user_id, product_id, count(*) AS ratings, avg(rating) AS mean_rating,
           {PREDICTION} AS predicted_rating
    FROM ({INTERACTIONS_FOR_ML})
    LEFT JOIN user_embeddings u USING (user_id) LEFT JOIN product_embeddings p USING (product_id)
    GROUP BY ALL"""

RECOMMEND_MF = build_recommendations_sql(_REQUESTING_USERS, 10)
RECOMMEND_ALL_USERS = build_recommendations_sql("FROM user_embeddings", 10)
RECOMMEND_AVAILABLE_UNBOUGHT = build_recommendations_sql(
    _REQUESTING_USERS,
    10,
    """p.product_id IN (SELECT product_id FROM dim_products WHERE is_active) AND NOT EXISTS (
           FROM fact_events e
           WHERE event_type = 'purchase' AND e.user_id = u.user_id AND e.product_id = p.product_id)
    """,
)

RECOMMEND_WITH_FALLBACK = f"""
    SELECT user_id, rank, product_id, 'mf' AS source, predicted_rating
    FROM ({build_recommendations_sql(_WARM_REQUESTING_USERS, 10)})
    UNION ALL BY NAME SELECT *, 'popular' AS source FROM ({_COLD_REQUESTING_USERS}), ({COLD_START_LIST})"""

RECOMMEND_BLENDED_COLD = f"""
    SELECT NULL::VARCHAR AS user_id, row_number() OVER (ORDER BY {POPULARITY_ORDER})::INT AS rank,
           product_id, 0::DOUBLE AS predicted_rating, pop_score, pop_score AS blended_score
    FROM ({POPULARITY_SCORES}) QUALIFY rank <= 10"""

RECOMMEND_BLENDED = f"""
    WITH blended AS (
        SELECT user_id, product_id, predicted_rating, coalesce(s.pop_score, 0) AS pop_score,
               0.7 * predicted_rating + 0.3 * coalesce(s.pop_score, 0) AS blended_score
        FROM ({build_recommendations_sql(_WARM_REQUESTING_USERS, 30)})
        LEFT JOIN ({POPULARITY_SCORES}) s USING (product_id))
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY blended_score DESC, product_id)::INT AS rank,
           true AS is_warm, product_id, predicted_rating, pop_score, blended_score
    FROM blended QUALIFY rank <= 10
    UNION ALL BY NAME
    SELECT callers.user_id, false AS is_warm, cold.* EXCLUDE (user_id)
    FROM ({_COLD_REQUESTING_USERS}) callers, ({RECOMMEND_BLENDED_COLD}) cold"""

RECOMMEND_CATEGORY_PRIOR = f"""
    WITH priors AS (
        SELECT product_id, category, pop_score AS popular,
               if(category IS NULL, 0, sum(views) OVER (PARTITION BY category))
                   / nullif(sum(views) OVER (), 0) AS share
        FROM ({POPULARITY_SCORES})),
    best AS (
        SELECT user_id, product_id, category, predicted_rating, coalesce(popular, 0) AS pop_score,
               coalesce(share, 0) AS category_prior,
               0.7 * predicted_rating + 0.3 * pop_score + 0.1 * category_prior AS score
        FROM ({build_recommendations_sql(_WARM_REQUESTING_USERS, 30)}) LEFT JOIN priors USING (product_id)
        QUALIFY row_number() OVER (
            PARTITION BY user_id, product_id ORDER BY score DESC, category NULLS FIRST) = 1)
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank,
           * EXCLUDE (user_id)
    FROM best QUALIFY rank <= 10"""

RECOMMENDATION_RESPONSES = f"""
    WITH calls AS (
        SELECT request_id, user_id, category AS hint, top_k, alpha, page_offset,
               coalesce(user_id IN ({_WARM_USERS}), false) AS is_warm
        FROM ({_VALID_REQUESTS}) WHERE endpoint = 'recommend'),
    scores AS ({POPULARITY_SCORES}),
    answers AS (
        SELECT calls.*, product_id, 'blended' AS source, category, predicted_rating,
               coalesce(scores.pop_score, 0) AS popular,
               alpha * predicted_rating + (1 - alpha) * popular AS blended_score,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY blended_score DESC, product_id, category NULLS FIRST) AS place
        FROM calls JOIN ({build_recommendations_sql(_WARM_REQUESTING_USERS, None)}) USING (user_id)
        LEFT JOIN scores USING (product_id) WHERE rank <= 3 * top_k
        UNION ALL
        SELECT calls.*, product_id, 'popular', category, 0, pop_score, pop_score,
               row_number() OVER (PARTITION BY request_id ORDER BY {POPULARITY_ORDER})
        FROM calls, scores
        WHERE NOT is_warm
          AND (category = hint OR NOT EXISTS (FROM scores listed WHERE listed.category = hint)))
    SELECT request_id, place::INT AS rank, user_id, product_id, source, category, predicted_rating,
           popular AS pop_score, blended_score
    FROM answers WHERE place BETWEEN page_offset + 1 AND page_offset + top_k"""

BROWSE_RESPONSES = f"""
    WITH calls AS (
        SELECT request_id, endpoint, product_id AS asked, category AS hint, top_k, page_offset
        FROM ({_VALID_REQUESTS})),
    answers AS (
        SELECT calls.*, product_b AS product_id, co_occurrences AS score, row_number() OVER (
            PARTITION BY request_id ORDER BY co_occurrences DESC, product_b NULLS FIRST) AS place
        FROM calls JOIN ({CO_VISITATION}) ON endpoint = 'similar' AND asked = product_a
        UNION ALL
        SELECT calls.*, product_id, views,
               row_number() OVER (PARTITION BY request_id ORDER BY {POPULARITY_ORDER})
        FROM calls JOIN ({PRODUCT_POPULARITY}) ON endpoint = 'top_category' AND hint = category
        UNION ALL
        SELECT calls.*, product_id, views,
               row_number() OVER (PARTITION BY request_id ORDER BY {POPULARITY_ORDER})
        FROM calls JOIN ({_RECENT_PRODUCT_POPULARITY}) ON endpoint = 'trending')
    SELECT request_id, endpoint, place::INT AS rank, product_id, score
    FROM answers WHERE place BETWEEN page_offset + 1 AND page_offset + top_k"""
