"""DuckDB reference SQL for `shelfwise.queries.features`, kept as simple as possible."""

IN_WINDOW = "event_date >= DATE '2026-03-01'"
VIEWS = "count(*) FILTER (event_type = 'view') AS views"
ADDS = "count(*) FILTER (event_type = 'add_to_cart') AS adds"
PURCHASES = "count(*) FILTER (event_type = 'purchase') AS purchases"
REVENUE = (
    "sum(CASE event_type WHEN 'purchase' THEN price * quantity ELSE 0 END) AS revenue"
)

ROLLING_WINDOW = f"SELECT * FROM fact_events WHERE {IN_WINDOW}"


def daily_activity_sql(events: str) -> str:
    return f"""
        SELECT user_id, event_date, count(*) AS events, {VIEWS}, {ADDS}, {PURCHASES}, {REVENUE}
        FROM ({events}) GROUP BY ALL"""


def interactions_sql(events: str) -> str:
    return f"""
        SELECT user_id, product_id, count(*) AS interactions, {PURCHASES},
               max(event_ts) AS last_event_ts, DATE '2026-03-31' AS partition_date
        FROM ({events}) GROUP BY ALL"""


def popularity_sql(events: str) -> str:
    return f"""
        SELECT product_id, category, {VIEWS}, {PURCHASES}, {REVENUE},
               DATE '2026-03-31' AS partition_date
        FROM ({events}) LEFT JOIN (SELECT product_id, category FROM dim_products) USING (product_id)
        GROUP BY ALL"""


def co_visitation_sql(events: str, min_count: int = 2) -> str:
    return f"""
        WITH visits AS (
            SELECT session_id, product_id, epoch_us(event_ts) AS micros,
                   row_number() OVER (
                       ORDER BY event_ts, event_id NULLS FIRST, product_id NULLS FIRST) AS place
            FROM ({events}))
        SELECT earlier.product_id AS product_a, later.product_id AS product_b,
               count(*) AS co_occurrences
        FROM visits earlier JOIN visits later USING (session_id)
        WHERE earlier.place < later.place AND later.micros - earlier.micros < 31 * 60 * 1000000
        GROUP BY ALL HAVING count(*) >= {min_count}"""


def _refresh_report_sql(run_date: str) -> str:
    events = f"SELECT * FROM fact_events WHERE event_date >= DATE '{run_date}' - 30"
    run_date_sql = f"DATE '{run_date}'"
    tables = [
        ("user_daily_activity", daily_activity_sql(events), "events", "event_date"),
        (
            "user_product_interactions",
            interactions_sql(events),
            "interactions",
            run_date_sql,
        ),
        ("product_popularity", popularity_sql(events), "views", run_date_sql),
        ("co_visitation", co_visitation_sql(events), "co_occurrences", "NULL::DATE"),
    ]
    return " UNION ALL ".join(
        f"""SELECT {run_date_sql} AS run_date, '{name}' AS table_name, count(*) AS row_count,
                   coalesce(sum({measure}), 0)::BIGINT AS total, min({date_expr}) AS first_date
            FROM ({table_sql})"""
        for name, table_sql, measure, date_expr in tables
    )


USER_DAILY_ACTIVITY = daily_activity_sql(ROLLING_WINDOW)
USER_PRODUCT_INTERACTIONS = interactions_sql(ROLLING_WINDOW)
PRODUCT_POPULARITY = popularity_sql(ROLLING_WINDOW)
CO_VISITATION = co_visitation_sql(ROLLING_WINDOW)
CO_VISITATION_90D = co_visitation_sql(
    "FROM fact_events WHERE event_date >= DATE '2025-12-31'"
)
REFRESH_FEATURES = (
    f"{_refresh_report_sql('2026-03-24')} UNION ALL {_refresh_report_sql('2026-03-31')}"
)

USER_FEATURES = f"""
    SELECT *,
           (SELECT min(country) FROM dim_users d WHERE d.user_id = f.user_id) AS country,
           (SELECT min(device_type) FROM dim_users d WHERE d.user_id = f.user_id) AS device_type
    FROM (
        SELECT user_id, count(*) AS events, {VIEWS}, {ADDS}, {PURCHASES},
               count(DISTINCT event_date) AS active_days,
               count(DISTINCT product_id) AS distinct_products, {REVENUE},
               max(event_ts) AS last_event_ts,
               (DATE '2026-03-31' - max(event_date))::INT AS recency_days
        FROM fact_events WHERE {IN_WINDOW} AND user_id IS NOT NULL GROUP BY user_id) f"""

PRODUCT_FEATURES = f"""
    SELECT *, purchases / nullif(views, 0) AS purchases_per_view,
           (SELECT min(category) FROM dim_products d WHERE d.product_id = f.product_id) AS category,
           (SELECT min(brand) FROM dim_products d WHERE d.product_id = f.product_id) AS brand
    FROM (
        SELECT product_id, count(*) AS events, {VIEWS}, {ADDS}, {PURCHASES},
               count(DISTINCT user_id) AS distinct_users, {REVENUE}
        FROM fact_events WHERE {IN_WINDOW} AND product_id IS NOT NULL GROUP BY product_id) f"""

RATED_EVENTS = f"""
    SELECT *,
           CASE event_type WHEN 'purchase' THEN 3 WHEN 'add_to_cart' THEN 1.5 ELSE 1 END::DOUBLE
               AS rating
    FROM fact_events WHERE {IN_WINDOW} AND user_id IS NOT NULL AND product_id IS NOT NULL"""
INTERACTIONS_FOR_ML = f"SELECT user_id, product_id, rating FROM ({RATED_EVENTS})"
PURCHASE_INTERACTIONS = f"{INTERACTIONS_FOR_ML} WHERE event_type = 'purchase'"

POPULARITY_SCORES = f"""
    SELECT * EXCLUDE (partition_date), views / nullif(max(views) OVER (), 0) AS pop_score
    FROM ({PRODUCT_POPULARITY})"""

WINDOW_DATES = "SELECT DATE '2026-03-01' + range::INT AS day FROM range(31)"
POPULARITY_HISTORY = f"""
    SELECT day AS snapshot_date, product_id, {VIEWS}, {PURCHASES}, {REVENUE}
    FROM ({WINDOW_DATES}) JOIN fact_events ON event_date BETWEEN day - 30 AND day
    WHERE product_id IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS_PER_USER = f"""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY purchases DESC, interactions DESC,
                              last_event_ts DESC NULLS LAST, product_id)::INT AS rank,
           product_id, interactions, purchases, last_event_ts
    FROM ({USER_PRODUCT_INTERACTIONS}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY rank <= 10"""
