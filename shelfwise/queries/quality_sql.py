"""DuckDB reference SQL for the queries in `shelfwise.queries.quality`."""

from shelfwise.queries.features_sql import WINDOW_DATES


def _dimension_checks_sql(dimension: str, key: str, *attributes: str) -> str:
    null_checks = " UNION ALL ".join(
        f"SELECT 'null_{column}', count(*), count(*) - count({column}) FROM dim_{dimension}"
        for column in (key, *attributes)
    )
    return f"""
        SELECT 'orphan_{dimension}' AS check_name, count({key}) AS checked,
               (SELECT count({key}) FROM fact_events ANTI JOIN dim_{dimension} USING ({key}))
                   AS violations
        FROM fact_events
        UNION ALL SELECT 'duplicate_{dimension}', count({key}), count({key}) FILTER (copies > 1)
        FROM (SELECT {key}, count(*) AS copies FROM dim_{dimension} GROUP BY ALL)
        UNION ALL {null_checks}"""


CHECK_DIMENSIONS = f"""
    {_dimension_checks_sql("users", "user_id", "device_type")}
    UNION ALL {_dimension_checks_sql("products", "product_id", "category", "brand")}"""

DQ_DAILY_COUNTS = f"""
    SELECT event_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids,
           count(*) FILTER (event_date IS DISTINCT FROM make_timestamp(epoch_us(event_ts))::DATE)
               AS date_mismatches
    FROM fact_events GROUP BY event_date
    UNION ALL SELECT day, 0, 0, 0 FROM ({WINDOW_DATES}) ANTI JOIN fact_events ON day = event_date"""

DQ_NULL_RATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, avg(({column} IS NULL)::INT) AS null_rate
        FROM {table}"""
    for table, columns in [
        ("fact_events", "event_id user_id session_id product_id"),
        ("fact_orders", "order_id user_id"),
        ("fact_order_items", "order_id product_id"),
        ("dim_users", "user_id"),
        ("dim_products", "product_id"),
    ]
    for column in columns.split()
)

DQ_EVENT_TYPES = """
    SELECT event_type, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
           coalesce(event_type IN ('view', 'add_to_cart', 'purchase'), false) AS is_core
    FROM fact_events GROUP BY event_type"""

_NOW = "TIMESTAMPTZ '2026-03-31 22:00:00+00'"
DQ_RECENCY = f"""
    SELECT source, count(*) AS row_count, max(event_ts) AS newest_ts,
           max(event_ts) FILTER (event_ts <= {_NOW}) AS newest_past_ts,
           (epoch_us({_NOW}) - epoch_us(newest_past_ts)) // 1000000 AS lag_seconds,
           count(*) FILTER (event_ts > {_NOW}) AS future_rows,
           count(*) - count(event_ts) AS undated_rows
    FROM fact_events GROUP BY source"""


def _check_run_sql(run_date: str) -> str:
    run_ts = f"TIMESTAMPTZ '{run_date} 22:00:00+00'"
    lag = f"(epoch_us({run_ts}) - epoch_us(max(event_ts) FILTER (event_ts <= {run_ts}))) // 1000000"
    checks = [
        ("daily_rows", run_date, f"count(*) FILTER (event_date = '{run_date}')", "> 0"),
        *(
            ("null_rate", key, f"avg(({key} IS NULL)::INT)", "<= 0.05")
            for key in ("event_id", "user_id", "session_id", "product_id")
        ),
        *(
            (
                "type_share",
                event_type,
                f"avg(if(event_type = '{event_type}', 1, 0))",
                "> 0",
            )
            for event_type in ("view", "add_to_cart", "purchase")
        ),
        ("recency", "lag_seconds", lag, "<= 86400"),
        ("recency", "future_rows", f"count(*) FILTER (event_ts > {run_ts})", "= 0"),
    ]
    return " UNION ALL ".join(
        f"""SELECT {run_ts} AS run_ts, '{name}' AS check_name, '{subject}' AS subject,
                   ({metric})::DOUBLE AS value, coalesce({metric} {condition}, false) AS passed
            FROM fact_events""" for name, subject, metric, condition in checks
    )


DQ_RESULTS_LOG = (
    f"{_check_run_sql('2026-03-30')} UNION ALL {_check_run_sql('2026-03-31')}"
)

ATTRIBUTE_PROFILE = """
    WITH objects AS (
        SELECT row_number() OVER () AS event, event_date, try_cast(attributes AS JSON) AS document
        FROM fact_events WHERE json_type(document) = 'OBJECT'),
    entries AS (
        SELECT event, event_date, unnest(json_keys(document)) AS attribute_key,
               unnest(json_type(document, '$.*')) AS kind,
               generate_subscripts(json_keys(document), 1) AS place
        FROM objects),
    last_entries AS (
        SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY event, attribute_key))
    SELECT attribute_key,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS events, min(event_date) AS first_date, max(event_date) AS last_date
    FROM last_entries GROUP BY ALL"""

RECONCILE_ORDERS = """
    WITH headers AS (
        SELECT order_id, count(*) AS found, max(order_total) AS order_total
        FROM fact_orders GROUP BY order_id),
    lines AS (
        SELECT order_id, count(*) AS found, count(quantity * unit_price) AS complete,
               sum(quantity * unit_price) AS lines_total
        FROM fact_order_items GROUP BY order_id)
    SELECT order_id, coalesce(headers.found, 0) AS header_rows,
           coalesce(lines.found, 0) AS line_rows, order_total, lines_total,
           CASE WHEN header_rows = 0 THEN 'no_header'
                WHEN line_rows = 0 THEN 'no_lines'
                WHEN header_rows > 1 THEN 'repeated_header'
                WHEN order_total IS NULL OR complete < line_rows THEN 'incomplete'
                WHEN abs(order_total - lines_total) > 0.01 THEN 'mismatch'
                ELSE 'ok' END AS verdict
    FROM headers FULL JOIN lines USING (order_id) WHERE order_id IS NOT NULL"""
