"""DuckDB reference SQL for the queries in `shelfwise.queries.loading`."""

LOAD_STAR_SCHEMA = """
    SELECT 'fact_events' AS table_name, event_date AS partition_date, count(*) AS row_count,
           count(DISTINCT event_id) AS distinct_ids, sum(price) AS amount
    FROM fact_events GROUP BY event_date
    UNION ALL SELECT 'fact_orders', order_date, count(*), count(DISTINCT order_id), sum(order_total)
    FROM fact_orders GROUP BY order_date
    UNION ALL SELECT 'fact_order_items', NULL, count(*), count(DISTINCT order_id), sum(unit_price)
    FROM fact_order_items
    UNION ALL SELECT 'dim_users', NULL, count(*), count(DISTINCT user_id), NULL FROM dim_users
    UNION ALL SELECT 'dim_products', NULL, count(*), count(DISTINCT product_id), sum(price)
    FROM dim_products"""


def last_json_value_sql(json_expr: str, key: str) -> str:
    """Build SQL that extracts a top-level key's JSON value, using the last of duplicate keys."""
    values = f"list_reverse(json_extract({json_expr}, '$.*'))"
    position = f"list_position(list_reverse(json_keys({json_expr})), '{key}')"
    return f"{values}[{position}]"


def string_attribute_sql(key: str) -> str:
    value = last_json_value_sql("try_cast(attributes AS JSON)", key)
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def _payload_fields_sql(*keys: str) -> str:
    return ", ".join(
        f"{last_json_value_sql('body', key)} ->> '$' AS {key}" for key in keys
    )


# DuckDB accepts trailing commas, NaN and Infinity, so a regex rejects them outside JSON strings.
PARSED_MESSAGES = rf"""
    WITH texts AS (SELECT *, try(decode(payload)) AS text FROM raw_messages),
    bodies AS (
        SELECT *, CASE WHEN NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                                               '(?i),\s*[]}}]|nan|inf')
                       THEN try_cast(text AS JSON) END AS body
        FROM texts),
    fields AS (
        SELECT *, {last_json_value_sql("body", "event_id")}::VARCHAR AS id_json,
               {_payload_fields_sql("event_id", "user_id", "session_id", "product_id", "event_type")},
               {_payload_fields_sql("event_ts", "quantity", "price", "currency", "source")}
        FROM bodies),
    typed AS (
        SELECT *,
               CASE WHEN regexp_matches(event_ts, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d') THEN try_cast(
                   event_ts || if(regexp_matches(event_ts, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
               END AS instant,
               CASE WHEN regexp_full_match(quantity, '[+-]?\d{{1,10}}')
                    THEN try_cast(quantity AS BIGINT) END AS units,
               try_cast(price AS DECIMAL(27, 9))::DECIMAL(38, 9) AS amount
        FROM fields)
    SELECT message_id, publish_ts, payload,
           CASE WHEN text IS NULL THEN 'bad_utf8'
                WHEN body IS NULL THEN 'bad_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                WHEN (event_ts IS NULL) <> (instant IS NULL) OR (price IS NULL) <> (amount IS NULL)
                     OR (quantity IS NULL) <> (units IS NULL) THEN 'bad_value'
           END AS reason,
           CASE WHEN id_json NOT IN ('""', '0', 'false') THEN event_id END AS event_id,
           user_id, session_id, product_id, event_type, instant AS event_ts,
           try_cast(left(typed.event_ts, 10) AS DATE) AS event_date,
           if(list_contains(json_keys(body), 'quantity'), units, 1) AS quantity,
           amount AS price, currency, source
    FROM typed"""

# Excludes attributes and leaves event_id null when the message has none.
ACCEPTED_MESSAGES = (
    f"SELECT * EXCLUDE (payload) FROM ({PARSED_MESSAGES}) WHERE reason IS NULL"
)

DEAD_LETTERS = f"""
    SELECT message_id, publish_ts, reason, octet_length(payload) AS payload_bytes
    FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL"""

DEDUP_EVENTS = """
    SELECT * FROM fact_events
    QUALIFY coalesce(event_id, '') = '' OR row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_ts, user_id, session_id, product_id, event_type, event_date, quantity,
                 price, currency, source, attributes) = 1"""

FILL_MISSING_SESSIONS = """
    WITH steps AS (
        SELECT user_id, product_id, event_ts,
               epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (
                   PARTITION BY user_id ORDER BY event_ts) AS pause
        FROM fact_events WHERE session_id IS NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause >= 31 * 60 * 1000000)
                      OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
        FROM steps)
    SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
           count(*) AS events, count(DISTINCT product_id) AS distinct_products
    FROM numbered GROUP BY user_id, visit"""

CURRENT_PRODUCTS = """
    SELECT *, count(*) OVER (PARTITION BY product_id) AS versions
    FROM dim_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_at DESC NULLS LAST, sku, name, description, category, brand, price,
                 currency, image_url, is_active, created_at) = 1"""

BACKFILL_PRODUCTS = """
    WITH unlisted AS (
        SELECT * FROM fact_events ANTI JOIN dim_products USING (product_id)
        WHERE product_id IS NOT NULL),
    offers AS (
        SELECT product_id, price, currency FROM unlisted WHERE price IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY event_ts DESC NULLS LAST, price DESC, currency) = 1)
    SELECT product_id, offers.price, offers.currency,
           min(event_ts) AS created_at, max(event_ts) AS updated_at
    FROM unlisted LEFT JOIN offers USING (product_id) GROUP BY ALL"""

BACKFILL_USERS = f"""
    WITH unlisted AS (
        SELECT user_id, event_ts, {string_attribute_sql("device")} AS device_type
        FROM fact_events ANTI JOIN dim_users USING (user_id) WHERE user_id IS NOT NULL),
    usual AS (
        SELECT user_id, device_type FROM unlisted WHERE device_type IS NOT NULL
        GROUP BY user_id, device_type
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device_type) = 1)
    SELECT user_id, min(event_ts) AS created_at, min(event_ts) AS first_seen_ts, usual.device_type
    FROM unlisted LEFT JOIN usual USING (user_id) GROUP BY ALL"""
