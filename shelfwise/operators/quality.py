"""Data quality checks on the star schema."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS
from shelfwise.functions.documents import explode_json_entries
from shelfwise.functions.events import CORE_TYPES
from shelfwise.functions.times import as_utc, build_date_range, utc_date
from shelfwise.operators.windows import window_start
from shelfwise.sources.merging import sum_by

KEY_COLUMNS = {
    "fact_events": ("event_id", "user_id", "session_id", "product_id"),
    "fact_orders": ("order_id", "user_id"),
    "fact_order_items": ("order_id", "product_id"),
    "dim_users": ("user_id",),
    "dim_products": ("product_id",),
}
MAX_NULL_RATE = 0.05
MAX_LAG_SECONDS = 86_400


def check_dimensions(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Count orphan events, duplicate keys and null attributes, returning one row per check."""
    return _check_dimension(
        events, users, "users", "user_id", ["device_type"]
    ).unionByName(
        _check_dimension(
            events, products, "products", "product_id", ["category", "brand"]
        )
    )


def _check_dimension(
    events: DataFrame,
    dimension: DataFrame,
    dim_name: str,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    required = [key, *attributes]
    event_counts = (
        events.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.count("*").alias("events"))
    )
    dim_counts = dimension.groupBy(key).agg(
        F.count("*").alias("listings"),
        *(
            F.expr(f"count_if({column} IS NULL) AS null_{column}")
            for column in required
        ),
    )
    checks = {
        f"orphan_{dim_name}": (
            "sum(events)",
            "sum(events) FILTER (WHERE listings IS NULL)",
        ),
        f"duplicate_{dim_name}": (
            f"count({key}) FILTER (WHERE listings > 0)",
            f"count({key}) FILTER (WHERE listings > 1)",
        ),
        **{
            f"null_{column}": ("sum(listings)", f"sum(null_{column})")
            for column in required
        },
    }
    results = [
        F.expr(
            f"struct('{name}' AS check_name, coalesce({checked}, 0) AS checked, "
            f"coalesce({failed}, 0) AS violations)"
        )
        for name, (checked, failed) in checks.items()
    ]
    return _aggregate_to_rows(event_counts.join(dim_counts, key, "full"), results)


def daily_counts(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count rows, distinct event IDs and ``event_date``/``event_ts`` mismatches per date.

    Dates in the window with no events are zero-filled.
    """
    is_date_mismatch = ~F.col("event_date").eqNullSafe(utc_date("event_ts"))
    counts = events.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        F.count_if(is_date_mismatch).alias("date_mismatches"),
    )
    date_spine = build_date_range(
        events.sparkSession, window_start(run_date, days), run_date, "event_date"
    )
    return sum_by(
        counts.unionByName(date_spine, allowMissingColumns=True), ["event_date"]
    ).fillna(0)


def null_rates(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = KEY_COLUMNS
) -> DataFrame:
    """Compute the null rate of each key column of the given tables, in one scan per table."""

    def build_null_counts(table: str, column: str) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({column}) AS null_count"),
        )

    counts = [
        _aggregate_to_rows(
            df, [build_null_counts(table, column) for column in keys[table]]
        )
        for table, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts).withColumn(
        "null_rate", F.try_divide("null_count", "row_count")
    )


def event_types(events: DataFrame) -> DataFrame:
    """Compute the count and share of each event type, to help detect misspelt or unknown types."""
    counts = events.groupBy("event_type").agg(F.count("*").alias("row_count"))
    return counts.withColumns(
        {
            "share": F.col("row_count") / counts.agg(F.sum("row_count")).scalar(),
            "is_core": F.col("event_type").isin(*CORE_TYPES).eqNullSafe(True),
        }
    )


def recency(events: DataFrame, now: datetime) -> DataFrame:
    """Compute freshness metrics for each source.

    Future-dated events are counted separately and excluded from the lag, so they cannot mask an
    outage.
    """
    now_sql = _timestamp_literal(now)
    return events.groupBy("source").agg(
        F.expr("count(*) AS row_count"),
        F.expr("max(event_ts) AS newest_ts"),
        F.expr(f"max(event_ts) FILTER (WHERE event_ts <= {now_sql}) AS newest_past_ts"),
        F.expr(f"{_lag_seconds(now_sql)} AS lag_seconds"),
        F.expr(f"count_if(event_ts > {now_sql}) AS future_rows"),
        F.expr("count_if(event_ts IS NULL) AS undated_rows"),
    )


def event_checks(
    events: DataFrame,
    run_ts: datetime,
    max_null_rate: float = MAX_NULL_RATE,
    max_lag_seconds: int = MAX_LAG_SECONDS,
) -> DataFrame:
    """Return each scheduled check's value and pass/fail status in one scan. A null value fails."""
    run_ts_sql = _timestamp_literal(run_ts)
    run_date = as_utc(run_ts).date()

    def build_check(name: str, subject: str, metric: str, rule: str) -> Column:
        return F.expr(
            f"struct({run_ts_sql} AS run_ts, '{name}' AS check_name, '{subject}' AS subject, "
            f"cast({metric} AS double) AS value, coalesce({metric} {rule}, false) AS passed)"
        )

    def rate_sql(condition: str) -> str:
        return f"try_divide(count_if({condition}), count(*))"

    checks = [
        build_check(
            "daily_rows",
            str(run_date),
            f"count_if(event_date = DATE '{run_date}')",
            "> 0",
        ),
        *(
            build_check(
                "null_rate", key, rate_sql(f"{key} IS NULL"), f"<= {max_null_rate}"
            )
            for key in KEY_COLUMNS["fact_events"]
        ),
        *(
            build_check("type_share", name, rate_sql(f"event_type = '{name}'"), "> 0")
            for name in CORE_TYPES
        ),
        build_check(
            "recency", "lag_seconds", _lag_seconds(run_ts_sql), f"<= {max_lag_seconds}"
        ),
        build_check(
            "recency", "future_rows", f"count_if(event_ts > {run_ts_sql})", "= 0"
        ),
    ]
    return _aggregate_to_rows(events, checks)


def attribute_profile(events: DataFrame) -> DataFrame:
    """Profile the top-level keys and JSON types in ``attributes``, with first and last seen dates.

    Producers repeat the same few payloads, and parsing costs far more than grouping, so each
    distinct payload is parsed once.
    """
    aggregates = [
        F.sum("events").alias("events"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    payloads = events.selectExpr(
        "attributes",
        "1 AS events",
        "event_date AS first_date",
        "event_date AS last_date",
    )
    return (
        explode_json_entries(
            payloads.groupBy("attributes").agg(*aggregates), "attributes"
        )
        .groupBy(F.col("key").alias("attribute_key"), "json_type")
        .agg(*aggregates)
    )


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass and return each as a row."""
    return df.agg(F.array(*aggregates).alias("results")).select(F.inline("results"))


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{as_utc(timestamp).isoformat()}'"


def _lag_seconds(as_of_sql: str) -> str:
    latest_ts_sql = f"max(event_ts) FILTER (WHERE event_ts <= {as_of_sql})"
    return f"(unix_micros({as_of_sql}) - unix_micros({latest_ts_sql})) div 1000000"
