"""Approximate audience sizes and ingestion lag using mergeable sketches of bounded size.

Distinct counts use theta sketches. They are exact up to their nominal size and beyond it depend
only on the set of values, not on row order or duplicates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS
from shelfwise.functions import events as measure
from shelfwise.functions.times import build_date_range
from shelfwise.operators.windows import between, rolling_window, window_start

# A sketch keeps at most 2^14 hashes, for a standard error of 0.8%.
SKETCH_BITS = 14
# Lookback in days for each active-user metric, in addition to the activity date itself.
AUDIENCE_LOOKBACK = {"daily_users": 0, "weekly_users": 6, "monthly_users": WINDOW_DAYS}
LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
# The inverse of a quantile's maximum relative rank error.
QUANTILE_ACCURACY = 10_000


def product_reach(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate the number of distinct users and sessions that interacted with each product."""
    return (
        rolling_window(events, run_date, days)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            measure.events(),
            F.theta_sketch_estimate(_sketch("user_id")).alias("approx_users"),
            F.theta_sketch_estimate(_sketch("session_id")).alias("approx_sessions"),
        )
    )


def active_users(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each date by merging daily sketches."""
    lookback = max(AUDIENCE_LOOKBACK.values())
    daily_sketches = (
        between(events, window_start(start_date, lookback), end_date)
        .groupBy("event_date")
        .agg(measure.events(), _sketch("user_id").alias("users"))
    )
    user_estimates = [
        F.theta_sketch_estimate(
            F.theta_union_agg(F.when(F.col("age") <= days, F.col("users")), SKETCH_BITS)
        ).alias(name)
        for name, days in AUDIENCE_LOOKBACK.items()
    ]
    metrics = (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {lookback})) AS age")
        .groupBy(F.date_add("event_date", "age").alias("activity_date"))
        .agg(F.expr("sum(events) FILTER (WHERE age = 0) AS events"), *user_estimates)
    )
    dates = build_date_range(events.sparkSession, start_date, end_date, "activity_date")
    return dates.join(metrics, "activity_date", "left").fillna(0)


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Summarize event-to-publish lag in seconds per source, deduplicating redelivered messages."""
    quantiles = F.percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        messages.filter("reason IS NULL AND event_ts IS NOT NULL")
        .selectExpr(
            "message_id",
            "source",
            "(unix_micros(publish_ts) - unix_micros(event_ts)) / 1e6 AS lag",
        )
        .distinct()
        .groupBy("source")
        .agg(
            F.count("*").alias("messages"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def _sketch(column: str) -> Column:
    """Build a theta sketch of non-null ids, hashed first because sketches skip empty strings."""
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
