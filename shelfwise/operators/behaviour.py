"""Dashboard reports on user behaviour."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS
from shelfwise.functions import events as measure
from shelfwise.functions import money
from shelfwise.functions.documents import extract_string_fields
from shelfwise.functions.events import (
    ADD_TO_CART,
    CORE_TYPES,
    PURCHASE,
    VIEW,
    is_event_type,
)
from shelfwise.functions.keys import explode_salts, join_skewed, salt
from shelfwise.functions.times import as_utc, to_micros, period_number
from shelfwise.operators.windows import events_as_of, rolling_window

FUNNEL_SALTS = 64


def session_funnel(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count sessions per product at each funnel stage: view, add to cart and purchase.

    A session converts when a cart addition falls between its first view and its last purchase.
    Checking the first and last addition is almost always enough. The others are looked up, with a
    salted join, only when the first is before that interval and the last is after it.
    """
    keys = ["session_id", "product_id"]
    funnel_events = (
        rolling_window(events, run_date, days)
        .filter(
            "session_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL"
        )
        .filter(F.col("event_type").isin(*CORE_TYPES))
    )
    view_ts, add_ts, purchase_ts = (
        F.when(is_event_type(kind), F.col("event_ts"))
        for kind in (VIEW, ADD_TO_CART, PURCHASE)
    )
    time_bounds = (
        funnel_events.groupBy(*keys)
        .agg(
            F.min(view_ts).alias("first_view"),
            F.min(add_ts).alias("first_add"),
            F.max(add_ts).alias("last_add"),
            F.max(purchase_ts).alias("last_purchase"),
        )
        .filter("first_view IS NOT NULL")
    )
    in_interval = "BETWEEN first_view AND last_purchase"
    stage_counts = time_bounds.groupBy("product_id").agg(
        F.expr("count(*) AS viewed"),
        F.expr("count_if(last_add >= first_view) AS carted"),
        F.expr(
            f"count_if(first_add {in_interval} OR last_add {in_interval}) AS settled"
        ),
    )
    ambiguous_sessions = time_bounds.filter(
        "first_add < first_view AND first_view <= last_purchase AND last_purchase < last_add"
    ).withColumn("salt", explode_salts(FUNNEL_SALTS))
    extra_conversions = (
        funnel_events.filter(is_event_type(ADD_TO_CART))
        .withColumn("salt", salt(["event_ts"], FUNNEL_SALTS))
        .join(ambiguous_sessions, [*keys, "salt"])
        .filter(f"event_ts {in_interval}")
        .groupBy("product_id")
        .agg(F.count_distinct("session_id").alias("looked_up"))
    )
    return (
        stage_counts.join(extra_conversions, "product_id", "left")
        .selectExpr(
            "product_id",
            "viewed",
            "carted",
            "settled + coalesce(looked_up, 0) AS purchased",
        )
        .withColumn("conversion", F.expr("purchased / viewed"))
    )


def abandoned_carts(
    events: DataFrame,
    now: datetime,
    days: int = WINDOW_DAYS,
    timeout: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Aggregate cart additions with no purchase within ``timeout``, by date and currency.

    Additions whose timeout has not elapsed are excluded. Events are bucketed into periods of length
    ``timeout``. Each addition is compared with the last purchase of its period and the first of the
    next, so it joins to at most one row however often the user buys the product.
    """
    now = as_utc(now)
    join_keys = ["user_id", "product_id", "period"]
    bucketed = events.filter(
        "user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL"
    ).withColumns(
        {"period": period_number("event_ts", timeout), "at": F.unix_micros("event_ts")}
    )
    purchases = (
        bucketed.filter(is_event_type(PURCHASE))
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .withColumn("period", F.expr("period - ahead"))
        .groupBy(*join_keys)
        .agg(
            F.expr("max(at) FILTER (WHERE ahead = 0) AS last_in_period"),
            F.expr("min(at) FILTER (WHERE ahead = 1) AS first_in_next"),
        )
    )
    additions = rolling_window(bucketed, now.date(), days).filter(
        is_event_type(ADD_TO_CART) & (F.col("event_ts") <= now - timeout)
    )
    is_abandoned = F.expr(
        f"(last_in_period >= at OR first_in_next <= at + {to_micros(timeout)}) IS NOT TRUE"
    )
    abandoned_value = F.sum(
        F.when(is_abandoned, money.multiply_money("price", "quantity"))
    )
    return (
        join_skewed(additions, purchases, join_keys, "left")
        .groupBy("event_date", "currency")
        .agg(
            F.count("*").alias("additions"),
            F.count_if(is_abandoned).alias("abandoned"),
            F.coalesce(abandoned_value, F.lit(0)).alias("abandoned_value"),
        )
    )


def traffic_by_channel(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Roll up traffic by source, device and referrer, with ``depth`` as the grouping level.

    Events are pre-aggregated to one row per visit, so attributes are parsed once per visit. This
    also shrinks the input to the rollup and the two exact distinct counts, which expand each row.
    """
    channel_cols = ["source", "device", "referrer"]
    visits = (
        rolling_window(events, run_date, days)
        .groupBy("source", "attributes", "session_id", "user_id")
        .agg(measure.events(), measure.purchases())
    )
    return (
        extract_string_fields(visits, "attributes", ["device", "referrer"])
        .rollup(*channel_cols)
        .agg(
            F.expr(f"{len(channel_cols)} - bit_count(grouping_id()) AS depth"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("depth", *channel_cols, "events", "purchases", "sessions", "users")
    )


def weekly_retention(events: DataFrame, run_date: date) -> DataFrame:
    """Compute weekly retention for user cohorts defined by their first active week."""
    week_start = F.expr("date_sub(event_date, weekday(event_date))")
    # Both windows have at most one row per week in each partition, so partitions stay small.
    return (
        events_as_of(events, run_date)
        .filter("user_id IS NOT NULL")
        .select("user_id", week_start.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn(
            "weeks_since", F.expr("cast(date_diff(week, cohort_week) div 7 AS int)")
        )
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )
