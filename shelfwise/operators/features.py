"""Behavioural features of users and products over the rolling window.

All features are plain aggregates. Spark partially aggregates them within each task before the
shuffle, so hot users and products do not cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import TOP_K, WINDOW_DAYS
from shelfwise.functions import events as measure
from shelfwise.operators.dimensions import attributes_per_key
from shelfwise.operators.ranking import top_n
from shelfwise.operators.windows import rolling_window


def user_daily_activity(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Aggregate event counts by type and revenue per user and day; null users form one group."""
    return (
        rolling_window(events, run_date, days)
        .groupBy("user_id", "event_date")
        .agg(
            measure.events(),
            measure.views(),
            measure.adds(),
            measure.purchases(),
            measure.revenue(),
        )
    )


def user_product_interactions(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute interaction counts and recency per user and product, tagged with the run date."""
    return (
        rolling_window(events, run_date, days)
        .groupBy("user_id", "product_id")
        .agg(
            F.count("*").alias("interactions"),
            measure.purchases(),
            measure.last_event_ts(),
        )
        .withColumn("partition_date", F.lit(run_date))
    )


def top_products_per_user(interactions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each user's top ``k`` products by purchases, then interactions, then recency.

    Rows with a null user or product id are excluded.
    """
    sort_cols = ["purchases", "interactions", "last_event_ts"]
    non_null = interactions.dropna(subset=["user_id", "product_id"])
    return top_n(
        non_null, k, [*map(F.desc, sort_cols), "product_id"], per=["user_id"]
    ).select(
        "user_id", "rank", "product_id", "interactions", "purchases", "last_event_ts"
    )


def user_features(
    events: DataFrame, users: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Build one row of behavioural and profile features per user active in the window."""
    metrics = (
        rolling_window(events, run_date, days)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            measure.events(),
            measure.views(),
            measure.adds(),
            measure.purchases(),
            F.count_distinct("event_date").alias("active_days"),
            F.count_distinct("product_id").alias("distinct_products"),
            measure.revenue(),
            measure.last_event_ts(),
            F.date_diff(F.lit(run_date), F.max("event_date")).alias("recency_days"),
        )
    )
    return metrics.join(
        attributes_per_key(users, "user_id", ["country", "device_type"]),
        "user_id",
        "left",
    )


def product_features(
    events: DataFrame, products: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Build one row of behavioural and catalogue features per product seen in the window."""
    metrics = (
        rolling_window(events, run_date, days)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            measure.events(),
            measure.views(),
            measure.adds(),
            measure.purchases(),
            F.count_distinct("user_id").alias("distinct_users"),
            measure.revenue(),
        )
        .withColumn("purchases_per_view", F.try_divide("purchases", "views"))
    )
    attributes = attributes_per_key(products, "product_id", ["category", "brand"])
    return metrics.join(attributes, "product_id", "left")
