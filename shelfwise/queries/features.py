"""Feature tables and training ratings, built from the rolling window of events."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS
from shelfwise.operators import features, popularity, ratings, windows
from shelfwise.plans import refresh
from shelfwise.queries import RUN_DATE
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import Warehouse


def rolling_window(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return events dated on or after ``run_date - days``, used for features and training."""
    return windows.rolling_window(Warehouse(spark, data_dir).events(), run_date, days)


def user_daily_activity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rebuild the table of event counts and purchase revenue per user and day."""
    return _refresh(spark, data_dir, run_date, days).user_daily_activity().read()


def user_product_interactions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rebuild the table of interaction frequency and recency per user and product."""
    return _refresh(spark, data_dir, run_date, days).user_product_interactions().read()


def product_popularity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rebuild the table of views, purchases and revenue per product and category."""
    return _refresh(spark, data_dir, run_date, days).product_popularity().read()


def co_visitation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rebuild the table of directed product pairs that occur close together in a session."""
    return _refresh(spark, data_dir, run_date, days).co_visitation().read()


def co_visitation_90d(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild co-visitation over 90 days so that long-tail products also have neighbours."""
    return _refresh(spark, data_dir, run_date).long_co_visitation().read()


def user_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the table of behavioural and profile features for recently active users."""
    return _refresh(spark, data_dir, run_date).user_features().read()


def product_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the table of behavioural and catalogue features for products with recent events."""
    return _refresh(spark, data_dir, run_date).product_features().read()


def refresh_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run last week's and this week's refresh on the same tables and summarize each result."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    reports = []
    for day in (run_date - timedelta(weeks=1), run_date):
        refresh.FeatureRefresh(source, target, day).core_tables()
        report = refresh.describe_core_tables(target).select(
            F.lit(day).alias("run_date"), "*"
        )
        reports.append(materialize(report))
    return reduce(DataFrame.unionByName, reports)


def interactions_for_ml(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish recent events as a view of (user, product, rating) rows for training."""
    source = Warehouse(spark, data_dir)
    return refresh.publish_ratings_view(
        Warehouse.scratch(spark), run_date, source=source
    )


def purchase_interactions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the training ratings derived from purchase events."""
    return ratings.purchase_interactions(Warehouse(spark, data_dir).events(), run_date)


def popularity_scores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return product popularity with a score normalized to [0, 1] for blending."""
    return popularity.popularity_scores(
        current_popularity(Warehouse(spark, data_dir), run_date)
    )


def popularity_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill a point-in-time snapshot of rolling popularity for each date in the window."""
    events = Warehouse(spark, data_dir).events()
    start_date = windows.window_start(run_date)
    target = Warehouse.scratch(spark)
    return refresh.backfill_popularity_history(
        target, events, start_date, run_date
    ).read()


def top_products_per_user(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's top ten products by recent engagement, as repurchase candidates."""
    events = Warehouse(spark, data_dir).events()
    return features.top_products_per_user(
        features.user_product_interactions(events, run_date)
    )


def current_popularity(source: Warehouse, run_date: date) -> DataFrame:
    """Materialize product popularity for queries that read it several times."""
    return materialize(
        popularity.product_popularity(source.events(), source.products(), run_date)
    )


def current_ratings(source: Warehouse, run_date: date) -> DataFrame:
    return ratings.interactions_for_ml(source.events(), run_date)


def _refresh(
    spark: SparkSession, data_dir: str, run_date: date, days: int = WINDOW_DAYS
) -> refresh.FeatureRefresh:
    source = Warehouse(spark, data_dir)
    return refresh.FeatureRefresh(source, Warehouse.scratch(spark), run_date, days)
