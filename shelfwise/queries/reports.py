"""Dashboard reports on traffic and orders."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import attribution, baskets, behaviour, estimates, orders
from shelfwise.operators.messages import parse_messages
from shelfwise.operators.windows import window_start
from shelfwise.queries import NOW, RUN_DATE
from shelfwise.sources.warehouse import Warehouse


def session_funnel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count sessions per product at each step of the ordered view, cart, purchase funnel."""
    return behaviour.session_funnel(Warehouse(spark, data_dir).events(), run_date)


def abandoned_carts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report daily add-to-cart events with no matching purchase within 24 hours."""
    return behaviour.abandoned_carts(Warehouse(spark, data_dir).events(), now)


def purchase_attribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Attribute recent purchases and revenue to channels (first-touch, last-touch and linear)."""
    return attribution.purchase_attribution(
        Warehouse(spark, data_dir).events(), run_date
    )


def traffic_by_channel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up recent traffic by source, device and referrer, with subtotals."""
    return behaviour.traffic_by_channel(Warehouse(spark, data_dir).events(), run_date)


def weekly_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute retention by week for each weekly user cohort."""
    return behaviour.weekly_retention(Warehouse(spark, data_dir).events(), run_date)


def daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and order value by day, currency, status and payment method."""
    return orders.daily_order_revenue(Warehouse(spark, data_dir).orders())


def category_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from completed orders by buyer country and product category."""
    warehouse = Warehouse(spark, data_dir)
    return orders.category_revenue_by_country(
        warehouse.orders(),
        warehouse.order_items(),
        warehouse.users(),
        warehouse.products(),
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are ordered together, the purchase equivalent of co-visitation."""
    return baskets.bought_together(Warehouse(spark, data_dir).order_items())


def approx_product_reach(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate distinct user and session counts per product in the window."""
    return estimates.product_reach(Warehouse(spark, data_dir).events(), run_date)


def approx_active_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each date of the window."""
    events = Warehouse(spark, data_dir).events()
    return estimates.active_users(events, window_start(run_date), run_date)


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-publish lag per channel, to size the staging period."""
    return estimates.ingest_lag(parse_messages(Warehouse(spark, data_dir).messages()))
