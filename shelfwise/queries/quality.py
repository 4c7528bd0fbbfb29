"""Data quality and storage layout checks for the star schema."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import orders, quality
from shelfwise.plans import maintenance
from shelfwise.queries import NOW, RUN_DATE
from shelfwise.sources import schemas
from shelfwise.sources.warehouse import Warehouse


def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check dimensions for duplicate keys and nulls, and events for orphaned foreign keys."""
    warehouse = Warehouse(spark, data_dir)
    return quality.check_dimensions(
        warehouse.events(), warehouse.users(), warehouse.products()
    )


def dq_daily_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count rows per date to detect empty days, duplicate ids and date/timestamp mismatches."""
    return quality.daily_counts(Warehouse(spark, data_dir).events(), run_date)


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every key column in the star schema."""
    warehouse = Warehouse(spark, data_dir)
    return quality.null_rates(
        {spec.name: warehouse.read(spec) for spec in schemas.STAR_SCHEMA}
    )


def dq_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event types, including unknown and misspelt ones."""
    return quality.event_types(Warehouse(spark, data_dir).events())


def dq_recency(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report event freshness for each channel."""
    return quality.recency(Warehouse(spark, data_dir).events(), now)


def dq_results_log(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the event quality checks for yesterday and today, and return the results log."""
    events = Warehouse(spark, data_dir).events()
    target = Warehouse.scratch(spark)
    for run_ts in (now - timedelta(days=1), now):
        maintenance.log_quality_checks(target, events, run_ts)
    return target.read(schemas.DQ_RESULTS)


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the free-form event attributes."""
    return quality.attribute_profile(Warehouse(spark, data_dir).events())


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check orders for missing headers or line items, duplicate headers and mismatched totals."""
    warehouse = Warehouse(spark, data_dir)
    return orders.reconcile_orders(warehouse.orders(), warehouse.order_items())


def clustering_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clustered event table and measure scan costs for date, user and product lookups."""
    events = Warehouse(spark, data_dir).events()
    table = Warehouse.scratch(spark).table(schemas.FACT_EVENTS).create(events)
    return maintenance.lookup_costs(table, table.spec.sort_order)
