"""Load and maintain the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.events import ADD_TO_CART, VIEW
from shelfwise.functions.keys import join_null_safe
from shelfwise.operators import cleaning, dimensions, messages
from shelfwise.plans import loading, maintenance
from shelfwise.sources import schemas
from shelfwise.sources.warehouse import Warehouse


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables with their declared schemas and layout, and return control totals."""
    target = Warehouse.scratch(spark)
    loading.load_star_schema(target, Warehouse(spark, data_dir))
    return loading.control_totals(target)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a batch of raw payloads into typed events and apply defaults, e.g. for a backfill."""
    return messages.normalize_events(Warehouse(spark, data_dir).messages())


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages unmodified to the dead-letter table; return each reason and size."""
    rejected = messages.dead_letters(
        messages.parse_messages(Warehouse(spark, data_dir).messages())
    )
    stored = (
        Warehouse.scratch(spark).table(schemas.DEAD_LETTERS).create(rejected).read()
    )
    return stored.selectExpr(
        "message_id",
        "publish_ts",
        "reason",
        "bigint(octet_length(payload)) AS payload_bytes",
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the earliest row per event id."""
    return cleaning.dedup_events(Warehouse(spark, data_dir).events())


def fill_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer sessions for the events that arrived without a session id."""
    return cleaning.infer_sessions(Warehouse(spark, data_dir).events())


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue, keeping the latest row per product."""
    return dimensions.latest_products(Warehouse(spark, data_dir).products())


def backfill_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert products found only in events into a copy of ``dim_products`` and return them."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    target.table(schemas.DIM_PRODUCTS).create(source.products())
    return loading.backfill_products(target, source.events())


def backfill_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert users found only in events into a copy of ``dim_users`` and return them."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    target.table(schemas.DIM_USERS).create(source.users())
    return loading.backfill_users(target, source.events())


def compact_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append views, cart adds and other events separately, compact, and return stats per date."""
    events = Warehouse(spark, data_dir).events()
    table = Warehouse.scratch(spark).table(schemas.FACT_EVENTS).create()
    is_view, is_cart_add = (
        F.col("event_type").eqNullSafe(event_type) for event_type in (VIEW, ADD_TO_CART)
    )
    for predicate in (is_view, is_cart_add, ~(is_view | is_cart_add)):
        table.append(events.filter(predicate))

    stats_before = maintenance.compact(table).selectExpr(
        "event_date", "files AS files_before"
    )
    stats_after = (
        table.read_with_file()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.sum("price").alias("price_total"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return join_null_safe(stats_after, stats_before, ["event_date"], "left").select(
        "event_date",
        "row_count",
        "distinct_users",
        "price_total",
        "files_before",
        "files_after",
    )
