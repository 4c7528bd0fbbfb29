"""Queries that run the streaming jobs over a stored backlog, reading its files in place."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY
from shelfwise.operators.messages import normalize_events
from shelfwise.operators.windows import rolling_window
from shelfwise.plans.daily import daily_run
from shelfwise.plans.feature_tables import FeatureTables
from shelfwise.plans.loading import copy_to_scratch_warehouse
from shelfwise.plans.refresh import FeatureRefresh
from shelfwise.queries import RUN_DATE
from shelfwise.queries.serving import requesting_users
from shelfwise.sources import schemas
from shelfwise.sources.schemas import TableSpec
from shelfwise.sources.scratch import store
from shelfwise.sources.streams import parquet_stream
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.features import start_features, start_trending
from shelfwise.streaming.health import start_ingest_health
from shelfwise.streaming.ingest import start_ingest, start_unique_ingest

_METRIC_INPUT_COLUMNS = ("event_date", "event_type", "quantity", "price")


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into an empty event table and return that table."""
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    target.table(schemas.FACT_EVENTS).create()
    start_ingest(
        _read_table_stream(warehouse, schemas.RAW_MESSAGES), target
    ).awaitTermination()
    return target.events()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages, deduplicating events across redeliveries and retries."""
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    table = target.table(schemas.UNIQUE_EVENTS).create()
    messages = _read_table_stream(warehouse, schemas.RAW_MESSAGES)
    start_unique_ingest(messages, target, target=table.spec).awaitTermination()
    return table.read()


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion health metrics for the message stream."""
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    start_ingest_health(
        _read_table_stream(warehouse, schemas.RAW_MESSAGES), target
    ).awaitTermination()
    return target.read(schemas.INGEST_HEALTH)


def stream_daily_activity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Maintain daily user activity directly from the message stream."""
    warehouse = Warehouse(spark, data_dir)
    events = normalize_events(
        _read_table_stream(warehouse, schemas.RAW_MESSAGES)
    ).select("user_id", *_METRIC_INPUT_COLUMNS)
    return _build_streamed_feature_table(
        warehouse, events, schemas.USER_DAILY_ACTIVITY, run_date
    )


def stream_product_popularity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Maintain product popularity from streamed events and the stored catalogue."""
    warehouse = Warehouse(spark, data_dir)
    events = _read_table_stream(warehouse, schemas.FACT_EVENTS).select(
        "product_id", *_METRIC_INPUT_COLUMNS
    )
    popularity = _build_streamed_feature_table(
        warehouse, events, schemas.PRODUCT_POPULARITY, run_date
    )
    return popularity.drop("partition_date")


def stream_co_visitation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Maintain co-visitation counts from session events, which may arrive out of order."""
    warehouse = Warehouse(spark, data_dir)
    events = _read_table_stream(warehouse, schemas.FACT_EVENTS).select(
        "event_id", "session_id", "product_id", "event_ts", "event_date"
    )
    return _build_streamed_feature_table(
        warehouse, events, schemas.CO_VISITATION, run_date
    )


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most viewed products for each 24-hour sliding window."""
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    start_trending(
        _read_table_stream(warehouse, schemas.FACT_EVENTS), target
    ).awaitTermination()
    return target.read(schemas.TRENDING)


def roll_live_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the events with last week's run date, advance the date, then stream the messages.

    Returns each activity, popularity and co-visitation key with its count just before the run date
    advances and its final count. A count is null if the key was absent at that point.
    """
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    target.table(schemas.FACT_EVENTS).create()
    target.table(schemas.DIM_PRODUCTS).create(warehouse.products())
    specs = [
        schemas.USER_DAILY_ACTIVITY,
        schemas.PRODUCT_POPULARITY,
        schemas.CO_VISITATION,
    ]
    tables = FeatureTables(target, specs).start_empty(run_date - timedelta(weeks=1))

    history = _read_table_stream(warehouse, schemas.FACT_EVENTS)
    start_features(history, tables, keep_events=True, cache=False).awaitTermination()
    counts_before = store(
        _union_feature_counts(tables, "count_before").drop("purchases", "revenue")
    )
    tables.move_to(run_date)
    # Leave missing ids null; random ids would break timestamp ties nondeterministically.
    messages = _read_table_stream(warehouse, schemas.RAW_MESSAGES)
    null_id = F.lit(None)
    start_ingest(
        messages, target, features=specs, missing_id=null_id
    ).awaitTermination()

    combined = counts_before.unionByName(
        _union_feature_counts(tables, "count_after"), allowMissingColumns=True
    )
    keys = combined.columns[:3]
    metrics = combined.columns[3:]
    return combined.groupBy(*keys).agg(
        *(F.max(metric).alias(metric) for metric in metrics)
    )


def messages_to_popularity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the message backlog to the event history, then refresh product popularity."""
    warehouse = Warehouse(spark, data_dir)
    target = copy_to_scratch_warehouse(warehouse)
    start_ingest(
        _read_table_stream(warehouse, schemas.RAW_MESSAGES), target
    ).awaitTermination()
    return FeatureRefresh(target, target, run_date).product_popularity().read()


def messages_to_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline: ingest, refresh features, train and serve blended recommendations."""
    warehouse = Warehouse(spark, data_dir)
    messages = _read_table_stream(warehouse, schemas.RAW_MESSAGES)
    return daily_run(
        copy_to_scratch_warehouse(warehouse),
        messages,
        requesting_users(warehouse),
        run_date,
    ).read()


def _read_table_stream(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return parquet_stream(warehouse.spark, warehouse.table(spec).path, spec)


def _build_streamed_feature_table(
    warehouse: Warehouse, events: DataFrame, spec: TableSpec, run_date: date
) -> DataFrame:
    tables = FeatureTables(
        Warehouse.scratch(warehouse.spark), [spec], warehouse
    ).start_empty(run_date)
    start_features(rolling_window(events, run_date), tables).awaitTermination()
    return tables.read(spec)


def _union_feature_counts(tables: FeatureTables, count_alias: str) -> DataFrame:
    """Union the feature tables into a common schema of two keys, count, purchases and revenue."""

    def select_counts(spec: TableSpec) -> DataFrame:
        key_a, key_b, count_column = spec.columns[:3]
        has_sales = "revenue" in spec.types
        return tables.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{key_a} AS key_a",
            f"string({key_b}) AS key_b",
            f"{count_column} AS {count_alias}",
            "purchases" if has_sales else "bigint(NULL) AS purchases",
            "revenue" if has_sales else f"CAST(NULL AS {MONEY}) AS revenue",
        )

    return reduce(DataFrame.unionByName, map(select_counts, tables.specs))
