"""Incremental merges of pending messages into stored tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_null_safe
from shelfwise.operators.co_visitation import PAIR
from shelfwise.operators.messages import (
    accepted_events,
    fallback_event_id,
    parse_messages,
)
from shelfwise.plans import merges
from shelfwise.plans.feature_tables import CORE_TABLES, FeatureTables
from shelfwise.plans.loading import copy_to_scratch_warehouse
from shelfwise.plans.refresh import FeatureRefresh, publish_ratings_view
from shelfwise.plans.serving import respond
from shelfwise.plans.training import load_exported_model
from shelfwise.queries import RUN_DATE
from shelfwise.sources import schemas
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import Warehouse


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending messages into a copy of the event table and report the inserts per date.

    The batch is merged twice to simulate a retry; the merge is idempotent.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    table = target.table(schemas.FACT_EVENTS).create().append(source.events())
    for _ in range(2):
        merges.merge_new_events(target, source.messages())

    after, before = (
        events.groupBy("event_date").agg(
            F.expr(f"count(*) AS rows_{suffix}"),
            F.expr(f"sum(cast(quantity AS decimal(20,0))) AS quantity_{suffix}"),
        )
        for events, suffix in ((table.read(), "after"), (source.events(), "before"))
    )
    return (
        join_null_safe(after, before, ["event_date"], "left")
        .fillna(0)
        .selectExpr(
            "event_date",
            "rows_before",
            "rows_after - rows_before AS rows_inserted",
            "rows_after",
            "bigint(quantity_after - quantity_before) AS inserted_quantity",
        )
    )


def merge_recent_activity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build daily activity, then upsert its last two days to include pending messages."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    table = FeatureRefresh(source, target, run_date).user_daily_activity()
    events = source.events().unionByName(_new_events(source))
    staged = merges.merge_recent_activity(target, events, run_date)
    return _with_action(table.read(), staged, ["user_id", "event_date"])


def merge_recent_interactions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build yesterday's user-product table, merge pending messages and expire the oldest day."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    table = FeatureRefresh(
        source, target, run_date - timedelta(days=1)
    ).user_product_interactions()
    columns = ["user_id", "product_id", "event_type", "event_ts", "event_date"]
    new_events = materialize(_new_events(source).select(*columns))
    events = source.events().select(*columns).union(new_events)
    staged = merges.merge_recent_interactions(target, events, new_events, run_date)
    return _with_action(table.read(), staged, ["user_id", "product_id"])


def merge_co_visitation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build co-visitation counts, merge pending messages and return the old and new counts."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    tables = FeatureTables(target, [schemas.CO_VISITATION], source)
    tables.rebuild(source.events(), run_date, for_batches=True)
    previous = target.read(schemas.CO_VISITATION).union(target.read(schemas.RARE_PAIRS))
    columns = ["session_id", "event_ts", "event_id", "product_id", "event_date"]
    tables.take_in(materialize(_new_events(source).select(*columns)), "backlog")
    merged = tables.read(schemas.CO_VISITATION)
    return join_null_safe(
        merged, previous.toDF(*PAIR, "previous_count"), PAIR, "left"
    ).fillna(0)


def merge_and_serve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild features, merge pending messages into events and features, and serve all requests."""
    source = Warehouse(spark, data_dir)
    target = copy_to_scratch_warehouse(source)
    FeatureTables(target).rebuild(target.events(), run_date, for_batches=True)
    publish_ratings_view(target, run_date)
    merges.merge_new_events(target, source.messages(), CORE_TABLES, fallback_event_id())
    return respond(target, source.requests(), load_exported_model(source)).read()


def _new_events(warehouse: Warehouse) -> DataFrame:
    """Parse valid messages into events. Missing ids stay null to keep ordering deterministic."""
    return accepted_events(parse_messages(warehouse.messages()), missing_id=F.lit(None))


def _with_action(
    merged: DataFrame, staged: DataFrame, join_keys: list[str]
) -> DataFrame:
    actions = staged.select(*join_keys, "action")
    return join_null_safe(merged, actions, join_keys, "left").fillna("kept", ["action"])
