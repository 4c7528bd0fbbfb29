"""Streaming updates to feature tables, with support for out-of-order events.

Each batch appends its increments without rewriting compacted files.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.defaults import TOP_K
from shelfwise.functions.events import VIEW, is_event_type
from shelfwise.functions.times import to_micros, period_number
from shelfwise.operators.ranking import top_n
from shelfwise.plans.feature_tables import FeatureTables
from shelfwise.sources import schemas
from shelfwise.sources.merging import expire_partitions, sum_by, filter_unexpired
from shelfwise.sources.scratch import store
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.batches import for_each_batch

# Trending windows span TRENDING_SLOTS slots and slide by one slot.
TRENDING_SLOT = timedelta(hours=6)
TRENDING_SLOTS = 4
# Compact a daily partition of view counts once it exceeds this many files.
FOLD_FILES = 64


def start_features(
    events: DataFrame,
    feature_tables: FeatureTables,
    interval: str | None = None,
    keep_events: bool = False,
    cache: bool = True,
) -> StreamingQuery:
    """Aggregate each batch of events into the feature tables, using their current window.

    With ``keep_events``, the batch is also appended to the event table in the same commit.
    Disable ``cache`` for events read directly from files: those reads are deterministic, so only
    the subset used by the feature tables needs to be materialized.
    """
    warehouse = feature_tables.warehouse
    event_sinks = (
        [warehouse.table(schemas.FACT_EVENTS).open_for_changes()] if keep_events else []
    )

    def update_features(batch_df: DataFrame, change_id: str) -> None:
        input_df = batch_df if cache else store(feature_tables.counted_part(batch_df))
        feature_tables.take_in(
            input_df, change_id, also=dict.fromkeys(event_sinks, batch_df)
        )

    checkpoint_path = warehouse.checkpoint_path(
        "-".join(spec.name for spec in feature_tables.specs)
    )
    return for_each_batch(events, update_features, checkpoint_path, interval, cache)


def start_trending(
    events: DataFrame, warehouse: Warehouse, k: int = TOP_K, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``k`` most viewed products per 24-hour sliding window in ``trending``.

    View counts are stored per six-hour slot. Counts only increase, so a window's new top k can only
    come from its previous top k and the products viewed in the batch. Only the latter are recounted.
    """
    slot_views = warehouse.table(schemas.SLOT_VIEWS).ensure()
    trending_table = warehouse.table(schemas.TRENDING).ensure()
    slot_keys = ["day", "slot", "product_id"]
    window_keys = ["window_start", "product_id"]
    day = F.floor(F.col("slot") / (timedelta(days=1) / TRENDING_SLOT))
    max_offset = TRENDING_SLOTS - 1

    def assign_windows(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "slot", F.expr(f"explode(sequence(slot - {max_offset}, slot))")
        )
        window_start = F.timestamp_micros(
            F.col("slot") * to_micros(TRENDING_SLOT)
        ).alias("window_start")
        unexpired_df = filter_unexpired(slot_views, exploded_df.withColumn("day", day))
        return unexpired_df.select(window_start, "product_id", "views")

    def update_trending(batch_df: DataFrame, change_id: str) -> None:
        unexpired_df = filter_unexpired(slot_views, batch_df.withColumn("day", day))
        batch_counts = store(
            unexpired_df.groupBy(*slot_keys).agg(F.count("*").alias("views"))
        )
        slot_views.append_once(batch_counts, change_id)

        nearby_slots = batch_counts.selectExpr(
            f"explode(array(slot - {max_offset}, slot, slot + {max_offset})) AS slot"
        )
        nearby_counts = slot_views.read_partitions_of(
            nearby_slots.withColumn("day", day)
        )
        affected_keys = store(
            assign_windows(batch_counts).select(*window_keys).distinct()
        )
        updated_df = sum_by(
            assign_windows(nearby_counts).join(affected_keys, window_keys, "left_semi"),
            window_keys,
        )
        unchanged_df = (
            trending_table.read()
            .drop("rank")
            .join(affected_keys, window_keys, "left_anti")
        )
        sort_order = [F.desc("views"), "product_id"]
        trending_table.replace(
            top_n(
                updated_df.unionByName(unchanged_df),
                k,
                sort_order,
                per=["window_start"],
            )
        )

        days = slot_views.partitions_of(batch_counts)
        if days_to_compact := [
            d for d in days if len(slot_views.file_names(d)) > FOLD_FILES
        ]:
            slot_views.rewrite_partitions(
                sum_by(slot_views.read_partitions(days_to_compact), slot_keys)
            )

    slot = period_number("event_ts", TRENDING_SLOT).alias("slot")
    views = events.filter(is_event_type(VIEW)).select(slot, "product_id").dropna()
    return for_each_batch(
        views, update_trending, warehouse.checkpoint_path("trending"), interval
    )


def expire_views(warehouse: Warehouse, cutoff_date: date) -> None:
    """Finalize rankings for windows starting before ``cutoff_date`` and drop earlier view counts."""
    expire_partitions(
        warehouse.table(schemas.SLOT_VIEWS), (cutoff_date - date(1970, 1, 1)).days
    )
