"""Streaming ingestion of raw messages into event and feature tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.cleaning import select_new_records
from shelfwise.operators.messages import (
    accepted_events,
    dead_letters,
    fallback_event_id,
    parse_messages,
    drop_valid_payloads,
)
from shelfwise.plans.feature_tables import FeatureTables
from shelfwise.sources.schemas import DEAD_LETTERS, FACT_EVENTS, TableSpec
from shelfwise.sources.scratch import store
from shelfwise.sources.tables import Table
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.batches import for_each_batch


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    features: Sequence[TableSpec] = (),
    missing_id: Column | None = None,
) -> StreamingQuery:
    """Append valid messages to ``fact_events`` and invalid ones to ``dead_letters``.

    Redeliveries and late events are kept and immediately aggregated into the given ``features``.
    The event table must already exist with the expected schema, so that a mistyped path fails the
    job instead of creating a second table.
    """
    events_table = warehouse.table(FACT_EVENTS).open_for_changes()
    dead_letter_table = warehouse.table(DEAD_LETTERS).ensure()
    feature_tables = FeatureTables(warehouse, features)

    def append_batch(batch_df: DataFrame, change_id: str) -> None:
        valid_df = accepted_events(batch_df, missing_id=missing_id)
        if features:
            # Materialize so that every table gets the same generated IDs.
            valid_df = store(valid_df)
        feature_tables.take_in(
            valid_df,
            change_id,
            also={events_table: valid_df, dead_letter_table: dead_letters(batch_df)},
        )

    parsed_df = drop_valid_payloads(parse_messages(messages))
    return for_each_batch(
        parsed_df, append_batch, warehouse.checkpoint_path("ingest"), interval
    )


def start_unique_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    features: Sequence[TableSpec] = (),
    forget_after: str | None = None,
    target: TableSpec = FACT_EVENTS,
) -> StreamingQuery:
    """Like `start_ingest`, but deduplicate events regardless of how far apart they arrive.

    Missing event IDs are derived from the message so that redeliveries still match. Dead letters
    are also deduplicated. The target tables serve as the deduplication state, so each batch scans
    their ID column. Setting ``forget_after`` (such as ``"7 days"``) limits the scan to files written
    within that period, so a duplicate that arrives later is stored again.
    """
    events_table = warehouse.table(target).open_for_changes()
    dead_letter_table = warehouse.table(DEAD_LETTERS).ensure()
    feature_tables = FeatureTables(warehouse, features)

    def read_dedup_state(table: Table) -> DataFrame:
        if forget_after is None:
            return table.read()
        cutoff_ts = F.current_timestamp() - F.lit(forget_after).cast("interval")
        return table.read().filter(
            F.col("_metadata.file_modification_time") >= cutoff_ts
        )

    def append_batch(batch_df: DataFrame, change_id: str) -> None:
        valid_df = accepted_events(
            batch_df, "message_id", missing_id=fallback_event_id()
        )
        new_events = store(
            select_new_records(
                read_dedup_state(events_table), valid_df, "event_id"
            ).select(*target.columns)
        )
        new_dead_letters = select_new_records(
            read_dedup_state(dead_letter_table), dead_letters(batch_df), "message_id"
        )
        feature_tables.take_in(
            new_events,
            change_id,
            also={events_table: new_events, dead_letter_table: new_dead_letters},
        )

    parsed_df = drop_valid_payloads(parse_messages(messages))
    return for_each_batch(
        parsed_df, append_batch, warehouse.checkpoint_path("ingest"), interval
    )
