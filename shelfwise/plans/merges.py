"""Update tables incrementally between full refreshes by staging and merging changes."""

from collections.abc import Sequence
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS
from shelfwise.functions.keys import join_null_safe
from shelfwise.operators import features, messages
from shelfwise.operators.cleaning import select_new_records
from shelfwise.operators.windows import between, rolling_window, window_start
from shelfwise.plans.feature_tables import FeatureTables, window_metadata
from shelfwise.sources import schemas
from shelfwise.sources.schemas import TableSpec
from shelfwise.sources.scratch import short_lived_results, store
from shelfwise.sources.tables import replace_atomically
from shelfwise.sources.warehouse import Warehouse

# Number of days of daily activity that a merge recomputes, up to and including the run date.
RECENT_DATES = 2


def merge_new_events(
    warehouse: Warehouse,
    raw_messages: DataFrame,
    feature_specs: Sequence[TableSpec] = (),
    fallback_id: Column | None = None,
) -> None:
    """Parse a batch of messages and insert the events that are not already in ``fact_events``.

    Events are deduplicated by event id, keeping the lowest message id. Events without an id get
    ``fallback_id``, by default a UUID derived from the message, so replaying all or part of a batch
    is idempotent. Invalid messages go to ``dead_letters``, also without duplicates. The given
    feature tables are updated with the new events in the same commit.
    """
    events_table = warehouse.table(schemas.FACT_EVENTS).open_for_changes()
    dead_letter_table = warehouse.table(schemas.DEAD_LETTERS).ensure()
    fallback_id = messages.message_uuid() if fallback_id is None else fallback_id
    with short_lived_results(warehouse.spark):
        parsed = store(
            messages.drop_valid_payloads(messages.parse_messages(raw_messages))
        )
        valid_events = messages.accepted_events(
            parsed, "message_id", missing_id=fallback_id
        )
        new_events = store(
            select_new_records(events_table.read(), valid_events, "event_id").drop(
                "message_id"
            )
        )
        new_dead_letters = select_new_records(
            dead_letter_table.read(), messages.dead_letters(parsed), "message_id"
        )
        tables = FeatureTables(warehouse, feature_specs)
        tables.take_in(
            new_events,
            uuid4().hex,
            also={events_table: new_events, dead_letter_table: new_dead_letters},
        )


def merge_recent_activity(
    warehouse: Warehouse,
    events: DataFrame,
    run_date: date,
    num_days: int = RECENT_DATES,
) -> DataFrame:
    """Recompute and upsert the last ``num_days`` of daily activity; return the staged rows.

    Each staged row's ``action`` is ``inserted`` or ``replaced``. Earlier partitions are not updated,
    even if they have late-arriving events.
    """
    target = (
        FeatureTables(warehouse).settle(schemas.USER_DAILY_ACTIVITY).open_for_changes()
    )
    keys = ["user_id", "event_date"]
    recomputed = features.user_daily_activity(events, run_date, num_days - 1)
    existing = rolling_window(target.read(), run_date, num_days - 1).selectExpr(
        *keys, "'replaced' AS action"
    )
    staged = _stage(
        warehouse,
        target.spec,
        join_null_safe(recomputed, existing, keys, "left").fillna(
            "inserted", ["action"]
        ),
    )
    unchanged = join_null_safe(
        target.read_partitions_of(staged), staged, keys, "left_anti"
    )
    target.replace_partitions(unchanged.unionByName(staged.drop("action")))
    return staged


def merge_recent_interactions(
    warehouse: Warehouse,
    events: DataFrame,
    new_events: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Roll ``user_product_interactions`` forward to a run date; return the staged pairs.

    ``events`` is the full history, and ``new_events`` is the subset not yet merged into the table.
    Pairs with a new or expired event are recomputed rather than adjusted, so the merge is
    idempotent. Each pair's ``action`` is ``inserted``, ``updated``, ``deleted`` or ``kept``.
    """
    target = warehouse.table(schemas.USER_PRODUCT_INTERACTIONS).open_for_changes()
    keys = ["user_id", "product_id"]
    measures = "struct(interactions, purchases, last_event_ts)"
    existing = FeatureTables(warehouse).read(target.spec)
    last_run_date = existing.agg(F.min("partition_date")).first()[0] or run_date
    if last_run_date > run_date:
        raise ValueError(
            f"the table stands at {last_run_date} and cannot roll back to {run_date}"
        )

    last_expired_date = window_start(run_date, days) - timedelta(days=1)
    expired = between(events, window_start(last_run_date, days), last_expired_date)
    incoming = rolling_window(new_events, run_date, days)
    affected_keys = store(
        expired.select(*keys).union(incoming.select(*keys)).distinct()
    )
    recomputed = features.user_product_interactions(
        join_null_safe(events, affected_keys, keys, "left_semi"), run_date, days
    )
    previous = join_null_safe(
        affected_keys, existing.selectExpr(*keys, f"{measures} AS old"), keys, "left"
    )
    action = F.expr(f"""
        CASE WHEN interactions IS NULL THEN 'deleted'
             WHEN old IS NULL THEN 'inserted'
             WHEN old <=> {measures} THEN 'kept'
             ELSE 'updated'
        END""")
    changes = (
        join_null_safe(previous, recomputed, keys, "left")
        .withColumn("action", action)
        .drop("old")
    )
    staged = _stage(warehouse, target.spec, changes)

    merged = (
        join_null_safe(existing, staged, keys, "left_anti")
        .unionByName(staged.filter("action != 'deleted'").drop("action"))
        .withColumn("partition_date", F.lit(run_date))
    )
    replace_atomically({target: merged}, window_metadata(run_date, days))
    return staged


def _stage(warehouse: Warehouse, target_spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Overwrite the staging table for ``target_spec`` with ``rows`` and read them back."""
    staging_spec = TableSpec(f"{target_spec.name}_staging", dict(rows.dtypes))
    return warehouse.table(staging_spec).overwrite(rows).read()
