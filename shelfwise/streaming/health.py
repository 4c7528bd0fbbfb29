"""Hourly monitoring of the message stream."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.times import period_start, shift_timestamp, utc_date
from shelfwise.operators.messages import parse_messages
from shelfwise.sources.merging import (
    expire_partitions,
    sum_by,
    filter_unexpired,
    upsert,
)
from shelfwise.sources.schemas import DELIVERY_LOG, INGEST_HEALTH
from shelfwise.sources.scratch import store
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.batches import for_each_batch

# An event is late if it is published more than this long after its event time.
LATE_AFTER = timedelta(hours=1)
COUNTERS = ("deliveries", "accepted", "without_id", "late", "future")


def start_ingest_health(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track hourly volume, redeliveries, rejects, missing IDs and lateness in ``ingest_health``.

    Distinct message counts are not additive across batches, so each batch is logged per message
    and the affected hours are re-aggregated from the log.
    """
    log_table = warehouse.table(DELIVERY_LOG).ensure()
    health_table = warehouse.table(INGEST_HEALTH).ensure()

    def update_metrics(batch_df: DataFrame, change_id: str) -> None:
        batch_df = filter_unexpired(log_table, batch_df)
        log_table.append_once(
            sum_by(batch_df, ["publish_date", "publish_hour", "message_id"]), change_id
        )
        affected_hours = store(
            batch_df.select("publish_date", "publish_hour").distinct()
        )
        hourly_metrics = (
            log_table.read_partitions_of(affected_hours)
            .filter(
                F.col("publish_hour")
                >= affected_hours.agg(F.min("publish_hour")).scalar()
            )
            .join(affected_hours, "publish_hour", "left_semi")
            .groupBy("publish_hour")
            .agg(
                F.count_distinct("message_id").alias("messages"),
                *(F.sum(counter).alias(counter) for counter in COUNTERS),
            )
            .withColumn("rejected", F.expr("deliveries - accepted"))
        )
        upsert(health_table, store(hourly_metrics), ["publish_hour"])

    deliveries = _classify_deliveries(parse_messages(messages))
    return for_each_batch(
        deliveries, update_metrics, warehouse.checkpoint_path("ingest_health"), interval
    )


def expire_deliveries(warehouse: Warehouse, cutoff_date: date) -> None:
    """Finalize hourly metrics before ``cutoff_date`` and drop their delivery log entries."""
    expire_partitions(warehouse.table(DELIVERY_LOG), cutoff_date.isoformat())


def _classify_deliveries(parsed_df: DataFrame) -> DataFrame:
    is_accepted = F.col("reason").isNull()
    flags = {
        "deliveries": F.lit(True),
        "accepted": is_accepted,
        "without_id": is_accepted & F.col("sent_event_id").isNull(),
        "late": is_accepted
        & (F.col("event_ts") < shift_timestamp("publish_ts", -LATE_AFTER)),
        "future": is_accepted & (F.col("event_ts") > F.col("publish_ts")),
    }
    return parsed_df.select(
        "message_id",
        period_start("publish_ts", timedelta(hours=1)).alias("publish_hour"),
        utc_date("publish_ts").alias("publish_date"),
        *(
            F.when(flags[counter], 1).otherwise(0).alias(counter)
            for counter in COUNTERS
        ),
    )
