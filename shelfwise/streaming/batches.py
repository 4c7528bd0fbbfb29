"""Helper for running batch logic on a stream with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.scratch import short_lived_results


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    interval: str | None = None,
    cache: bool = True,
) -> StreamingQuery:
    """Call ``handler(batch_df, change_id)`` for every non-empty micro-batch.

    The query triggers every ``interval``, such as ``"1 minute"``; if omitted, it processes the
    available data and stops. A replayed batch keeps its change ID. The ID includes the query ID
    from the checkpoint, so streams that share a table or start from a new checkpoint never collide.
    Intermediate results are deleted after each batch. With ``cache`` disabled, every action on the
    batch re-reads the source.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError("cannot tell which stream this batch belongs to")
        try:
            has_rows = batch_df.persist().count() if cache else not batch_df.isEmpty()
            if has_rows:
                with short_lived_results(batch_df.sparkSession):
                    handler(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
