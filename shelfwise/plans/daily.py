"""The end-to-end pipeline for one run date, from raw messages to stored recommendations."""

from datetime import date

from pyspark.sql import DataFrame

from shelfwise.plans.refresh import FeatureRefresh, publish_ratings_view
from shelfwise.plans.serving import write_blended_recommendations
from shelfwise.plans.training import model_store, train
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.schemas import PRODUCT_POPULARITY
from shelfwise.sources.tables import Table
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.ingest import start_ingest


def daily_run(
    warehouse: Warehouse,
    messages: DataFrame,
    users: DataFrame,
    run_date: date,
    keep: int = 1,
) -> Table:
    """Ingest pending ``messages``, refresh features, retrain and write recommendations for ``users``.

    Safe to rerun after a failure: ingestion resumes from its checkpoint, and every later step
    overwrites its output.
    """
    start_ingest(messages, warehouse).awaitTermination()
    ratings = publish_ratings_view(warehouse, run_date)
    steps = (
        lambda: train(model_store(warehouse, keep=keep), ratings, run_date),
        FeatureRefresh(warehouse, warehouse, run_date).core_tables,
    )
    model, _ = run_concurrently(warehouse.spark, lambda step: step(), steps)
    popularity = warehouse.read(PRODUCT_POPULARITY)
    return write_blended_recommendations(warehouse, users, model, ratings, popularity)
