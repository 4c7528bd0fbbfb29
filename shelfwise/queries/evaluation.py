"""Holdout evaluation and backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import evaluation, ratings
from shelfwise.operators.co_visitation import co_visitation
from shelfwise.operators.similar import neighbour_lists
from shelfwise.operators.windows import backtest_split
from shelfwise.plans import training
from shelfwise.queries import RUN_DATE
from shelfwise.queries.features import current_ratings
from shelfwise.sources.schemas import RATING_METRICS
from shelfwise.sources.warehouse import Warehouse


def holdout_split(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split the ratings deterministically into training and holdout sets."""
    return ratings.holdout_split(current_ratings(Warehouse(spark, data_dir), run_date))


def evaluate_mf_rmse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit on the training split and return holdout predictions with the stored RMSE metrics."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    predictions = training.evaluate_ratings(target, current_ratings(source, run_date))
    metrics = target.read(RATING_METRICS)
    return predictions.selectExpr(
        "user_id",
        "product_id",
        "rating",
        "observations",
        "predicted_rating IS NOT NULL AS scored",
        "predicted_rating",
    ).withColumns(
        {name: metrics.select(name).scalar() for name in ("rmse", "baseline_rmse")}
    )


def evaluate_mf_ranking(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit on the training split and return per-user precision and recall on the holdout set."""
    source = Warehouse(spark, data_dir)
    return training.evaluate_ranking(
        Warehouse.scratch(spark), current_ratings(source, run_date)
    )


def evaluate_popularity_ranking(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute precision and recall of the popularity fallback as a baseline for models."""
    rated_events = ratings.rated_events(Warehouse(spark, data_dir).events(), run_date)
    return evaluation.popularity_baseline(*ratings.train_and_holdout(rated_events))


def evaluate_similar_items(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute last week's next-product hit rate for similar items built from earlier events."""
    history, last_week = backtest_split(Warehouse(spark, data_dir).events(), run_date)
    neighbours = neighbour_lists(co_visitation(history, run_date))
    return evaluation.next_product_hits(neighbours, last_week)


def blend_alpha_sweep(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest blend weights on last week's events to balance model and popularity scores."""
    source = Warehouse(spark, data_dir)
    history, last_week = backtest_split(source.events(), run_date)
    return evaluation.blend_sweep(
        training.load_exported_model(source), history, last_week
    )


def stored_model_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute daily error and coverage of the serving model to detect when it needs retraining."""
    source = Warehouse(spark, data_dir)
    rated_events = ratings.rated_events(source.events(), run_date)
    return evaluation.model_drift(training.load_exported_model(source), rated_events)
