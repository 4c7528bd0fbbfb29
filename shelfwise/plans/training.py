"""Train, evaluate, tune and export recommender models."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfwise.defaults import FACTORS, TOP_K
from shelfwise.functions.times import as_utc
from shelfwise.operators import evaluation, reranking
from shelfwise.operators.content_vectors import fit_content_model, with_content_vectors
from shelfwise.operators.dimensions import latest_products, distinct_ids
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.factorization import (
    DEFAULT_SETTINGS,
    TrainingSet,
    TrainingSettings,
)
from shelfwise.operators.fold_in import fold_in_users
from shelfwise.operators.ratings import HOLDOUT_BUCKETS, hash_bucket, train_and_holdout
from shelfwise.operators.windows import events_as_of
from shelfwise.sources import schemas
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.files import FileSystem
from shelfwise.sources.models import ModelStore, NoSuchVersionError
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import append_atomically, replace_atomically
from shelfwise.sources.warehouse import Warehouse

MODEL_NAME = "recommender"
RANKER_NAME = "ranker"
TUNING_GRID = tuple(
    TrainingSettings(factors=factors, l2=l2)
    for factors in (16, 32)
    for l2 in (0.1, 0.3)
)
TUNING_COLUMNS = (
    "num_factors int, l2_reg double, train_ratings bigint, scored_ratings bigint, rmse double, "
    "baseline_rmse double, is_best boolean"
)


class _TuningTrial(NamedTuple):
    settings: TrainingSettings
    factors: DataFrame
    error: Row


def model_store(
    warehouse: Warehouse, name: str = MODEL_NAME, keep: int = 1
) -> ModelStore:
    return ModelStore(warehouse.spark, warehouse.model_path(name), keep)


def load_model(store: ModelStore) -> FactorModel:
    """Load the current model version from the store."""
    version = store.current()
    return FactorModel.from_factors(store.factors(version), version.settings["factors"])


def load_exported_model(warehouse: Warehouse) -> FactorModel:
    """The model held by the ``user_embeddings`` and ``product_embeddings`` tables."""
    products_table = warehouse.table(schemas.PRODUCT_EMBEDDINGS)
    while True:
        export_metadata = products_table.note()
        users = warehouse.read(schemas.USER_EMBEDDINGS)
        model = FactorModel(
            users, products_table.read(), export_metadata.get("factors", FACTORS)
        )
        # Retry if an export committed between the reads, to avoid mixing two models' embeddings.
        if products_table.note() == export_metadata:
            return model


def train(
    store: ModelStore,
    ratings: DataFrame,
    run_date: date,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    implicit: bool = False,
) -> FactorModel:
    """Fit a model, publish it as the version for ``run_date`` and reload it from the store."""
    factors = TrainingSet(ratings, implicit).fit(settings)
    store.publish(factors, run_date, {**asdict(settings), "implicit": implicit})
    return load_model(store)


def evaluate_ratings(
    warehouse: Warehouse,
    ratings: DataFrame,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on the training split, write ``rating_metrics`` and return the holdout predictions."""
    train_ratings, holdout = train_and_holdout(materialize(ratings))
    predictions = materialize(
        evaluation.predict_ratings(
            _fit_for_evaluation(train_ratings, settings), holdout
        )
    )
    metrics = evaluation.rating_error(predictions, train_ratings)
    warehouse.table(schemas.RATING_METRICS).replace(metrics)
    return predictions


def evaluate_ranking(
    warehouse: Warehouse,
    ratings: DataFrame,
    k: int = TOP_K,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on the training split, write ``ranking_metrics`` and return per-user metrics."""
    train_ratings, holdout = train_and_holdout(materialize(ratings))
    model = _fit_for_evaluation(train_ratings, settings)
    recs = model.top_products(distinct_ids(holdout, "user_id"), k)
    user_metrics = materialize(evaluation.ranking_by_user(recs, holdout, k))
    warehouse.table(schemas.RANKING_METRICS).replace(
        evaluation.mean_ranking(user_metrics, k)
    )
    train_rmse = evaluation.rmse(model, train_ratings)
    return user_metrics.withColumn("train_rmse", F.lit(train_rmse).cast("double"))


def tune(
    store: ModelStore,
    ratings: DataFrame,
    run_date: date,
    grid: Sequence[TrainingSettings] = TUNING_GRID,
) -> DataFrame:
    """Run a grid search on the training split and publish the model with the lowest holdout RMSE.

    Ties are broken by fewer factors, then weaker regularization. Returns one row per trial.
    """
    train_ratings, holdout = train_and_holdout(materialize(ratings))
    training_set = TrainingSet(train_ratings)
    factors_by_settings = dict(zip(grid, training_set.fit_each(grid)))

    def run_trial(settings: TrainingSettings) -> _TuningTrial:
        factors = materialize(factors_by_settings[settings])
        model = FactorModel.from_factors(factors, settings.factors)
        metrics = evaluation.rating_error(
            evaluation.predict_ratings(model, holdout), train_ratings
        )
        return _TuningTrial(settings, factors, metrics.first())

    trials = run_concurrently(store.spark, run_trial, grid)
    best = min(
        trials, key=lambda t: (t.error.rmse or 0, t.settings.factors, t.settings.l2)
    )
    store.publish(best.factors, run_date, {**asdict(best.settings), "implicit": False})
    report = [
        (
            trial.settings.factors,
            trial.settings.l2,
            training_set.rows,
            trial.error.scored_ratings,
            trial.error.rmse,
            trial.error.baseline_rmse,
            trial is best,
        )
        for trial in trials
    ]
    return store.spark.createDataFrame(report, TUNING_COLUMNS)


def export_embeddings(warehouse: Warehouse, model: FactorModel, now: datetime) -> None:
    """Atomically overwrite both embedding tables from ``model``, even if the model is empty."""
    users = _to_embedding_rows(model.users, "user_id", now)
    writes = {
        warehouse.table(schemas.PRODUCT_EMBEDDINGS): _to_embedding_rows(
            model.products, "product_id", now
        ),
        warehouse.table(schemas.USER_EMBEDDINGS): users,
        warehouse.table(schemas.FOLDED_IN_USERS): users.select("user_id").limit(0),
    }
    replace_atomically(writes, {"factors": model.size, "export": uuid4().hex})


def add_folded_in_users(
    warehouse: Warehouse, ratings: DataFrame, now: datetime
) -> None:
    """Fold users with ratings but no embedding into ``user_embeddings`` and record their ids."""
    embeddings_table = warehouse.table(schemas.USER_EMBEDDINGS).open_for_changes()
    folded_in_table = warehouse.table(schemas.FOLDED_IN_USERS).ensure()
    new_embeddings = materialize(
        _to_embedding_rows(
            fold_in_users(load_exported_model(warehouse), ratings), "user_id", now
        )
    )
    append_atomically(
        {
            embeddings_table: new_embeddings,
            folded_in_table: new_embeddings.select("user_id"),
        },
        uuid4().hex,
    )


def add_content_vectors(
    warehouse: Warehouse, products: DataFrame, now: datetime
) -> DataFrame:
    """Learn vectors from content, and give the products that ``product_embeddings`` lacks theirs.

    Returns the predictions for those, with the ``split`` "new", and for a "holdout" of products
    whose true vectors were kept out of the training. The model is stored as ``content_weights``.
    """
    model = load_exported_model(warehouse)
    split = F.when(F.col("embedding").isNull(), "new").when(
        hash_bucket("product_id") < HOLDOUT_BUCKETS, "holdout"
    )
    catalogue = materialize(
        latest_products(products)
        .join(model.products.select("product_id", "embedding"), "product_id", "left")
        .withColumn("split", split)
    )
    weights = fit_content_model(catalogue.filter("split IS NULL"), model.size)
    saved_weights = warehouse.table(schemas.CONTENT_WEIGHTS).replace(weights).read()
    unseen = with_content_vectors(
        catalogue.filter("split IS NOT NULL"), saved_weights, model.size
    )
    predictions = materialize(unseen.select("product_id", "split", "embedding"))
    new_embeddings = _to_embedding_rows(
        predictions.filter("split = 'new'"), "product_id", now
    )
    warehouse.table(schemas.PRODUCT_EMBEDDINGS).append_once(new_embeddings, uuid4().hex)
    return predictions


def train_ranker(
    source: Warehouse, target: Warehouse, candidates: DataFrame, cutoff: date
) -> PipelineModel:
    """Fit and save the second-stage ranker, using only events on or before ``cutoff``.

    Features are computed as of one week before the cutoff; labels are the engagement in that week.
    """
    events = events_as_of(source.events(), cutoff)
    as_of = cutoff - reranking.LABEL_HORIZON
    labelled = reranking.with_engagement(candidates, events, as_of)
    ranker = reranking.fit_ranker(
        reranking.with_features(
            labelled, events, source.users(), source.products(), as_of
        )
    )
    model_dir = target.model_path(RANKER_NAME)
    version = f"{cutoff}-{uuid4().hex}"
    ranker.save(f"{model_dir}/{version}")
    FileSystem(target.spark, model_dir).add_entry(f"{model_dir}/releases", version)
    return ranker


def load_ranker(warehouse: Warehouse) -> PipelineModel:
    """Load the latest fully written version of the ranker."""
    model_dir = warehouse.model_path(RANKER_NAME)
    version = FileSystem(warehouse.spark, model_dir).last_entry(f"{model_dir}/releases")
    if version is None:
        raise NoSuchVersionError(f"no ranker has been stored at {model_dir}")
    return PipelineModel.load(f"{model_dir}/{version}")


def _to_embedding_rows(vectors: DataFrame, key: str, now: datetime) -> DataFrame:
    """Project vectors to the embedding table schema, preserving ``updated_at`` if present."""
    updated_at = (
        F.col("updated_at") if "updated_at" in vectors.columns else F.lit(as_utc(now))
    )
    return vectors.select(key, "embedding", updated_at.alias("updated_at"))


def _fit_for_evaluation(ratings: DataFrame, settings: TrainingSettings) -> FactorModel:
    """Fit a model for evaluation without publishing it."""
    factors = materialize(TrainingSet(ratings).fit(settings))
    return FactorModel.from_factors(factors, settings.factors)
