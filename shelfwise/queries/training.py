"""Queries that train, store and extend recommender models."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.defaults import CANDIDATES_PER_RESULT, TOP_K
from shelfwise.operators import evaluation, reranking
from shelfwise.operators.fold_in import fold_in_users
from shelfwise.operators.ratings import interactions_for_ml, train_and_holdout
from shelfwise.operators.windows import events_as_of
from shelfwise.plans import training
from shelfwise.plans.refresh import FeatureRefresh, publish_ratings_view
from shelfwise.plans.serving import write_ranked_recommendations
from shelfwise.queries import NOW, RUN_DATE
from shelfwise.queries.features import current_ratings
from shelfwise.queries.serving import requesting_users
from shelfwise.sources.schemas import PRODUCT_EMBEDDINGS
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import Warehouse

WEEK = timedelta(weeks=1)


def train_mf_recommender(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit the matrix factorization on recent ratings, store it and return the stored factors."""
    store = training.model_store(Warehouse.scratch(spark))
    training.train(
        store, current_ratings(Warehouse(spark, data_dir), run_date), run_date
    )
    return store.factors()


def retrain_recommender(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train last week's model, overwrite it with this week's, and score both weeks' pairs.

    Pairs whose user or product has aged out of the window confirm that no stale factors remain.
    """
    warehouse = Warehouse(spark, data_dir)
    store = training.model_store(Warehouse.scratch(spark))
    previous = _get_ratings_as_of(warehouse, run_date - WEEK)
    current = current_ratings(warehouse, run_date)
    training.train(store, previous, run_date - WEEK)
    model = training.train(store, current, run_date)
    pairs = (
        current.unionByName(previous.drop("rating"), allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.count("rating").alias("ratings"))
    )
    return model.predict(pairs).selectExpr(
        *pairs.columns, "predicted_rating IS NOT NULL AS in_model", "predicted_rating"
    )


def versioned_models(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train three weekly versions, retaining two, then roll back and return the stored factors."""
    warehouse = Warehouse(spark, data_dir)
    store = training.model_store(Warehouse.scratch(spark), keep=2)
    for version in (run_date - 2 * WEEK, run_date - WEEK, run_date):
        training.train(store, _get_ratings_as_of(warehouse, version), version)
    store.roll_back()
    return store.all_factors()


def export_item_factors(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Train a model and export its item factors to the product embedding table."""
    target = Warehouse.scratch(spark)
    ratings = current_ratings(Warehouse(spark, data_dir), now.date())
    model = training.train(training.model_store(target), ratings, now.date())
    training.export_embeddings(target, model, now)
    train_rmse = (
        F.lit(evaluation.rmse(model, ratings)).cast("double").alias("train_rmse")
    )
    return (
        target.read(PRODUCT_EMBEDDINGS)
        .join(model.products.drop("embedding"), "product_id")
        .select("product_id", "ratings", "embedding", "updated_at", train_rmse)
    )


def tune_mf_recommender(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Tune the number of factors and regularization on holdout error and store the best model."""
    store = training.model_store(Warehouse.scratch(spark))
    return training.tune(
        store, current_ratings(Warehouse(spark, data_dir), run_date), run_date
    )


def train_implicit_recommender(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit an implicit-feedback model on the training split and recommend unseen products."""
    ratings, _ = train_and_holdout(
        current_ratings(Warehouse(spark, data_dir), run_date)
    )
    store = training.model_store(Warehouse.scratch(spark))
    model = training.train(store, ratings, run_date, implicit=True)
    return model.top_products(excluded=ratings).withColumnRenamed(
        "predicted_rating", "score"
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Embed recently active users missing from the serving model, without retraining."""
    warehouse = Warehouse(spark, data_dir)
    return fold_in_users(
        training.load_exported_model(warehouse), current_ratings(warehouse, run_date)
    )


def rerank_candidates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest two-stage ranking: rerank candidates as of a week ago and add engagement labels.

    The ranker is trained on all users' candidates and applied to those of the requesting users.
    """
    warehouse = Warehouse(spark, data_dir)
    cutoff = run_date - reranking.LABEL_HORIZON
    num_candidates = CANDIDATES_PER_RESULT * TOP_K
    candidates = materialize(
        training.load_exported_model(warehouse).top_products(k=num_candidates)
    )
    if candidates.isEmpty():
        return candidates.selectExpr(
            *reranking.PAIR_KEYS,
            "predicted_rating",
            "0D AS score",
            "rank",
            "false AS engaged"
        )
    ranker = training.train_ranker(
        warehouse, Warehouse.scratch(spark), candidates, cutoff
    )
    candidate_features = reranking.with_features(
        candidates.join(requesting_users(warehouse).distinct(), "user_id", "left_semi"),
        warehouse.events(),
        warehouse.users(),
        warehouse.products(),
        cutoff,
    )
    ranked = reranking.rerank(ranker, candidate_features, num_candidates)
    return reranking.with_engagement(ranked, warehouse.events(), cutoff)


def serve_two_stage(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Store folded-in embeddings and last week's ranker, then serve requesting users from them."""
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    run_date = now.date()
    model = training.load_exported_model(warehouse)
    training.export_embeddings(target, model, now)
    training.add_folded_in_users(
        target, publish_ratings_view(target, run_date, source=warehouse), now
    )
    FeatureRefresh(warehouse, target, run_date).product_popularity()
    candidates = materialize(model.top_products(k=CANDIDATES_PER_RESULT * TOP_K))
    if not candidates.isEmpty():
        training.train_ranker(
            warehouse, target, candidates, run_date - reranking.LABEL_HORIZON
        )
    return write_ranked_recommendations(
        target, requesting_users(warehouse), run_date, warehouse
    ).read()


def content_product_vectors(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute content-based embeddings for cold-start products and for a holdout set."""
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    training.export_embeddings(target, training.load_exported_model(warehouse), now)
    return training.add_content_vectors(target, warehouse.products(), now)


def _get_ratings_as_of(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    return interactions_for_ml(events_as_of(warehouse.events(), as_of_date), as_of_date)
