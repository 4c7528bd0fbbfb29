"""Offline evaluation of recommenders against observed user behaviour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import CANDIDATES_PER_RESULT, TOP_K
from shelfwise.functions import events as measure
from shelfwise.functions.keys import join_skewed
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.popularity import popularity_scores
from shelfwise.operators.ranking import top_n, with_global_lag
from shelfwise.operators.recommend import blend_score
from shelfwise.sources.scratch import materialize

LIST_SIZES = (1, 5, 10, 30)
ALPHAS = (0.0, 0.3, 0.5, 0.7, 0.9, 1.0)


def predict_ratings(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Score each distinct (user, product, rating) once, with its row count as ``observations``."""
    return model.predict(_count_observations(ratings))


def rating_error(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Return one row with the RMSE of `predict_ratings` and of a training-mean baseline."""
    scored = F.col("predicted_rating").isNotNull()
    with_mean = predictions.withColumn(
        "mean", F.when(scored, train.agg(F.avg("rating")).scalar())
    )
    return with_mean.agg(
        _count_observations_if(scored).alias("scored_ratings"),
        _count_observations_if(~scored).alias("unscored_ratings"),
        _rmse("predicted_rating").alias("rmse"),
        _rmse("mean").alias("baseline_rmse"),
    )


def rmse(model: FactorModel, ratings: DataFrame) -> float | None:
    """Return the model's root mean squared error on the ratings that it can score."""
    return predict_ratings(model, ratings).agg(_rmse("predicted_rating")).first()[0]


def model_drift(model: FactorModel, rated_events: DataFrame) -> DataFrame:
    """Compute model coverage and prediction error for each event date."""
    predictions = model.with_vectors(_count_observations(rated_events, "event_date"))
    return predictions.groupBy("event_date").agg(
        F.sum("observations").alias("ratings"),
        _count_observations_if(F.col("predicted_rating").isNotNull()).alias("scored"),
        _count_observations_if(F.col("user_vector").isNull()).alias("unknown_user"),
        _count_observations_if(F.col("product_vector").isNull()).alias(
            "unknown_product"
        ),
        _rmse("predicted_rating").alias("rmse"),
        _weighted_mean("abs(rating - predicted_rating)").alias("mae"),
    )


def ranking_by_user(
    recommendations: DataFrame, holdout: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute precision and recall at ``k`` per user with recommendations and holdout ratings."""
    relevant = _relevant_pairs(holdout)
    user_hits = (
        recommendations.filter(f"rank <= {k}")
        .join(relevant, ["user_id", "product_id"], "left")
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, product_id))).product_id AS recommended"
            ),
            F.count("hit").alias("hits"),
        )
    )
    return user_hits.join(_relevant_counts(relevant), "user_id").selectExpr(
        "user_id",
        "recommended",
        "relevant",
        "hits",
        f"hits / {k} AS precision_at_{k}",
        f"hits / relevant AS recall_at_{k}",
    )


def mean_ranking(user_metrics: DataFrame, k: int = TOP_K) -> DataFrame:
    """Average the per-user metrics from `ranking_by_user` into a single row."""
    return user_metrics.selectExpr(
        f"{k} AS k",
        "count(*) AS users",
        f"avg(precision_at_{k}) AS mean_precision",
        f"avg(recall_at_{k}) AS mean_recall",
    )


def popularity_baseline(
    train: DataFrame, holdout: DataFrame, sizes: Sequence[int] = LIST_SIZES
) -> DataFrame:
    """Compute holdout precision and recall of recommending the most viewed training products."""
    totals = train.groupBy("product_id").agg(measure.views(), measure.purchases())
    top_products = top_n(
        totals, max(sizes), [F.desc("views"), F.desc("purchases"), "product_id"]
    )
    user_hits = (
        _relevant_pairs(holdout)
        .join(F.broadcast(top_products), "product_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("relevant"),
            *(F.expr(f"count_if(rank <= {k}) AS hits_{k}") for k in sizes),
        )
    )
    metrics_sql = ", ".join(
        f"struct({k} AS k, count(*) AS users, coalesce(sum(hits_{k}), 0) AS hits, "
        f"avg(hits_{k}) / {k} AS mean_precision, avg(hits_{k} / relevant) AS mean_recall)"
        for k in sizes
    )
    return user_hits.selectExpr(f"array({metrics_sql}) AS results").select(
        F.inline("results")
    )


def next_product_hits(similar_products: DataFrame, events: DataFrame) -> DataFrame:
    """Compute daily hit rate and MRR of ``similar_products`` for a session's next product."""
    cols = ["session_id", "event_ts", "event_id", "product_id", "event_date"]
    # Exact duplicates are adjacent in this sort order and add no transition, so dropping is safe.
    visits = (
        events.select(*cols)
        .dropna(subset=["session_id", "event_ts", "product_id"])
        .distinct()
    )
    transitions = (
        with_global_lag(visits, cols, ["session_id", "product_id"])
        .filter(
            "previous.session_id = session_id AND previous.product_id != product_id"
        )
        .selectExpr(
            "event_date", "previous.product_id", "product_id AS similar_product"
        )
    )
    return (
        transitions.join(similar_products, ["product_id", "similar_product"], "left")
        .groupBy("event_date")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(rank) AS hits"),
            F.expr("count(rank) / count(*) AS hit_rate"),
            F.expr("avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank"),
        )
    )


def blend_sweep(
    model: FactorModel,
    history: DataFrame,
    holdout: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    k: int = TOP_K,
) -> DataFrame:
    """Compute recall and catalogue coverage per blend weight, retrieving candidates only once.

    Popularity comes from the ``history`` events; a product is relevant to a user who has any
    ``holdout`` event for it.
    """
    views = (
        history.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(measure.views())
    )
    relevant = materialize(
        _relevant_pairs(holdout).join(model.users.select("user_id"), "user_id")
    )
    users = _relevant_counts(relevant)
    alpha_col = F.explode(F.lit([float(alpha) for alpha in alphas])).alias("alpha")
    scored = (
        model.top_products(users, CANDIDATES_PER_RESULT * k)
        .drop("rank")
        .join(popularity_scores(views), "product_id", "left")
        .fillna(0.0, ["pop_score"])
        .join(
            join_skewed(relevant, users, "user_id", "inner"),
            ["user_id", "product_id"],
            "left",
        )
        .repartition("user_id")
        .select("*", alpha_col)
        .withColumn("score", blend_score(F.col("alpha")))
    )
    metrics = (
        top_n(scored, k, [F.desc("score"), "product_id"], per=["user_id", "alpha"])
        .groupBy("alpha")
        .agg(
            F.count("hit").alias("hits"),
            F.expr("sum(1 / relevant) AS recall"),
            F.count_distinct("product_id").alias("products_shown"),
        )
    )
    return (
        users.agg(F.count("*").alias("users"))
        .select(alpha_col, "users")
        .join(metrics, "alpha", "left")
        .fillna(0)
        .selectExpr(
            "alpha",
            "users",
            "hits",
            "try_divide(recall, users) AS mean_recall",
            "products_shown",
        )
    )


def _count_observations(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    return ratings.groupBy("user_id", "product_id", "rating", *extra_keys).agg(
        F.count("*").alias("observations")
    )


def _count_observations_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("observations"))), F.lit(0))


def _weighted_mean(expr: str) -> Column:
    return F.expr(
        f"sum(observations * {expr}) / sum(observations) FILTER (WHERE {expr} IS NOT NULL)"
    )


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(_weighted_mean(f"pow(rating - {prediction_col}, 2)"))


def _relevant_pairs(df: DataFrame) -> DataFrame:
    return (
        df.select("user_id", "product_id")
        .dropna()
        .distinct()
        .withColumn("hit", F.lit(True))
    )


def _relevant_counts(relevant: DataFrame) -> DataFrame:
    return relevant.groupBy("user_id").agg(F.count("*").alias("relevant"))
