"""Batch recommendations for a table of users. For a single user, pass a one-row DataFrame.

*Warm* users are served by the model and all others by popularity. ``popularity`` is read more
than once, so pass a stored or checkpointed table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import ALPHA, CANDIDATES_PER_RESULT, CATEGORY_WEIGHT, TOP_K
from shelfwise.functions.events import PURCHASE, is_event_type
from shelfwise.functions.keys import join_skewed
from shelfwise.operators.dimensions import distinct_ids
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.popularity import MEASURES, most_popular, popularity_scores
from shelfwise.operators.ranking import as_array, top_n
from shelfwise.sources.schemas import BLENDED_RECOMMENDATIONS
from shelfwise.sources.scratch import materialize


def route_users(users: DataFrame, ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Flag each distinct user as warm if they have recent ratings and a vector in the model."""
    sources = {"asked": users, "has_ratings": ratings, "has_vector": model.users}
    requested_users, rated_users, model_users = (
        df.selectExpr("user_id", f"'{name}' AS found_in")
        for name, df in sources.items()
    )
    return (
        requested_users.union(rated_users)
        .union(model_users)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"count_if(found_in = '{name}') > 0 AS {name}")
                for name in sources
            )
        )
        .filter("asked")
        .selectExpr(
            "user_id",
            "has_ratings",
            "has_vector",
            "has_ratings AND has_vector AS is_warm",
        )
    )


def recommend_with_fallback(
    users: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    popularity: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Recommend the top ``k`` products per user, falling back to popularity for cold users.

    ``source`` is ``mf`` for products ranked by predicted rating and ``popular`` for the fallback.
    """
    warm, cold = split_warm_and_cold_users(users, ratings, model)
    personalized = model.top_products(warm, k).withColumn("source", F.lit("mf"))
    popular = cold.select(
        "user_id",
        F.inline(as_array(most_popular(popularity, k))),
        F.lit("popular").alias("source"),
    )
    return personalized.unionByName(popular, allowMissingColumns=True).select(
        "user_id",
        "rank",
        "product_id",
        "source",
        "predicted_rating",
        "category",
        *MEASURES,
    )


def recommend_blended(
    users: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    popularity: DataFrame,
    alpha: float = ALPHA,
    top_k: int = TOP_K,
) -> DataFrame:
    """Re-rank the model's top ``3 * top_k`` products by a blend of rating and popularity.

    Products outside that candidate set are excluded regardless of popularity. Cold users get
    `cold_start_blend`.
    """
    if not 0 <= alpha <= 1:
        raise ValueError(f"alpha must lie between 0 and 1, got {alpha}")
    warm, cold = split_warm_and_cold_users(users, ratings, model)
    candidates = model.top_products(warm, CANDIDATES_PER_RESULT * top_k).drop("rank")
    scored = with_pop_score(candidates, popularity).withColumn(
        "blended_score", blend_score(alpha)
    )
    personalized = top_n(scored, top_k, blend_order(), per=["user_id"])
    popular = cold.select(
        "user_id", F.inline(as_array(cold_start_blend(popularity, top_k)))
    )
    return (
        personalized.withColumn("is_warm", F.lit(True))
        .unionByName(popular.withColumn("is_warm", F.lit(False)))
        .select(*BLENDED_RECOMMENDATIONS.columns)
    )


def cold_start_blend(popularity: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return cold-start recommendations: the most popular products, scored by popularity only."""
    return to_cold_start_recommendations(
        most_popular(popularity_scores(popularity), top_k)
    )


def recommend_with_category_prior(
    users: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    popularity: DataFrame,
    alpha: float = ALPHA,
    category_weight: float = CATEGORY_WEIGHT,
    top_k: int = TOP_K,
) -> DataFrame:
    """Rank by the blended score plus a weighted category prior, for warm users only.

    The prior is the category's share of all views. A product listed under several categories is
    deduplicated to its highest-scoring one.
    """
    categories = popularity.groupBy("category").agg(
        F.sum("views").alias("category_views")
    )
    view_share = F.try_divide("category_views", popularity.agg(F.sum("views")).scalar())
    priors = join_skewed(
        popularity_scores(popularity), categories, "category", "left"
    ).select("product_id", "category", "pop_score", view_share.alias("category_prior"))
    warm = route_users(users, ratings, model).filter("is_warm").select("user_id")
    scored = (
        model.top_products(warm, CANDIDATES_PER_RESULT * top_k)
        .drop("rank")
        .join(priors, "product_id", "left")
        .fillna(0.0, ["pop_score", "category_prior"])
        .withColumn(
            "score", blend_score(alpha) + category_weight * F.col("category_prior")
        )
        .repartition("user_id")
    )
    deduped = top_n(
        scored, 1, [F.desc("score"), "category"], per=["user_id", "product_id"]
    )
    return top_n(
        deduped.drop("rank"), top_k, [F.desc("score"), "product_id"], per=["user_id"]
    ).select(
        "user_id",
        "rank",
        "product_id",
        "category",
        "predicted_rating",
        "pop_score",
        "category_prior",
        "score",
    )


def recommend_available_unbought(
    users: DataFrame,
    model: FactorModel,
    events: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Recommend the model's top ``k`` active products that each user has never purchased."""
    users = distinct_ids(users, "user_id")
    purchases = join_skewed(
        events.filter(is_event_type(PURCHASE)), users, "user_id", "left_semi"
    )
    active_products = distinct_ids(products.filter("is_active"), "product_id")
    return model.top_products(users, k, among=active_products, excluded=purchases)


def with_pop_score(candidates: DataFrame, popularity: DataFrame) -> DataFrame:
    """Left join ``category`` and ``pop_score`` onto candidates, defaulting the score to zero.

    A candidate is repeated for each popularity row of its product.
    """
    scores = popularity_scores(popularity).select("product_id", "category", "pop_score")
    return candidates.join(scores, "product_id", "left").fillna(0.0, ["pop_score"])


def to_cold_start_recommendations(
    ranked_scores: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project ranked popularity rows to the blended schema, with a predicted rating of zero."""
    return ranked_scores.selectExpr(
        *extra_columns,
        "rank",
        "product_id",
        "category",
        "0D AS predicted_rating",
        "pop_score",
        "pop_score AS blended_score",
    )


def blend_score(alpha: float | Column) -> Column:
    return alpha * F.col("predicted_rating") + (1 - alpha) * F.col("pop_score")


def blend_order() -> list[Column]:
    return [F.desc("blended_score"), F.asc("product_id"), F.asc("category")]


def split_warm_and_cold_users(
    users: DataFrame, ratings: DataFrame, model: FactorModel
) -> tuple[DataFrame, DataFrame]:
    routes = materialize(
        route_users(users, ratings, model).select("user_id", "is_warm")
    )
    return routes.filter("is_warm").select("user_id"), routes.filter(
        "NOT is_warm"
    ).select("user_id")
