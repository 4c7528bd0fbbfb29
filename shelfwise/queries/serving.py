"""Model-based and popularity-based recommendation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.defaults import ALPHA, TARGET_RECALL, TOP_K, TRENDING_DAYS
from shelfwise.operators import popularity, recommend, requests
from shelfwise.operators.co_visitation import co_visitation
from shelfwise.operators.dimensions import distinct_ids
from shelfwise.operators.factor_model import FactorModel, score_pairs
from shelfwise.plans import serving
from shelfwise.plans.training import load_exported_model
from shelfwise.queries import RUN_DATE
from shelfwise.queries.features import current_popularity, current_ratings
from shelfwise.sources.warehouse import Warehouse


def cold_start_list(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten most popular products as recommendations for cold-start users."""
    warehouse = Warehouse(spark, data_dir)
    popularity_df = popularity.product_popularity(
        warehouse.events(), warehouse.products(), run_date
    )
    return popularity.most_popular(popularity_df)


def trending_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten most popular products of the last two days."""
    warehouse = Warehouse(spark, data_dir)
    return popularity.trending(warehouse.events(), warehouse.products(), run_date)


def top_by_category(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten most popular products in each category."""
    warehouse = Warehouse(spark, data_dir)
    popularity_df = popularity.product_popularity(
        warehouse.events(), warehouse.products(), run_date
    )
    return popularity.top_by_category(popularity_df)


def route_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Route each known or requesting user to the model or the popularity fallback."""
    warehouse = Warehouse(spark, data_dir)
    users = (
        warehouse.users()
        .select("user_id")
        .union(warehouse.requests().select("user_id"))
    )
    return recommend.route_users(
        users, current_ratings(warehouse, run_date), load_exported_model(warehouse)
    )


def score_user_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return predicted and observed ratings for each recent user-product pair."""
    warehouse = Warehouse(spark, data_dir)
    return score_pairs(
        load_exported_model(warehouse), current_ratings(warehouse, run_date)
    )


def recommend_mf(spark: SparkSession, data_dir: str, top_k: int = TOP_K) -> DataFrame:
    """Return the top-k products for each requesting user in the model, with no fallback."""
    warehouse = Warehouse(spark, data_dir)
    return load_exported_model(warehouse).top_products(
        distinct_ids(requesting_users(warehouse), "user_id"), top_k
    )


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return ten products per requesting user by predicted rating, falling back to popularity."""
    warehouse = Warehouse(spark, data_dir)
    return recommend.recommend_with_fallback(
        requesting_users(warehouse), *_serving_inputs(warehouse, run_date)
    )


def recommend_blended(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    alpha: float = ALPHA,
    top_k: int = TOP_K,
) -> DataFrame:
    """Rank products for each requesting user by a blend of predicted rating and popularity."""
    warehouse = Warehouse(spark, data_dir)
    inputs = _serving_inputs(warehouse, run_date)
    return recommend.recommend_blended(
        requesting_users(warehouse), *inputs, alpha, top_k
    )


def recommend_blended_cold(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, top_k: int = TOP_K
) -> DataFrame:
    """Return blended recommendations for an anonymous user, in the per-user output schema."""
    cold_start_recs = recommend.cold_start_blend(
        current_popularity(Warehouse(spark, data_dir), run_date), top_k
    )
    return cold_start_recs.select(
        F.lit(None).cast("string").alias("user_id"), "*"
    ).drop("category")


def recommend_category_prior(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return blended recommendations for warm requesting users, boosted by category view share."""
    warehouse = Warehouse(spark, data_dir)
    return recommend.recommend_with_category_prior(
        requesting_users(warehouse), *_serving_inputs(warehouse, run_date)
    )


def recommend_available_unbought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top active products that each requesting user has not purchased."""
    warehouse = Warehouse(spark, data_dir)
    return recommend.recommend_available_unbought(
        requesting_users(warehouse),
        load_exported_model(warehouse),
        warehouse.events(),
        warehouse.products(),
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store the exact top ten products for every user in the model."""
    model = load_exported_model(Warehouse(spark, data_dir))
    return serving.write_user_recommendations(Warehouse.scratch(spark), model).read()


def approx_recommend_all_users(
    spark: SparkSession, data_dir: str, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the approximate top ten products per user by scoring a pruned candidate set."""
    return load_exported_model(Warehouse(spark, data_dir)).top_products(recall=recall)


def recommendation_responses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Serve each recommend request using its page size, blend weight, offset and category hint."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    return serving.write_responses(
        target, source.requests(), *_serving_inputs(source, run_date)
    ).read()


def browse_responses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return paginated results for each similar, trending and top-category request."""
    warehouse = Warehouse(spark, data_dir)
    events = warehouse.events()
    products = warehouse.products()
    return requests.answer_browse_requests(
        warehouse.requests(),
        co_visitation(events, run_date),
        popularity.product_popularity(events, products, run_date),
        popularity.product_popularity(events, products, run_date, TRENDING_DAYS),
    )


def requesting_users(warehouse: Warehouse) -> DataFrame:
    """Return the user id of each request to the recommend endpoint."""
    return requests.filter_by_endpoint(warehouse.requests(), requests.RECOMMEND).select(
        "user_id"
    )


def _serving_inputs(
    warehouse: Warehouse, run_date: date
) -> tuple[FactorModel, DataFrame, DataFrame]:
    """Return the model, the ratings used to identify warm users, and product popularity."""
    return (
        load_exported_model(warehouse),
        current_ratings(warehouse, run_date),
        current_popularity(warehouse, run_date),
    )
