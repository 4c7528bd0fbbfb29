"""Write the serving tables that a storefront reads recommendations from.

A clustered write scans its input twice, once to compute the key ranges. Recommendations are
expensive to compute, so they are checkpointed first.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import ALPHA, CANDIDATES_PER_RESULT, TOP_K, TRENDING_DAYS
from shelfwise.operators import requests as calls
from shelfwise.operators import reranking
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.popularity import most_popular, product_popularity
from shelfwise.operators.ranking import as_array
from shelfwise.operators.recommend import recommend_blended, split_warm_and_cold_users
from shelfwise.operators.similar import similar_items_with_fallback
from shelfwise.plans.feature_tables import FeatureTables
from shelfwise.plans.refresh import RATINGS_VIEW
from shelfwise.plans.training import load_exported_model, load_ranker
from shelfwise.sources import schemas
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.scratch import materialize, store
from shelfwise.sources.tables import Table, replace_atomically
from shelfwise.sources.warehouse import Warehouse


def write_user_recommendations(
    warehouse: Warehouse,
    model: FactorModel,
    k: int = TOP_K,
    recall: float | None = None,
) -> Table:
    """Overwrite ``user_recommendations`` with the top ``k`` products for each user in the model."""
    recs = model.top_products(k=k, recall=recall)
    return warehouse.table(schemas.USER_RECOMMENDATIONS).replace(materialize(recs))


def write_blended_recommendations(
    warehouse: Warehouse,
    users: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    popularity: DataFrame,
    alpha: float = ALPHA,
    top_k: int = TOP_K,
) -> Table:
    """Replace ``blended_recommendations`` with a list for each of ``users``, warm or cold."""
    recs = recommend_blended(users, model, ratings, popularity, alpha, top_k)
    return warehouse.table(schemas.BLENDED_RECOMMENDATIONS).replace(materialize(recs))


def write_similar_products(
    warehouse: Warehouse,
    products: DataFrame,
    co_visitation: DataFrame,
    popularity: DataFrame,
    k: int = TOP_K,
) -> Table:
    """Overwrite ``similar_products`` with recommendations for every product in the catalogue."""
    recs = similar_items_with_fallback(products, co_visitation, popularity, k)
    return warehouse.table(schemas.SIMILAR_PRODUCTS).replace(materialize(recs))


def write_responses(
    warehouse: Warehouse,
    requests: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    popularity: DataFrame,
) -> Table:
    """Write responses to ``recommend`` requests and quarantine invalid requests with a reason."""
    requests = calls.filter_by_endpoint(requests, calls.RECOMMEND)
    warehouse.table(schemas.REJECTED_REQUESTS).replace(calls.invalid_requests(requests))
    responses = calls.answer_recommend_requests(requests, model, ratings, popularity)
    return warehouse.table(schemas.RESPONSES).replace(responses)


def respond(warehouse: Warehouse, requests: DataFrame, model: FactorModel) -> Table:
    """Write ``responses`` for all four endpoints, using the stored features and ratings view.

    Invalid requests go to ``rejected_requests``. Every request is appended to ``request_log``
    with the branch that handled it.
    """
    tables = FeatureTables(warehouse)
    run_date, _ = tables.window(schemas.PRODUCT_POPULARITY)
    popularity = store(tables.read(schemas.PRODUCT_POPULARITY))
    trending = product_popularity(
        warehouse.events(), warehouse.products(), run_date, TRENDING_DAYS
    )
    ratings = warehouse.view(RATINGS_VIEW)
    co_visitation = tables.read(schemas.CO_VISITATION)
    tasks = (
        lambda: calls.answer_recommend_requests(
            requests, model, ratings, popularity
        ).selectExpr("*", f"'{calls.RECOMMEND}' AS endpoint", "blended_score AS score"),
        lambda: calls.answer_browse_requests(
            requests, co_visitation, popularity, trending
        ),
    )
    recommend_responses, browse_responses = run_concurrently(
        warehouse.spark, lambda task: task(), tasks
    )
    responses_table, rejected_table = map(
        warehouse.table, (schemas.ALL_RESPONSES, schemas.REJECTED_REQUESTS)
    )
    responses = recommend_responses.unionByName(
        browse_responses, allowMissingColumns=True
    ).select(responses_table.spec.columns)
    replace_atomically(
        {responses_table: responses, rejected_table: calls.invalid_requests(requests)}
    )
    _log_requests(warehouse, requests, responses_table.read(), rejected_table.read())
    return responses_table


def _log_requests(
    warehouse: Warehouse, requests: DataFrame, responses: DataFrame, rejected: DataFrame
) -> None:
    response_stats = responses.groupBy("request_id").agg(
        F.max("source").alias("source"), F.count("*").alias("results")
    )
    log_table = warehouse.table(schemas.REQUEST_LOG).ensure()
    entries = (
        requests.join(response_stats, "request_id", "left")
        .join(rejected.select("request_id", "reason"), "request_id", "left")
        .withColumn(
            "branch",
            F.expr("if(reason IS NULL, coalesce(source, endpoint), 'rejected')"),
        )
        .fillna(0, ["results"])
    )
    log_table.append_once(entries.select(*log_table.spec.columns), uuid4().hex)


def write_ranked_recommendations(
    warehouse: Warehouse,
    users: DataFrame,
    run_date: date,
    source: Warehouse | None = None,
    k: int = TOP_K,
) -> Table:
    """Replace ``ranked_recommendations`` by two-stage lists, from the stored vectors and ranker.

    Warm ``users`` get the ranker's best ``k`` of the model's candidates, and the others the most
    popular products. Events and dimensions come from ``source``, by default the same warehouse.
    """
    source = source or warehouse
    model = load_exported_model(warehouse)
    warm_users, cold_users = split_warm_and_cold_users(
        users, warehouse.view(RATINGS_VIEW), model
    )
    popular = most_popular(FeatureTables(warehouse).read(schemas.PRODUCT_POPULARITY), k)
    recs = cold_users.select("user_id", F.inline(as_array(popular))).selectExpr(
        "user_id",
        "rank",
        "'popular' AS source",
        "product_id",
        "double(NULL) AS predicted_rating",
        "double(NULL) AS score",
    )
    candidates = store(model.top_products(warm_users, CANDIDATES_PER_RESULT * k))
    if not candidates.isEmpty():
        candidate_features = reranking.with_features(
            candidates, source.events(), source.users(), source.products(), run_date
        )
        folded_in = warehouse.read(schemas.FOLDED_IN_USERS).withColumn(
            "source", F.lit("folded_in")
        )
        ranked = reranking.rerank(load_ranker(warehouse), candidate_features, k)
        personalized_recs = ranked.join(folded_in, "user_id", "left").fillna(
            "model", ["source"]
        )
        recs = recs.unionByName(personalized_recs)
    return warehouse.table(schemas.RANKED_RECOMMENDATIONS).replace(store(recs))
