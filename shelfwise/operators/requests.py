"""Batch processing of recommendation service requests.

Each request specifies its own page size, blend weight and offset. Sizes and offsets are not capped:
each ranking is computed to the maximum depth requested for it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import ALPHA, CANDIDATES_PER_RESULT, TOP_K
from shelfwise.functions.keys import join_null_safe, join_skewed
from shelfwise.operators.dimensions import distinct_ids
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.popularity import popularity_order, popularity_scores
from shelfwise.operators.ranking import Order, top_n_by_group_limit
from shelfwise.operators.recommend import (
    to_cold_start_recommendations,
    blend_score,
    blend_order,
    route_users,
    with_pop_score,
)
from shelfwise.sources.schemas import RESPONSES
from shelfwise.sources.scratch import materialize, store

RECOMMEND = "recommend"
SIMILAR = "similar"
TRENDING = "trending"
TOP_CATEGORY = "top_category"
ENDPOINTS = (RECOMMEND, SIMILAR, TRENDING, TOP_CATEGORY)

# Ranks are 32-bit integers, so larger page sizes and offsets can safely be clamped to this value.
MAX_RANK = 2**31 - 1

_REJECTION_REASON_SQL = f"""
    CASE WHEN top_k < 1 THEN 'top_k_below_one'
         WHEN NOT alpha BETWEEN 0 AND 1 THEN 'alpha_out_of_range'
         WHEN page_offset < 0 THEN 'negative_page_offset'
         WHEN endpoint NOT IN {ENDPOINTS} THEN 'unknown_endpoint'
    END"""


def filter_by_endpoint(requests: DataFrame, *endpoints: str) -> DataFrame:
    return requests.filter(F.col("endpoint").isin(*endpoints))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return requests with an out-of-range parameter or unknown endpoint, adding a ``reason``."""
    return requests.withColumn("reason", F.expr(_REJECTION_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests that pass validation, filling missing parameters with defaults."""
    return requests.filter(F.expr(_REJECTION_REASON_SQL).isNull()).withColumns(
        {
            "top_k": F.expr(f"least(coalesce(top_k, {TOP_K}), {MAX_RANK})"),
            "alpha": F.coalesce("alpha", F.lit(ALPHA)),
            "page_offset": F.expr(f"least(coalesce(page_offset, 0), {MAX_RANK})"),
        }
    )


def answer_recommend_requests(
    requests: DataFrame, model: FactorModel, ratings: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return one page of blended or popular products for each valid ``recommend`` request."""
    validated = valid_requests(filter_by_endpoint(requests, RECOMMEND))
    routes = route_users(validated, ratings, model).select("user_id", "is_warm")
    validated = materialize(
        join_skewed(validated, routes, "user_id", "left").select(
            "request_id",
            "user_id",
            "category",
            "top_k",
            "alpha",
            "page_offset",
            "is_warm",
        )
    )
    warm = _blended_pages(
        validated.filter("is_warm").drop("category"), model, popularity
    )
    cold = _popular_pages(validated.filter("is_warm IS NOT TRUE"), popularity)
    return warm.select(*RESPONSES.columns).unionByName(cold.select(*RESPONSES.columns))


def answer_browse_requests(
    requests: DataFrame,
    co_visitation: DataFrame,
    popularity: DataFrame,
    recent: DataFrame,
) -> DataFrame:
    """Return one page for each valid ``similar``, ``top_category`` or ``trending`` request.

    ``recent`` is the popularity table for the trending window. ``score`` is the co-occurrence count
    for similar products and the view count otherwise. An unknown product or category gives no rows.
    """
    case_sql = f"CASE endpoint WHEN '{SIMILAR}' THEN product_id WHEN '{TOP_CATEGORY}' THEN category"
    validated = (
        valid_requests(filter_by_endpoint(requests, SIMILAR, TOP_CATEGORY, TRENDING))
        .selectExpr(
            "request_id",
            "endpoint",
            f"{case_sql} ELSE '' END AS subject",
            "top_k",
            "page_offset",
        )
        .filter("subject IS NOT NULL")
    )
    similar = co_visitation.selectExpr(
        f"'{SIMILAR}' AS endpoint",
        "product_a subject",
        "product_b product_id",
        "co_occurrences views",
    )
    by_category = popularity.selectExpr(
        f"'{TOP_CATEGORY}' AS endpoint", "category AS subject", "*"
    )
    trending = recent.selectExpr(f"'{TRENDING}' AS endpoint", "'' AS subject", "*")
    candidates = by_category.unionByName(trending).unionByName(
        similar, allowMissingColumns=True
    )
    pages = _paginate(
        validated, candidates, ["endpoint", "subject"], popularity_order()
    )
    return pages.selectExpr(
        "request_id", "endpoint", "rank", "product_id", "views AS score"
    )


def _blended_pages(
    requests: DataFrame, model: FactorModel, popularity: DataFrame
) -> DataFrame:
    """Paginate blended recommendations, ranking once per distinct (user_id, top_k, alpha) query.

    Candidates are bucketed into rank bands that double in width, and the band is part of the join
    key. Each query therefore matches at most twice the candidates it needs, regardless of how many
    were fetched for the user's other queries.
    """
    query_keys = ["user_id", "top_k", "alpha"]
    limits = requests.groupBy("user_id").agg(
        (CANDIDATES_PER_RESULT * F.max("top_k")).alias("fetch")
    )
    candidates = with_pop_score(model.top_products(limits, F.col("fetch")), popularity)
    banded = store(candidates.withColumn("band", F.expr("length(bin(rank))")))
    bands = F.expr(
        f"explode(sequence(1, length(bin({CANDIDATES_PER_RESULT} * top_k))))"
    )
    scored = (
        requests.select(*query_keys)
        .distinct()
        .withColumn("band", bands)
        .join(banded, ["user_id", "band"])
        .filter(f"rank <= {CANDIDATES_PER_RESULT} * top_k")
        .withColumn("blended_score", blend_score(F.col("alpha")))
        .drop("rank")
    )
    return _paginate(requests, scored, query_keys, blend_order()).withColumn(
        "source", F.lit("blended")
    )


def _popular_pages(requests: DataFrame, popularity: DataFrame) -> DataFrame:
    """Paginate popular products in the requested category, or overall if it is null or unknown."""
    exploded_scopes = F.expr("explode(array_distinct(array(NULL, category)))")
    scopes = distinct_ids(popularity, "category").withColumn("scope", F.col("category"))
    pages = _paginate(
        join_skewed(requests, scopes, "category", "left").drop("category"),
        popularity_scores(popularity).withColumn("scope", exploded_scopes),
        ["scope"],
        popularity_order(),
    )
    return to_cold_start_recommendations(
        pages, "request_id", "user_id", "'popular' AS source"
    )


def _paginate(
    requests: DataFrame, candidates: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Rank each group to its maximum requested depth, then join each request to its page's rows."""
    limit = F.expr(f"least(max(page_offset + top_k), {MAX_RANK}) AS depth")
    limits = store(requests.groupBy(*keys).agg(limit))
    requested_candidates = join_null_safe(candidates, limits, keys, "inner")
    ranked = store(
        top_n_by_group_limit(requested_candidates, "depth", limits, order, per=keys)
    )
    group_sizes = ranked.groupBy(*keys).agg(F.max("rank").alias("length"))
    page_ranks_sql = (
        "sequence(int(page_offset + 1), int(least(page_offset + top_k, length)))"
    )
    requested_ranks = (
        join_null_safe(requests, store(group_sizes), keys, "inner")
        .filter("page_offset < length")
        .withColumn("rank", F.explode(F.expr(page_ranks_sql)))
    )
    return join_null_safe(requested_ranks, ranked, [*keys, "rank"], "inner")
