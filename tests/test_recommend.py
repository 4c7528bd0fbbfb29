from decimal import Decimal

import pytest

from shelfwise.functions import vectors
from shelfwise.operators import recommend, requests, similar
from shelfwise.operators.factor_model import FactorModel
from shelfwise.plans import serving
from shelfwise.sources import schemas
from tests.helpers import assert_same_rows, make_event, events, make_df, rows

POPULARITY_SCHEMA = schemas.PRODUCT_POPULARITY.ddl.removesuffix(", partition_date date")


@pytest.fixture(scope="module")
def model(spark):
    user_factors = [("warm", [1.0, 0.25]), ("idle", [1.0, 0.0])]
    product_factors = [
        ("tea", [1.0, 0.0]),
        ("jam", [1.0, 1.0]),
        ("pie", [1.0, 0.5]),
        ("oil", [1.25, 0.0]),
    ]
    return FactorModel(
        make_df(spark, "user_id string, embedding array<double>", user_factors),
        make_df(spark, "product_id string, embedding array<double>", product_factors),
        size=2,
    )


@pytest.fixture(scope="module")
def popularity(spark):
    return make_df(
        spark,
        POPULARITY_SCHEMA,
        [
            ("tea", "drink", 4, 1, Decimal(0)),
            ("pie", "sweet", 2, 0, Decimal(0)),
            (None, None, 1, 0, Decimal(0)),
            ("jam", "sweet", 0, 1, None),
        ],
    )


@pytest.fixture(scope="module")
def inputs(spark, model, popularity):
    return model, users(spark, "warm", "warm", "unmodelled"), popularity


def users(spark, *user_ids):
    return make_df(spark, "user_id string", [(user_id,) for user_id in user_ids])


def collect_recommendations(df, key_column="user_id") -> dict:
    recommendations = {}
    for key, _, product_id in rows(df, key_column, "rank", "product_id"):
        recommendations.setdefault(key, []).append(product_id)
    return recommendations


def test_users_missing_ratings_or_embedding_fall_back_to_popularity(spark, inputs):
    users_df = users(spark, "warm", "warm", "idle", "unmodelled", "", None)
    popular = ["tea", "pie", None, "jam"]
    assert collect_recommendations(
        recommend.recommend_with_fallback(users_df, *inputs)
    ) == {
        "warm": ["jam", "oil", "pie", "tea"],
        "idle": popular,
        "unmodelled": popular,
        "": popular,
    }


def test_model_scores_full_catalogue_for_known_user(spark, model):
    scored_df = model.top_products(users(spark, "idle", "new"), k=5000).drop("user_id")
    assert rows(scored_df) == [
        (1, "oil", 1.25),
        (2, "jam", 1),
        (3, "pie", 1),
        (4, "tea", 1),
    ]


def test_blended_score_combines_rating_and_popularity(spark, inputs):
    result_df = recommend.recommend_blended(users(spark, "warm"), *inputs)
    assert_same_rows(
        rows(result_df.drop("user_id")),
        [
            (1, True, "tea", 1.0, 1.0, 1.0),
            (2, True, "pie", 1.125, 0.5, 0.9375),
            (3, True, "jam", 1.25, 0.0, 0.875),
            (4, True, "oil", 1.25, 0.0, 0.875),
        ],
    )


def test_blending_is_limited_to_model_candidates(spark, inputs):
    result_df = recommend.recommend_blended(
        users(spark, "warm", "new"), *inputs, top_k=1
    )
    assert collect_recommendations(result_df) == {"warm": ["pie"], "new": ["tea"]}


def test_purchased_and_inactive_products_are_excluded_before_top_k(spark, model):
    history_df = events(
        spark,
        make_event(None, "purchase", user_id="warm", product_id="jam"),
        make_event(None, "view", user_id="warm", product_id="pie"),
    )
    product_rows = [
        ("jam", True),
        ("oil", None),
        ("pie", False),
        ("pie", True),
        ("tea", True),
    ]
    products_df = make_df(spark, "product_id string, is_active boolean", product_rows)
    users_df = users(spark, "warm", "idle", "new")
    result_df = recommend.recommend_available_unbought(
        users_df, model, history_df, products_df, k=2
    )
    assert collect_recommendations(result_df) == {
        "warm": ["pie", "tea"],
        "idle": ["jam", "pie"],
    }


def test_requests_support_pagination_category_hints_and_validation(
    spark, warehouse, inputs
):
    max_long = 2**63 - 1
    params_by_id = {
        1: {"user_id": "warm", "top_k": 2, "page_offset": 1},
        2: {"user_id": "warm", "top_k": max_long, "alpha": 1.0},
        3: {"user_id": "warm", "top_k": 1, "page_offset": 3},
        4: {"category": "sweet"},
        5: {
            "user_id": "new",
            "category": "unheard of",
            "top_k": max_long,
            "page_offset": 2,
        },
        6: {"page_offset": max_long},
        7: {"top_k": 0},
        8: {"alpha": float("nan")},
        9: {"page_offset": -1},
        10: {"endpoint": "trending"},
    }
    records = [
        {"request_id": request_id, "endpoint": "recommend", **params}
        for request_id, params in params_by_id.items()
    ]
    table = serving.write_responses(
        warehouse, make_df(spark, schemas.RECOMMENDATION_REQUESTS, records), *inputs
    )
    assert collect_recommendations(table.read(), "request_id") == {
        1: ["pie", "jam"],
        2: ["jam", "oil", "pie", "tea"],
        4: ["pie", "jam"],
        5: [None, "jam"],
    }
    assert rows(warehouse.read(schemas.REJECTED_REQUESTS), "request_id", "reason") == [
        (7, "top_k_below_one"),
        (8, "alpha_out_of_range"),
        (9, "negative_page_offset"),
    ]


def test_browse_requests_return_paginated_results_per_endpoint(spark, popularity):
    pair_counts = [("tea", "jam", 2), ("tea", "pie", 5), (None, "tea", 9)]
    pairs_df = make_df(spark, schemas.CO_VISITATION, pair_counts)
    records = [
        {"request_id": 1, "endpoint": "similar", "product_id": "tea", "page_offset": 1},
        {"request_id": 2, "endpoint": "similar"},
        {"request_id": 3, "endpoint": "top_category", "category": "sweet"},
        {"request_id": 4, "endpoint": "trending", "top_k": 1},
    ]
    result_df = requests.answer_browse_requests(
        make_df(spark, schemas.RECOMMENDATION_REQUESTS, records),
        pairs_df,
        popularity,
        popularity,
    )
    assert collect_recommendations(result_df, "request_id") == {
        1: ["jam"],
        3: ["pie", "jam"],
        4: ["tea"],
    }


def test_similar_items_fallback_returns_k_items_when_seed_product_dominates_popularity(
    spark,
):
    seed_rows = [("tea", f"category-{i}", 9, 0, None) for i in range(8)]
    other_rows = [
        (None, None, 3, 0, None),
        ("jam", None, 2, 0, None),
        ("pie", None, 1, 0, None),
    ]
    result_df = similar.similar_items_with_fallback(
        make_df(spark, "product_id string", [("tea",), ("jam",), (None,)]),
        make_df(spark, schemas.CO_VISITATION, [("jam", "jam", 2), ("pie", "tea", 4)]),
        make_df(spark, POPULARITY_SCHEMA, seed_rows + other_rows),
        k=2,
    )
    assert rows(result_df) == [
        ("jam", 1, "jam", 2, "co_visitation"),
        ("tea", 1, None, 3, "popular"),
        ("tea", 2, "jam", 2, "popular"),
    ]


@pytest.mark.parametrize("size", [32, 33])
def test_dot_product_is_correct_for_short_and_long_vectors(spark, size):
    vectors_df = make_df(spark, "vector array<double>", [(list(range(size)),), (None,)])
    sum_of_squares = sum(x**2 for x in range(size))
    assert rows(vectors_df.select(vectors.dot("vector", "vector", size))) == [
        (None,),
        (sum_of_squares,),
    ]


def test_vector_size_mismatch_raises_instead_of_truncating(spark, model):
    pairs_df = make_df(spark, "user_id string, product_id string", [("warm", "tea")])
    with pytest.raises(Exception, match="expected vectors of 1 numbers"):
        FactorModel(model.users, model.products, size=1).predict(pairs_df).collect()
