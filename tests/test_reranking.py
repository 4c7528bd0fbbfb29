from datetime import date

import pytest

from shelfwise.operators import reranking
from shelfwise.plans import training
from shelfwise.sources import schemas
from tests.helpers import assert_same_rows, make_event, events, make_df, rows

CUTOFF = date(2026, 3, 24)
CANDIDATE_SCHEMA = "user_id string, product_id string, predicted_rating double"
USERS = ["ann", "bob", "eve", ""]


@pytest.fixture
def shop(spark, warehouse):
    """Return a warehouse with duplicate and missing dimension rows and one "tea" view per user."""
    product_rows = [
        {"product_id": "tea", "category": category} for category in ("hot", "dry", None)
    ]
    warehouse.table(schemas.DIM_PRODUCTS).create(
        make_df(spark, schemas.DIM_PRODUCTS, product_rows)
    )
    warehouse.table(schemas.DIM_USERS).create()
    warehouse.table(schemas.FACT_EVENTS).create(
        make_visit_events(spark, "2026-03-10", "tea")
    )
    return warehouse


def make_visit_events(spark, day: str, product_id: str):
    return events(
        spark,
        *(make_event(day, user_id=user_id, product_id=product_id) for user_id in USERS),
    )


def rank_with_stored_ranker(warehouse) -> list[tuple]:
    pairs = [
        (user_id, product_id, 1.0) for user_id in USERS for product_id in ("jam", "tea")
    ]
    candidates_df = make_df(warehouse.spark, CANDIDATE_SCHEMA, pairs)
    training.train_ranker(warehouse, warehouse, candidates_df, CUTOFF)
    ranker = training.load_ranker(warehouse)
    inputs = (warehouse.events(), warehouse.users(), warehouse.products())
    ranked_df = reranking.rerank(
        ranker, reranking.with_features(candidates_df, *inputs, CUTOFF), k=2
    )
    return rows(ranked_df, "rank", "product_id", "user_id", "score")


def test_ranker_learns_repeat_engagement_and_ignores_events_after_cutoff(spark, shop):
    table = shop.table(schemas.FACT_EVENTS).append(
        make_visit_events(spark, "2026-03-24", "tea")
    )
    ranked = rank_with_stored_ranker(shop)
    assert [row[:2] for row in ranked] == [(1, "tea")] * 4 + [(2, "jam")] * 4

    table.append(make_visit_events(spark, "2026-03-25", "jam"))
    assert_same_rows(rank_with_stored_ranker(shop), ranked)


def test_all_candidates_score_zero_without_engagement(shop):
    assert {score for *_, score in rank_with_stored_ranker(shop)} == {0}


def test_features_use_full_event_history(spark, shop):
    candidates_df = make_df(
        spark, CANDIDATE_SCHEMA, [("ann", "jam", 1.0), ("ann", "pie", 1.0)]
    )
    inputs = (
        make_visit_events(spark, "2019-01-01", "jam"),
        shop.users(),
        shop.products(),
    )
    features_df = reranking.with_features(candidates_df, *inputs, CUTOFF)
    assert rows(features_df, "product_id", "met_before") == [("jam", 1), ("pie", 0)]


def test_with_features_preserves_labels_and_adds_category_share(spark, shop):
    categories = {"tea": "hot", "soup": "hot", "jam": "sweet", "pie": None}
    product_rows = [
        {"product_id": product_id, "category": category}
        for product_id, category in categories.items()
    ]
    viewed_ids = ("tea", "tea", "pie", "unlisted")
    history_df = events(
        spark,
        *(
            make_event("2026-03-10", user_id="ann", product_id=product_id)
            for product_id in viewed_ids
        ),
    )
    pairs = [("ann", product_id, 1.0, product_id == "jam") for product_id in categories]
    candidates_df = make_df(
        spark,
        f"{CANDIDATE_SCHEMA}, engaged boolean",
        [*pairs, ("bob", "tea", 1.0, True)],
    )
    inputs = (
        history_df,
        shop.users(),
        make_df(spark, schemas.DIM_PRODUCTS, product_rows),
    )
    features_df = reranking.with_features(candidates_df, *inputs, CUTOFF)
    assert rows(features_df, "user_id", "product_id", "engaged", "category_share") == [
        ("ann", "jam", True, 0),
        ("ann", "pie", False, 0),
        ("ann", "soup", False, 0.5),
        ("ann", "tea", False, 0.5),
        ("bob", "tea", True, 0),
    ]
