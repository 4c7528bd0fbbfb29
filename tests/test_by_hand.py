"""Check query results on a ten-event dataset against hand-computed expected values."""

import hashlib
import math
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfwise.operators import attribution, evaluation
from shelfwise.plans.training import load_exported_model
from shelfwise.queries.catalog import find_queries
from shelfwise.sources import schemas
from shelfwise.sources.warehouse import Warehouse
from tests.helpers import (
    RUN_DATE,
    make_arrow_table,
    assert_same_rows,
    at,
    make_event,
    events,
    sort_rows,
    rows,
)

JANUARY_SESSION = {
    "user_id": "ann",
    "session_id": "s0",
    "source": "web",
    "product_id": "oil",
}
ANN_SESSION = {
    "user_id": "ann",
    "session_id": "s1",
    "source": "web",
    "attributes": '{"device": "phone"}',
}
BOB_SESSION = {"user_id": "bob", "session_id": "s2", "source": "app"}
ORDER_DEFAULTS = {
    "order_date": date(2026, 3, 10),
    "currency": "EUR",
    "status": "completed",
}
TABLES = [
    (
        schemas.FACT_EVENTS,
        [
            *(
                make_event(f"2026-01-05 08:0{minute}", **JANUARY_SESSION)
                for minute in range(3)
            ),
            make_event(
                "2026-03-10 10:00", event_id="a", product_id="tea", **ANN_SESSION
            ),
            make_event(
                "2026-03-10 10:01", event_id="b", product_id="jam", **ANN_SESSION
            ),
            make_event(
                "2026-03-10 10:02",
                "purchase",
                product_id="jam",
                price="2.5",
                quantity=2,
                **ANN_SESSION,
            ),
            make_event(
                "2026-03-30 09:00", event_id="c", product_id="tea", **BOB_SESSION
            ),
            make_event(
                "2026-03-30 09:01",
                "add_to_cart",
                event_id="c",
                product_id="jam",
                **BOB_SESSION,
            ),
            make_event("2026-03-30 09:02", "VIEW", product_id="pie", **BOB_SESSION),
            make_event(
                "2026-04-02 00:00",
                product_id="tea",
                source="app",
                event_date=date(2026, 4, 1),
            ),
        ],
    ),
    (
        schemas.DIM_PRODUCTS,
        [
            {"product_id": "tea", "category": "drink", "brand": "Leaf"},
            {"product_id": "jam", "category": "sweet"},
            {"product_id": "jam", "brand": "Jar"},
        ],
    ),
    (
        schemas.DIM_USERS,
        [
            {"user_id": "ann", "country": "DE", "device_type": "phone"},
            {"user_id": "ann", "country": "AT"},
        ],
    ),
    (
        schemas.FACT_ORDERS,
        [
            *[
                {
                    **ORDER_DEFAULTS,
                    "order_id": "o1",
                    "user_id": "ann",
                    "order_total": Decimal(8),
                }
            ]
            * 2,
            {
                **ORDER_DEFAULTS,
                "order_id": "o2",
                "user_id": "ann",
                "order_total": Decimal(3),
            },
            {**ORDER_DEFAULTS, "order_id": "o2", "status": "refunded"},
        ],
    ),
    (
        schemas.FACT_ORDER_ITEMS,
        [
            ("o1", "jam", 2, Decimal("2.5"), "EUR"),
            *[("o1", "pie", 1, Decimal("1.5"), "EUR")] * 2,
            ("o2", "tea", 1, Decimal(3), "EUR"),
        ],
    ),
    (
        schemas.USER_EMBEDDINGS,
        [("ann", [1, 0] + [0] * 30, None), ("bob", [0, 1] + [0] * 30, None)],
    ),
    (
        schemas.PRODUCT_EMBEDDINGS,
        [("tea", [1, 2] * 16, None), ("jam", [2, 1] * 16, None)],
    ),
    (
        schemas.RECOMMENDATION_REQUESTS,
        [{"request_id": 1, "endpoint": "recommend", "user_id": "ann"}],
    ),
]


def split(user_id: str, product_id: str, rating: float) -> tuple:
    bucket = (
        int(hashlib.md5(f"{user_id}|{product_id}".encode()).hexdigest()[:8], 16) % 10
    )
    return user_id, product_id, rating, bucket, "holdout" if bucket < 2 else "train"


EXPECTED_RESULTS = {
    "user_features": [
        ("ann", 3, 2, 0, 1, 1, 2, 5, at("2026-03-10 10:02"), 21, "AT", "phone"),
        ("bob", 3, 1, 1, 0, 1, 3, 0, at("2026-03-30 09:02"), 1, None, None),
    ],
    "product_features": [
        ("jam", 3, 1, 1, 1, 2, 5, 1.0, "sweet", "Jar"),
        ("pie", 1, 0, 0, 0, 1, 0, None, None, None),
        ("tea", 3, 3, 0, 0, 2, 0, 0.0, "drink", "Leaf"),
    ],
    "co_visitation_90d": [("oil", "oil", 3), ("tea", "jam", 3)],
    "trending_products": [
        (1, "tea", "drink", 2, 0, 0),
        (2, "jam", None, 0, 0, 0),
        (3, "jam", "sweet", 0, 0, 0),
        (4, "pie", None, 0, 0, 0),
    ],
    "holdout_split": [
        *(
            split("ann", *product_rating)
            for product_rating in [("tea", 1.0), ("jam", 1.0), ("jam", 3.0)]
        ),
        *(
            split("bob", *product_rating)
            for product_rating in [("tea", 1.0), ("jam", 1.5), ("pie", 1.0)]
        ),
    ],
    "score_user_products": [
        ("ann", "jam", 2, 2.0, 2.0),
        ("ann", "tea", 1, 1.0, 1.0),
        ("bob", "jam", 1, 1.5, 1.0),
        ("bob", "pie", 1, 1.0, None),
        ("bob", "tea", 1, 1.0, 2.0),
    ],
    # The single jam view joins to both of its dim_products rows, giving five views in total.
    "recommend_category_prior": [
        ("ann", 1, "jam", "sweet", 2.0, 1 / 3, 0.2, 1.4 + 0.1 + 0.02),
        ("ann", 2, "tea", "drink", 1.0, 1.0, 0.6, 0.7 + 0.3 + 0.06),
    ],
    "blend_alpha_sweep": [
        (alpha, 1, 2, 2 / 3, 2) for alpha in (0.0, 0.3, 0.5, 0.7, 0.9, 1.0)
    ],
    "evaluate_similar_items": [(date(2026, 3, 30), 2, 1, 0.5, 0.5)],
    "stored_model_drift": [
        (date(2026, 3, 10), 3, 3, 0, 0, math.sqrt(2 / 3), 2 / 3),
        (date(2026, 3, 30), 3, 2, 0, 1, math.sqrt(1.25 / 2), 0.75),
    ],
    "traffic_by_channel": [
        (0, None, None, None, 7, 1, 2, 2),
        *((depth, "app", None, None, 4, 0, 1, 1) for depth in (1, 2, 3)),
        (1, "web", None, None, 3, 1, 1, 1),
        *((depth, "web", "phone", None, 3, 1, 1, 1) for depth in (2, 3)),
    ],
    "weekly_retention": [
        (date(2026, 1, 5), 0, 1, 1, 1.0),
        (date(2026, 1, 5), 9, 1, 1, 1.0),
        (date(2026, 3, 30), 0, 1, 1, 1.0),
    ],
    "daily_order_revenue": [
        (date(2026, 3, 10), "EUR", "completed", None, 2, 1, 11, 8),
        (date(2026, 3, 10), "EUR", "refunded", None, 1, 0, None, None),
    ],
    "category_revenue_by_country": [
        ("AT", None, "EUR", 1, 2, 3),
        ("AT", "sweet", "EUR", 1, 2, 5),
    ],
    "dq_daily_counts": [
        (date(2026, 1, 5), 3, 0, 0),
        (date(2026, 3, 10), 3, 2, 0),
        (date(2026, 3, 30), 3, 1, 0),
        (date(2026, 4, 1), 1, 0, 1),
        *((date(2026, 3, day), 0, 0, 0) for day in range(1, 32) if day not in (10, 30)),
    ],
    "dq_null_rates": [
        ("dim_products", "product_id", 3, 0, 0.0),
        ("dim_users", "user_id", 2, 0, 0.0),
        ("fact_events", "event_id", 10, 6, 0.6),
        ("fact_events", "product_id", 10, 0, 0.0),
        ("fact_events", "session_id", 10, 1, 0.1),
        ("fact_events", "user_id", 10, 1, 0.1),
        ("fact_order_items", "order_id", 4, 0, 0.0),
        ("fact_order_items", "product_id", 4, 0, 0.0),
        ("fact_orders", "order_id", 4, 0, 0.0),
        ("fact_orders", "user_id", 4, 1, 0.25),
    ],
    "dq_event_types": [
        ("VIEW", 1, 0.1, False),
        ("add_to_cart", 1, 0.1, True),
        ("purchase", 1, 0.1, True),
        ("view", 7, 0.7, True),
    ],
    "dq_recency": [
        ("app", 4, at("2026-04-02"), at("2026-03-30 09:02"), 37 * 3600 - 120, 1, 0),
        (
            "web",
            6,
            at("2026-03-10 10:02"),
            at("2026-03-10 10:02"),
            516 * 3600 - 120,
            0,
            0,
        ),
    ],
}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("small_shop")
    for spec, records in TABLES:
        pq.write_table(
            make_arrow_table(spec, records), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


def make_interaction_events(spark, *pairs: str):
    return events(
        spark,
        *(
            make_event(user_id=user, product_id=product)
            for user, product in map(str.split, pairs)
        ),
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, small_shop, name):
    assert_same_rows(
        rows(find_queries()[name](spark, small_shop)), sort_rows(EXPECTED_RESULTS[name])
    )


def test_popularity_baseline_recommends_most_viewed_products_to_all_users(spark):
    train_df = make_interaction_events(spark, "ann tea", "bob tea", "ann jam")
    holdout_df = make_interaction_events(
        spark, "eve tea", "eve tea", "eve pie", "bob jam"
    )
    result_df = evaluation.popularity_baseline(train_df, holdout_df, sizes=[1, 5])
    assert_same_rows(rows(result_df), [(1, 2, 1, 0.5, 0.25), (5, 2, 2, 0.2, 0.75)])


def test_blend_weight_trades_off_popularity_and_model_score(spark, small_shop):
    model = load_exported_model(Warehouse(spark, small_shop))
    sweep_df = evaluation.blend_sweep(
        model,
        make_interaction_events(spark, "bob tea"),
        make_interaction_events(spark, "ann jam"),
        [0.4, 0.6],
        1,
    )
    assert rows(sweep_df) == [(0.4, 1, 0, 0.0, 1), (0.6, 1, 1, 1.0, 1)]


def test_attribution_window_includes_both_bounds(spark):
    session_starts = [
        ("02-18 11:59:59.999999", "early"),
        ("02-18 12:00", "mail"),
        ("03-01 12:00", "mail"),
        ("03-20 12:00", "web"),
        ("03-20 12:00", None),
        ("03-20 12:00:00.000001", "late"),
    ]
    visits = (
        make_event(f"2026-{time}", user_id="ann", session_id=time, source=source)
        for time, source in session_starts
    )
    purchases = (
        make_event(kind="purchase", user_id=user, price="8") for user in ("ann", None)
    )
    result_df = attribution.purchase_attribution(
        events(spark, *visits, *purchases), RUN_DATE
    )
    assert rows(result_df.drop("currency")) == [
        (False, None, 1, 1, 1.0, 8, 8, 8.0),
        (True, None, 0, 1, 0.25, 0, 8, 2.0),
        (True, "mail", 1, 0, 0.5, 8, 0, 4.0),
        (True, "web", 0, 0, 0.25, 0, 0, 2.0),
    ]
