from datetime import date
from decimal import Decimal, localcontext

import pytest

from shelfwise.functions import money
from shelfwise.operators import features, popularity, ratings
from shelfwise.plans import refresh
from shelfwise.sources import schemas
from shelfwise.sources.warehouse import Warehouse
from tests.helpers import (
    RUN_DATE,
    at,
    list_data_files,
    make_event,
    events,
    failed_write_of,
    make_df,
    get_physical_plan,
    rows,
)


@pytest.fixture(scope="module")
def traffic(spark):
    def make_row(user_id, product_id, event_type, event_ts, **fields):
        return make_event(
            event_ts, event_type, user_id=user_id, product_id=product_id, **fields
        )

    return events(
        spark,
        make_row("ann", "tea", "view", "2026-03-19 10:00", price="10"),
        make_row(
            "ann", "jam", "add_to_cart", "2026-03-19 10:10", price="20", quantity=2
        ),
        make_row("ann", "jam", "purchase", "2026-03-19 10:30", price="20", quantity=2),
        make_row("ann", "jam", "PURCHASE", "2026-03-19 10:31", price="20"),
        make_row("bob", "oil", "purchase", "2026-03-21 09:00", price=None),
        make_row(None, "tea", "view", "2026-03-21 09:01"),
        make_row("", "new", None, "2026-03-01 00:00"),
        make_row("old", "tea", "purchase", "2026-02-28 23:59:59", price="10"),
        make_row("eve", None, "view", "2031-01-01 00:00"),
        make_row("eve", "tea", "view", None),
    )


@pytest.fixture(scope="module")
def catalogue(spark):
    product_rows = [
        ("tea", "hot"),
        ("tea", "dry"),
        ("jam", "sweet"),
        ("jam", "sweet"),
        (None, "lost"),
    ]
    return make_df(spark, "product_id string, category string", product_rows)


def test_daily_activity_includes_cutoff_date_and_future_dates(traffic):
    assert rows(features.user_daily_activity(traffic, RUN_DATE)) == [
        (None, date(2026, 3, 21), 1, 1, 0, 0, 0),
        ("", date(2026, 3, 1), 1, 0, 0, 0, 0),
        ("ann", date(2026, 3, 19), 4, 1, 1, 1, 40),
        ("bob", date(2026, 3, 21), 1, 0, 0, 1, None),
        ("eve", date(2031, 1, 1), 1, 1, 0, 0, 0),
    ]


def test_interactions_rank_by_purchases_then_frequency(traffic):
    interactions_df = features.user_product_interactions(traffic, RUN_DATE)
    assert rows(
        features.top_products_per_user(interactions_df).filter("user_id = 'ann'")
    ) == [
        ("ann", 1, "jam", 3, 1, at("2026-03-19 10:31")),
        ("ann", 2, "tea", 1, 0, at("2026-03-19 10:00")),
    ]


def test_popularity_counts_each_event_once_per_matching_product_row(traffic, catalogue):
    ranked_df = popularity.most_popular(
        popularity.product_popularity(traffic, catalogue, RUN_DATE)
    )
    assert rows(ranked_df) == [
        (1, "tea", "dry", 2, 0, 0),
        (2, "tea", "hot", 2, 0, 0),
        (3, None, None, 1, 0, 0),
        (4, "jam", "sweet", 0, 2, 80),
        (5, "oil", None, 0, 1, None),
        (6, "new", None, 0, 0, 0),
    ]


def test_pop_score_is_null_when_nothing_was_viewed(traffic, catalogue):
    no_views_df = popularity.product_popularity(
        traffic.filter("user_id = 'bob'"), catalogue, RUN_DATE
    )
    assert rows(popularity.popularity_scores(no_views_df), "pop_score") == [(None,)]


def test_ratings_are_per_event_and_require_user_and_product_ids(traffic):
    assert rows(ratings.interactions_for_ml(traffic, RUN_DATE)) == [
        ("", "new", 1.0),
        ("ann", "jam", 1.0),
        ("ann", "jam", 1.5),
        ("ann", "jam", 3.0),
        ("ann", "tea", 1.0),
        ("bob", "oil", 3.0),
    ]


def test_multiply_money_preserves_precision_and_scale(spark):
    cases = [
        (Decimal("0.000000001"), 9_223_372_036_854_775_807),
        (Decimal("-7.123456789"), -3),
        (Decimal("1234567890123456789012345.987654321"), 77),
    ]
    amounts_df = make_df(spark, f"price {money.MONEY}, quantity bigint", cases)
    totals_df = amounts_df.select(
        money.multiply_money("price", "quantity").alias("total")
    )
    assert totals_df.dtypes == [("total", money.MONEY)]
    with localcontext(prec=60):
        assert rows(totals_df) == sorted(
            (price * quantity,) for price, quantity in cases
        )


def test_product_popularity_prunes_partitions_and_columns(
    warehouse, traffic, catalogue
):
    events_df = warehouse.table(schemas.FACT_EVENTS).create(traffic).read()
    plan = get_physical_plan(
        popularity.product_popularity(events_df, catalogue, RUN_DATE)
    )
    assert ">= 2026-03-01)], PushedFilters" in plan
    assert "attributes" not in plan


def test_failed_refresh_leaves_tables_unchanged_and_can_be_retried(warehouse, traffic):
    warehouse.table(schemas.FACT_EVENTS).create(traffic)
    warehouse.table(schemas.DIM_PRODUCTS).create()
    refresh.FeatureRefresh(warehouse, warehouse, date(2026, 3, 24)).core_tables()

    job = refresh.FeatureRefresh(warehouse, warehouse, RUN_DATE)
    summary_before = rows(refresh.describe_core_tables(warehouse))
    with failed_write_of("product_popularity"):
        job.core_tables()
    assert rows(refresh.describe_core_tables(warehouse)) == summary_before
    job.core_tables()

    assert rows(refresh.describe_core_tables(warehouse)) == [
        ("co_visitation", 0, 0, None),
        ("product_popularity", 5, 3, RUN_DATE),
        ("user_daily_activity", 5, 8, date(2026, 3, 1)),
        ("user_product_interactions", 6, 8, RUN_DATE),
    ]


def test_ratings_view_includes_events_appended_after_publishing(
    spark, warehouse, traffic
):
    table = warehouse.table(schemas.FACT_EVENTS).create(traffic)
    assert (
        refresh.publish_ratings_view(warehouse, RUN_DATE, name="ratings").count() == 6
    )

    table.append(events(spark, make_event(user_id="ann", product_id="pie")))
    assert rows(spark.table("ratings")) == rows(
        ratings.interactions_for_ml(table.read(), RUN_DATE)
    )


def test_view_over_empty_table_includes_appended_events_in_new_session(
    spark, warehouse
):
    table = warehouse.table(schemas.FACT_EVENTS).create()
    assert rows(refresh.publish_ratings_view(warehouse, RUN_DATE)) == []

    table.open_for_changes().append(
        events(spark, make_event(user_id="ann", product_id="pie"))
    )
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root)
    assert rows(reopened_warehouse.view(refresh.RATINGS_VIEW)) == [("ann", "pie", 1.0)]


def test_ratings_view_defaults_to_current_date(spark, warehouse):
    event_rows = [
        make_event(f"{year}-01-01", user_id=year, product_id="tea")
        for year in ("2001", "2999")
    ]
    warehouse.table(schemas.FACT_EVENTS).create(events(spark, *event_rows))
    assert rows(refresh.publish_ratings_view(warehouse), "user_id") == [("2999",)]


def test_snapshot_backfill_overwrites_only_target_partition(warehouse, traffic):
    start_date = date(2026, 3, 20)
    end_date = date(2026, 3, 22)
    table = refresh.backfill_popularity_history(
        warehouse, traffic, start_date, end_date
    )
    files_before = list_data_files(table.path)

    refresh.backfill_popularity_history(
        warehouse, traffic.union(traffic), end_date, end_date
    )

    assert {path.parent.name for path in files_before if not path.exists()} == {
        f"snapshot_date={end_date}"
    }
    tea_df = table.read().filter("product_id = 'tea'")
    assert [views for _, views in rows(tea_df, "snapshot_date", "views")] == [1, 2, 4]

    refresh.backfill_popularity_history(warehouse, traffic.limit(0), end_date, end_date)
    assert rows(table.read().select("snapshot_date").distinct()) == [
        (start_date,),
        (date(2026, 3, 21),),
    ]
