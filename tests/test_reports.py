import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import permutations, product

import pytest

from shelfwise.operators import baskets, behaviour, estimates, orders
from shelfwise.queries import reports
from shelfwise.queries.loading_sql import ACCEPTED_MESSAGES
from shelfwise.sources import schemas
from tests.helpers import (
    RUN_DATE,
    assert_same_rows,
    at,
    make_event,
    events,
    make_df,
    sort_rows,
    collect_records,
    rows,
)


def test_funnel_matches_ordered_steps_in_all_five_event_sessions(spark):
    event_types = {"v": "view", "a": "add_to_cart", "p": "purchase"}
    sessions = ["".join(steps) for steps in product(event_types, repeat=5)]
    event_records = [
        make_event(
            f"2026-03-20 10:0{minute}",
            event_types[step],
            session_id="s",
            product_id=session,
        )
        for session in sessions
        for minute, step in enumerate(session)
    ]

    def contains_subsequence(session: str, steps: str) -> int:
        remaining = iter(session)
        return int(all(step in remaining for step in steps))

    result_df = behaviour.session_funnel(events(spark, *event_records), RUN_DATE).drop(
        "conversion"
    )
    assert rows(result_df) == sorted(
        (
            session,
            1,
            contains_subsequence(session, "va"),
            contains_subsequence(session, "vap"),
        )
        for session in sessions
        if "v" in session
    )


def test_cart_is_abandoned_unless_purchased_within_24_hours_inclusive(spark):
    purchase_times = {
        "just before": "2026-03-20 11:59:59.999999",
        "at once": "2026-03-20 12:00",
        "a day later": "2026-03-21 12:00",
        "too late": "2026-03-21 12:00:00.000001",
    }
    event_records = [
        make_event(
            time, event_type, user_id="ann", product_id=case, currency=case, price="2"
        )
        for case, purchase_time in purchase_times.items()
        for time, event_type in (
            ("2026-03-20 12:00", "add_to_cart"),
            (purchase_time, "purchase"),
        )
    ]
    result_df = behaviour.abandoned_carts(
        events(spark, *event_records), at("2026-03-31 22:00")
    )
    assert dict(rows(result_df, "currency", "abandoned_value")) == {
        "just before": 2,
        "at once": 0,
        "a day later": 0,
        "too late": 2,
    }


def test_order_reconciliation_tolerance_is_exactly_one_cent(spark):
    totals = {"near": "10.01", "far": "10.010000001"}
    headers = [
        {"order_id": order_id, "order_total": Decimal(total)}
        for order_id, total in totals.items()
    ]
    line_items = [(order_id, "tea", 2, Decimal(5), None) for order_id in totals]
    result_df = orders.reconcile_orders(
        make_df(spark, schemas.FACT_ORDERS, headers),
        make_df(spark, schemas.FACT_ORDER_ITEMS, line_items),
    )
    assert dict(rows(result_df, "order_id", "verdict")) == {
        "near": "ok",
        "far": "mismatch",
    }


def test_bought_together_matches_brute_force_with_overlapping_bulk_orders(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "BULK_ORDER_PRODUCTS", 6)
    monkeypatch.setattr(baskets, "CHUNK_PRODUCTS", 5)
    rng = random.Random(3)
    sizes = [40, 20, 20, 12, 7, *(rng.randint(1, 6) for _ in range(40))]
    catalogue = [f"p{i}" for i in range(60)]
    carts = {
        str(order): rng.sample(catalogue, size) for order, size in enumerate(sizes)
    }
    line_items = [(order, item) for order, items in carts.items() for item in items]
    item_counts = Counter(item for _, item in line_items)
    pair_counts = Counter(
        pair for items in carts.values() for pair in permutations(items, 2)
    )

    line_items += [*line_items[:9], (None, "p1"), (None, "p2"), ("empty", None)]
    result_df = baskets.bought_together(
        make_df(spark, "order_id string, product_id string", line_items)
    )

    expected = [
        (
            a,
            b,
            count,
            count / item_counts[a],
            count / item_counts[a] / (item_counts[b] / len(carts)),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert_same_rows(rows(result_df), sort_rows(expected))


def test_bought_together_avoids_pair_explosion_for_full_catalogue_order(spark):
    bulk_order_df = spark.range(100_000).selectExpr(
        "'all' AS order_id", "string(id) AS product_id"
    )
    small_order_df = make_df(
        spark, "order_id string, product_id string", [("small", "1"), ("small", "2")]
    )
    result_df = baskets.bought_together(bulk_order_df.union(small_order_df))
    assert rows(result_df) == [("1", "2", 2, 1.0, 1.0), ("2", "1", 2, 1.0, 1.0)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(100_000).selectExpr(
        "'tea' AS product_id",
        "string(id) AS user_id",
        "if(id % 2 = 0, '', NULL) AS session_id",
        "DATE '2026-03-30' AS event_date",
    )
    (reach,) = collect_records(estimates.product_reach(events_df, RUN_DATE))
    (reach_with_duplicates,) = collect_records(
        estimates.product_reach(events_df.union(events_df).repartition(3), RUN_DATE)
    )
    assert (
        reach["approx_users"]
        == reach_with_duplicates["approx_users"]
        == pytest.approx(100_000, rel=0.03)
    )
    assert reach["approx_sessions"] == 1

    active_users = rows(estimates.active_users(events_df, date(2026, 3, 29), RUN_DATE))
    assert active_users == [
        (date(2026, 3, 29), 0, 0, 0, 0),
        (date(2026, 3, 30), 100_000, *[reach["approx_users"]] * 3),
        (date(2026, 3, 31), 0, 0, *[reach["approx_users"]] * 2),
    ]


def test_approx_distinct_counts_are_exact_on_low_cardinality_sample(
    spark, shop_dir, shop_db
):
    exact_reach = shop_db.sql(
        """
        SELECT product_id, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM fact_events WHERE event_date >= '2026-03-01' AND product_id IS NOT NULL GROUP BY 1"""
    )
    assert rows(reports.approx_product_reach(spark, shop_dir)) == sort_rows(
        exact_reach.fetchall()
    )

    exact_active_users = shop_db.sql("""
        SELECT day, count(*) FILTER (event_date = day),
               count(DISTINCT user_id) FILTER (event_date = day),
               count(DISTINCT user_id) FILTER (event_date >= day - 6), count(DISTINCT user_id)
        FROM (SELECT DATE '2026-03-01' + range::INT AS day FROM range(31))
        LEFT JOIN fact_events ON event_date BETWEEN day - 30 AND day GROUP BY day""")
    assert rows(reports.approx_active_users(spark, shop_dir)) == sort_rows(
        exact_active_users.fetchall()
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, shop_dir, shop_db):
    exact_lags = shop_db.sql(f"""
        SELECT source, list_sort(list((epoch_us(publish_ts) - epoch_us(event_ts)) / 1e6))
        FROM (SELECT DISTINCT * FROM ({ACCEPTED_MESSAGES}))
        WHERE event_ts IS NOT NULL GROUP BY source""")
    lags_by_source = dict(exact_lags.fetchall())
    actual = rows(reports.approx_ingest_lag(spark, shop_dir))
    assert len(actual) == len(lags_by_source)
    for source, count, min_lag, max_lag, *percentiles in actual:
        lags = lags_by_source[source]
        assert (count, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            low = max(math.floor((quantile - 0.005) * count) - 1, 0)
            high = min(math.ceil((quantile + 0.005) * count), count - 1)
            assert lags[low] <= value <= lags[high]
