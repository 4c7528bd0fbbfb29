"""Check that hot keys are spread across tasks, without truncation, at 200 shuffle partitions."""

import pytest

from shelfwise.operators import baskets, requests
from shelfwise.operators.co_visitation import pair_counts
from shelfwise.operators.factor_model import FactorModel
from shelfwise.session import configure
from shelfwise.sources import schemas
from tests.helpers import make_df, get_physical_plan, rows


@pytest.fixture(
    scope="module", params=["10m", "-1"], ids=["broadcasts", "no broadcasts"]
)
def cluster(spark, request):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


def test_pair_generation_for_large_orders_is_spread_across_tasks(cluster):
    order_lines_df = cluster.range(3000).selectExpr(
        "id % 2 AS order_id",
        "id div 2 AS product_id",
        "named_struct('size', 1500) AS bulk",
    )
    pairs_df = baskets.pairs_within_orders(order_lines_df, bulk_lines=3000)
    partition_sizes_df = (
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [count for _, count in rows(partition_sizes_df)]
    assert (
        sum(partition_sizes) == 1500 * 1499
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


def test_skewed_session_partitions_are_not_coalesced(cluster):
    visits_df = cluster.range(600).selectExpr(
        "'kiosk' AS session_id",
        "timestamp_seconds(id) AS event_ts",
        "'e' AS event_id",
        "'tea' AS product_id",
    )
    counts_df = pair_counts(visits_df)
    assert "REPARTITION_BY_NUM" in get_physical_plan(
        counts_df
    ) and "REPARTITION_BY_COL" not in get_physical_plan(counts_df)


@pytest.fixture(scope="module")
def large_model(cluster):
    users_df = cluster.sql("SELECT 'kiosk' AS user_id, array(1D) AS embedding")
    products_df = cluster.range(3000).selectExpr(
        "string(id) AS product_id", "array(-1D * id) AS embedding"
    )
    return FactorModel(users_df, products_df, size=1)


def test_large_and_small_top_k_requests_from_same_user_return_full_results(
    cluster, large_model
):
    request_rows = [
        {
            "request_id": top_k,
            "endpoint": "recommend",
            "user_id": "kiosk",
            "top_k": top_k,
        }
        for top_k in (1, 2, 10**12)
    ]
    responses_df = requests.answer_recommend_requests(
        make_df(cluster, schemas.RECOMMENDATION_REQUESTS, request_rows),
        large_model,
        large_model.users,
        make_df(cluster, schemas.PRODUCT_POPULARITY, []),
    )
    expected = [(k, n + 1, str(n)) for k in (1, 2, 10**12) for n in range(min(k, 3000))]
    assert rows(responses_df, "request_id", "rank", "product_id") == expected


def test_top_products_with_many_exclusions_applies_limit_before_shuffle(large_model):
    excluded_df = large_model.products.filter("product_id % 3 > 0").selectExpr(
        "'kiosk' user_id", "product_id"
    )
    recommendations_df = large_model.top_products(k=2, excluded=excluded_df)
    assert rows(recommendations_df, "rank", "product_id") == [(1, "0"), (2, "3")]
    assert "row_number(), 2, Partial" in get_physical_plan(recommendations_df)
