import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ranking
from tests.helpers import make_df, sort_rows, get_physical_plan, rows

SCORES = [(group, value) for group in (None, "a", "b") for value in range(7)] + [
    ("c", 3)
]


@pytest.fixture(scope="module")
def scores(spark):
    return make_df(spark, "team string, value bigint", SCORES)


@pytest.mark.parametrize("per", [[], ["team"]])
def test_top_n_returns_same_rows_above_and_below_group_limit(scores, monkeypatch, per):
    order_by = [F.desc("value"), "team"]
    expected = rows(ranking.top_n(scores, 4, order_by, per))
    monkeypatch.setattr(ranking, "GROUP_LIMIT", 2)
    assert rows(ranking.top_n(scores, 4, order_by, per)) == expected
    assert len(expected) == (13 if per else 4)


def test_top_n_applies_group_limit_before_shuffle(scores):
    plan = get_physical_plan(ranking.top_n(scores, 2, ["value"], per=["team"]))
    assert plan.index("Exchange") < plan.index(", 2, Partial")


def test_global_positions_are_consecutive_across_partitions(spark, scores):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = ranking.with_global_position(scores, ["team", "value"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert rows(indexed_df) == [
        (*row, position) for position, row in enumerate(sort_rows(SCORES))
    ]


def test_global_lag_crosses_chunk_boundaries(scores, monkeypatch):
    monkeypatch.setattr(ranking, "CHUNK_ROWS", 4)
    result_df = ranking.with_global_lag(scores, ["team", "value"], ["value"])
    previous_values = [None, *(value for _, value in sort_rows(SCORES))]
    assert rows(result_df.selectExpr("team", "value", "previous.value AS before")) == [
        (*row, value) for row, value in zip(sort_rows(SCORES), previous_values)
    ]


def test_top_n_rejects_zero_limit(scores):
    with pytest.raises(ValueError):
        ranking.top_n(scores, 0, ["value"])
