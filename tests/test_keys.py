import pytest

from shelfwise.functions.documents import extract_string_fields
from shelfwise.functions.keys import join_skewed
from shelfwise.session import REQUIRED_SETTINGS, configure
from tests.helpers import get_physical_plan

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    session = spark.newSession()
    for setting, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(setting, value)
    facts_df = (
        configure(session)
        .range(60_000, numPartitions=8)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text")
    )
    grouped = join_skewed(
        facts_df, facts_df.groupBy("key").count(), "key", how
    ).groupBy("key")
    result_df = grouped.agg(
        {"text": "max", **({} if how == "left_semi" else {"count": "sum"})}
    )

    assert len(result_df.collect()) == 40_001
    assert "skew=true" in get_physical_plan(result_df)


def test_building_plan_does_not_modify_session_config(spark):
    session = spark.newSession()
    for setting in REQUIRED_SETTINGS:
        session.conf.set(setting, "false")
    json_df = session.range(1).selectExpr("id", "'{}' AS text")
    join_skewed(
        extract_string_fields(json_df, "text", ["key"]), session.range(1), "id", "inner"
    )
    assert {session.conf.get(setting) for setting in REQUIRED_SETTINGS} == {"false"}
