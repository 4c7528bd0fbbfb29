import json

import pyarrow.parquet as pq
import pytest

from shelfwise import cli
from shelfwise.sources import schemas
from tests.helpers import (
    make_arrow_table,
    at,
    make_event,
    events,
    make_message_records,
    rows,
)


@pytest.mark.parametrize(
    "arguments", [["--warehouse", "shop"], ["--messages", "inbox"]]
)
def test_ingest_requires_source_and_target(arguments):
    with pytest.raises(SystemExit):
        cli.main(["ingest", *arguments])


def test_missing_table_exits_with_one_line_error(warehouse, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["compact", "--warehouse", warehouse.root])
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith(
        "shelfwise: table fact_events does not exist"
    )


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command: str) -> str:
        cli.main([*command.split(), "--warehouse", warehouse.root])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_ingestion_to_recommendations(warehouse, tmp_path, run):
    visits = [
        {
            "user_id": user,
            "session_id": user,
            "product_id": product,
            "event_type": event_type,
            "event_ts": f"2026-03-20T10:0{minute}:00Z",
        }
        for user in ("ann", "bob")
        for minute, (product, event_type) in enumerate(
            [("tea", "view"), ("jam", "purchase")]
        )
    ]
    messages_path = tmp_path / "messages.parquet"
    messages = make_message_records(map(json.dumps, visits))
    pq.write_table(make_arrow_table(schemas.RAW_MESSAGES, messages), messages_path)

    run("create")
    run(f"ingest --messages {messages_path}")
    run("backfill")
    run("train --run-date 2026-03-30 --factors 2 --iterations 2")
    run(f"daily --messages {messages_path} --run-date 2026-03-31")
    assert warehouse.events().count() == 4
    assert warehouse.read(schemas.BLENDED_RECOMMENDATIONS).count() == 4
    assert "|tea       |1   |jam            |2" in run("similar tea")
    assert "future_rows" in run("check --now 2026-03-20T12:00")
    assert "|tea       |2     |0" in run("query session_funnel --now 2026-03-31")

    assert "2026-03-30" in run("rollback")
    run(
        f"suggest ann stranger --run-date 2026-03-31 --top-k 1 --output {tmp_path}/lists"
    )
    recommendations_df = warehouse.spark.read.parquet(f"{tmp_path}/lists")
    assert rows(recommendations_df, "user_id", "product_id") == [
        ("ann", "jam"),
        ("stranger", "tea"),
    ]

    run("publish")
    assert rows(warehouse.read(schemas.SIMILAR_PRODUCTS), "product_id", "source") == [
        ("jam", "popular"),
        ("tea", "co_visitation"),
    ]

    new_user_events_df = events(
        warehouse.spark, make_event(user_id="eve", product_id="tea")
    )
    warehouse.table(schemas.FACT_EVENTS).append(new_user_events_df)
    for command in (
        "backfill",
        "extend",
        "extend",
        "rank --learn --run-date 2026-03-31 --top-k 1",
    ):
        run(command)
    ranked_df = warehouse.spark.read.parquet(
        run("locate ranked_recommendations").strip()
    )
    expected_sources = [("ann", "model"), ("bob", "model"), ("eve", "folded_in")]
    assert rows(ranked_df, "user_id", "source") == expected_sources


def test_streamed_and_merged_events_reach_serving_then_expire(warehouse, tmp_path, run):
    def write_parquet(file_name, spec, records):
        pq.write_table(make_arrow_table(spec, records), tmp_path / file_name)
        return tmp_path / file_name

    def write_view_messages(user: str, day: int, *products: str):
        base_event = {"user_id": user, "session_id": user, "event_type": "view"}
        payloads = (
            json.dumps(
                {
                    **base_event,
                    "product_id": product,
                    "event_ts": f"2026-03-{day}T10:0{minute}:00Z",
                }
            )
            for minute, product in enumerate(products)
        )
        return write_parquet(
            user,
            schemas.RAW_MESSAGES,
            make_message_records(payloads, first_id=10 * day),
        )

    run("create")
    products_table = make_arrow_table(
        schemas.DIM_PRODUCTS, [{"product_id": "pie", "category": "baked"}]
    )
    warehouse.table(schemas.DIM_PRODUCTS).append(
        warehouse.spark.createDataFrame(products_table)
    )
    run("refresh --run-date 2026-03-31")
    run(
        f"ingest --live --unique --messages {write_view_messages('ann', 10, 'tea', 'jam', 'jam')}"
    )
    run("train --run-date 2026-03-31 --factors 2 --iterations 2")
    assert "|tea       |1   |jam            |2" in run("similar tea")

    run(
        f"merge --live --messages {write_view_messages('bob', 30, 'tea', 'pie', 'pie', 'pie')}"
    )
    assert "|tea       |1   |pie            |3" in run("similar tea")
    assert "|stranger|1   |false  |pie" in run("suggest stranger --run-date 2026-03-31")

    endpoints = ["recommend", "similar", "trending", "top_category", "checkout"]
    request_rows = [
        (request_id, at("2026-03-31"), endpoint, "bob", "tea", "baked", 1, None, None)
        for request_id, endpoint in enumerate(endpoints)
    ]
    run(
        f"respond --requests {write_parquet('calls', schemas.RECOMMENDATION_REQUESTS, request_rows)}"
    )
    responses = rows(warehouse.read(schemas.ALL_RESPONSES), "request_id", "product_id")
    assert responses == [(request_id, "pie") for request_id in range(4)]
    request_log = rows(warehouse.read(schemas.REQUEST_LOG), "request_id", "branch")
    assert request_log == list(enumerate(["popular", *endpoints[1:4], "rejected"]))

    run("roll --run-date 2026-04-10")
    assert "jam" not in run("similar tea")
    assert rows(warehouse.read(schemas.USER_DAILY_ACTIVITY), "user_id") == [("bob",)]
