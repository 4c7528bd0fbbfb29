"""Streaming results must match batch results, regardless of arrival order or failure point."""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.operators.co_visitation import co_visitation
from shelfwise.operators.features import user_daily_activity
from shelfwise.operators.messages import normalize_events
from shelfwise.plans import feature_tables
from shelfwise.plans.feature_tables import FeatureTables
from shelfwise.queries import streams
from shelfwise.queries.loading_sql import ACCEPTED_MESSAGES
from shelfwise.sources import schemas
from shelfwise.sources.files import FileSystem, OwnedFolder
from shelfwise.sources.streams import parquet_stream
from shelfwise.sources.tables import SchemaMismatchError, Table
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import features
from shelfwise.streaming.health import expire_deliveries, start_ingest_health
from shelfwise.streaming.ingest import start_ingest, start_unique_ingest
from tests.helpers import (
    RUN_DATE,
    make_arrow_table,
    at,
    crash_in,
    list_data_files,
    make_event,
    events,
    make_df,
    sort_rows,
    make_message_records,
    rows,
)


def make_visit_event(
    time: str, product_id: str | None, event_type="view", **columns
) -> dict:
    return make_event(
        time, event_type, session_id="s", product_id=product_id, **columns
    )


INITIAL_EVENTS = [
    make_visit_event("2026-03-20 23:50", "tea", user_id="ann"),
    make_visit_event("2026-03-21 00:30", "jam", "purchase", price=None),
    make_visit_event("2026-03-30 12:00", None),
    make_visit_event("2026-02-01 12:00", "tea", user_id="ann"),
]
LATE_EVENTS = [
    make_visit_event("2026-03-21 00:05", "jam", "purchase", price="2.5", quantity=2),
    make_visit_event("2026-03-20 23:50", "tea", user_id="ann"),
    make_visit_event("2026-03-30 12:00", None),
]


class MicroBatchSource:
    """A streaming file source to which tests write one Parquet file per micro-batch."""

    def __init__(self, spark, folder, spec):
        self.folder, self.spec = folder, spec
        folder.mkdir()
        self.stream = parquet_stream(spark, str(folder), spec)

    def deliver(self, records) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.spec, records), self.folder / filename)

    def run_with_crash(
        self, start_query, first_batch, second_batch, crash_context
    ) -> None:
        """Process the first batch, inject a crash during the second, then restart the query."""
        self.deliver(first_batch)
        start_query(self.stream).awaitTermination()
        self.deliver(second_batch)
        with crash_context, pytest.raises(StreamingQueryException):
            start_query(self.stream).awaitTermination()
        start_query(self.stream).awaitTermination()


@pytest.fixture
def message_inbox(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "messages", schemas.RAW_MESSAGES)


@pytest.fixture
def event_inbox(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "events", schemas.FACT_EVENTS)


def crash_after_write(write_number: int = 1):
    """Inject a crash after the given write in a micro-batch, before Spark commits the batch."""
    return crash_in(OwnedFolder, "remove", on_call=write_number)


def create_empty_feature_tables(warehouse, spec) -> FeatureTables:
    for source_spec in (schemas.FACT_EVENTS, schemas.DIM_PRODUCTS):
        warehouse.table(source_spec).ensure()
    return FeatureTables(warehouse, [spec]).start_empty(RUN_DATE)


def payload(time: str | None = None, **keys) -> str:
    return json.dumps({"event_ts": time, **keys})


def test_ingestion_validates_paths_and_target_table(spark, warehouse, message_inbox):
    with pytest.raises(ValueError):
        parquet_stream(spark, "")
    with pytest.raises(ValueError):
        Warehouse(spark, "")
    with pytest.raises(FileNotFoundError):
        start_ingest(message_inbox.stream, warehouse)
    assert not warehouse.table(schemas.FACT_EVENTS).exists()

    warehouse.table(schemas.DIM_USERS.named("fact_events")).create()
    with pytest.raises(SchemaMismatchError):
        start_ingest(message_inbox.stream, warehouse)


def test_ingestion_writes_each_delivery_exactly_once_after_crash(
    warehouse, message_inbox
):
    warehouse.table(schemas.FACT_EVENTS).create()
    # Synthetic payloads; the last one is intentionally malformed.
    batch = make_message_records(
        [payload("2026-03-30T10:00:00Z"), payload("1970-01-01T00:00:00Z"), "{"]
    )
    message_inbox.run_with_crash(
        lambda stream: start_ingest(stream, warehouse),
        batch,
        batch,
        crash_in(FileSystem, "move", on_call=3),
    )
    stored_df = warehouse.events()
    assert (
        rows(stored_df, "event_date")
        == [(date(1970, 1, 1),)] * 2 + [(date(2026, 3, 30),)] * 2
    )
    assert len(set(rows(stored_df, "event_id"))) == 4
    rejected_df = warehouse.read(schemas.DEAD_LETTERS)
    assert rows(rejected_df, "payload", "reason") == [(b"{", "bad_json")] * 2


def test_deduplication_state_is_recovered_after_crash(warehouse, message_inbox):
    first_batch = make_message_records(
        [payload(event_id="a"), payload(), payload("never", event_id="b")]
    )
    retry_batch = make_message_records(
        [payload(event_id="a", source="retry"), payload(event_id="b")], 10
    )
    target = warehouse.table(schemas.UNIQUE_EVENTS).create().spec
    message_inbox.run_with_crash(
        lambda stream: start_unique_ingest(stream, warehouse, target=target),
        first_batch * 2,
        first_batch + retry_batch,
        crash_in(Table, "_apply", on_call=2),
    )
    stored_df = warehouse.read(schemas.UNIQUE_EVENTS)
    assert rows(stored_df, "event_id", "message_id") == [
        ("a", 0),
        ("b", 11),
        ("msg-1", 1),
    ]
    assert rows(warehouse.read(schemas.DEAD_LETTERS), "message_id") == [(2,)]


def test_ids_differing_only_after_nul_byte_stay_distinct_across_restart(
    warehouse, message_inbox
):
    warehouse.table(schemas.FACT_EVENTS).create()
    event_ids = [f"a\0{i}" for i in range(40)]
    for batch in (event_ids[:30], event_ids[10:]):
        message_inbox.deliver(
            make_message_records(payload(event_id=event_id) for event_id in batch * 2)
        )
        query = start_unique_ingest(
            message_inbox.stream, warehouse, forget_after="7 days"
        )
        query.awaitTermination()
    assert rows(warehouse.events(), "event_id") == [
        (event_id,) for event_id in sorted(event_ids)
    ]


def test_deduplication_state_expires_without_dropping_late_events(
    warehouse, message_inbox
):
    warehouse.table(schemas.FACT_EVENTS).create()
    for _ in range(2):
        message_inbox.deliver(
            make_message_records([payload("1970-01-01T00:00:00Z", event_id="a")] * 2)
        )
        query = start_unique_ingest(
            message_inbox.stream, warehouse, forget_after="0 seconds"
        )
        query.awaitTermination()
    assert rows(warehouse.events(), "event_id") == [("a",), ("a",)]


def test_health_metrics_count_redelivered_messages_once(warehouse, message_inbox):
    timestamps = [
        "2026-03-30T11:00:00Z",
        "2026-03-30T10:59:59Z",
        "2026-03-30T12:00:01Z",
        "never",
        None,
    ]
    first_batch = make_message_records(map(payload, timestamps))
    second_batch = first_batch[:2] + make_message_records([payload(event_id="a")], 10)
    message_inbox.run_with_crash(
        lambda stream: start_ingest_health(stream, warehouse),
        first_batch,
        second_batch,
        crash_after_write(),
    )
    hour = at("2026-03-30 12:00")
    assert rows(warehouse.read(schemas.INGEST_HEALTH)) == [(hour, 8, 6, 7, 1, 6, 2, 1)]

    expire_deliveries(warehouse, RUN_DATE)
    message_inbox.deliver(first_batch)
    start_ingest_health(message_inbox.stream, warehouse).awaitTermination()
    assert rows(warehouse.read(schemas.DELIVERY_LOG)) == []
    assert rows(warehouse.read(schemas.INGEST_HEALTH), "deliveries") == [(8,)]


def test_daily_activity_aggregates_late_events_by_event_date(
    spark, warehouse, event_inbox
):
    tables = create_empty_feature_tables(warehouse, schemas.USER_DAILY_ACTIVITY)
    event_inbox.run_with_crash(
        lambda stream: features.start_features(stream, tables),
        INITIAL_EVENTS,
        LATE_EVENTS,
        crash_after_write(),
    )
    expected_df = user_daily_activity(
        events(spark, *INITIAL_EVENTS, *LATE_EVENTS), RUN_DATE
    )
    assert rows(tables.read(schemas.USER_DAILY_ACTIVITY)) == rows(expected_df)


def test_streaming_popularity_counts_events_for_each_matching_dimension_row(
    spark, warehouse, event_inbox
):
    product_rows = [
        {"product_id": "jam", "category": category}
        for category in ("sweet", "sweet", None)
    ]
    warehouse.table(schemas.DIM_PRODUCTS).create(
        make_df(spark, schemas.DIM_PRODUCTS, product_rows)
    )
    tables = create_empty_feature_tables(warehouse, schemas.PRODUCT_POPULARITY)
    event_inbox.run_with_crash(
        lambda stream: features.start_features(stream, tables),
        INITIAL_EVENTS,
        LATE_EVENTS,
        crash_after_write(),
    )
    assert rows(tables.read(schemas.PRODUCT_POPULARITY).drop("partition_date")) == [
        (None, None, 2, 0, 0),
        ("jam", None, 0, 2, Decimal(5)),
        ("jam", "sweet", 0, 4, Decimal(10)),
        ("tea", None, 2, 0, 0),
    ]


@pytest.mark.parametrize(
    "write", [1, 2], ids=["after storing visits", "after counting"]
)
def test_late_visit_pairs_with_stored_visits_across_midnight(
    spark, warehouse, event_inbox, monkeypatch, write
):
    monkeypatch.setattr(feature_tables, "FOLD_BYTES", 0)
    tables = create_empty_feature_tables(warehouse, schemas.CO_VISITATION)
    event_inbox.run_with_crash(
        lambda stream: features.start_features(stream, tables),
        INITIAL_EVENTS,
        LATE_EVENTS,
        crash_after_write(write),
    )
    expected_df = co_visitation(
        events(spark, *INITIAL_EVENTS, *LATE_EVENTS), RUN_DATE, min_count=1
    )
    assert rows(tables.totals(schemas.CO_VISITATION)) == rows(expected_df)


def test_file_source_events_are_stored_and_aggregated_without_caching(
    spark, warehouse, event_inbox
):
    for source_spec in (schemas.FACT_EVENTS, schemas.DIM_PRODUCTS):
        warehouse.table(source_spec).ensure()
    tables = FeatureTables(warehouse).start_empty(RUN_DATE)
    input_df = events(spark, *INITIAL_EVENTS, *LATE_EVENTS)
    event_inbox.deliver(INITIAL_EVENTS + LATE_EVENTS)
    with crash_in(type(input_df), "persist"):
        query = features.start_features(
            event_inbox.stream, tables, keep_events=True, cache=False
        )
        query.awaitTermination()
    streamed_totals = [rows(tables.totals(spec)) for spec in tables.specs]

    tables.rebuild(input_df, RUN_DATE)
    assert streamed_totals == [rows(tables.totals(spec)) for spec in tables.specs]
    assert rows(warehouse.events()) == rows(input_df)


def test_trending_appends_then_compacts_views_without_leaking_checkpoints(
    spark, warehouse, event_inbox, monkeypatch
):
    def run_batch():
        event_inbox.deliver(INITIAL_EVENTS[:1])
        features.start_trending(event_inbox.stream, warehouse).awaitTermination()
        return list_data_files(warehouse.table(schemas.SLOT_VIEWS).path)

    monkeypatch.setattr(features, "FOLD_FILES", 2)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_files = run_batch()
    initial_checkpoints = set(checkpoint_dir.iterdir())
    assert set(initial_files) < set(run_batch())
    assert (
        len(run_batch()) == 1 and set(checkpoint_dir.iterdir()) == initial_checkpoints
    )
    assert rows(warehouse.read(schemas.TRENDING), "views") == [(3,)] * 4


def test_late_views_update_trending_rankings(warehouse, event_inbox):
    first_batch = [make_visit_event("2026-03-18 23:59:59", "tea")] * 2 + [
        make_visit_event("2026-03-18 18:00", "jam")
    ]
    event_inbox.run_with_crash(
        lambda stream: features.start_trending(stream, warehouse, k=1),
        first_batch,
        [make_visit_event("2026-03-19 00:00", "jam")] * 2,
        crash_after_write(),
    )
    top_products = [("tea", 2), ("jam", 3), ("jam", 3), ("jam", 3), ("jam", 2)]
    assert rows(warehouse.read(schemas.TRENDING)) == [
        (at("2026-03-18") + window_index * timedelta(hours=6), 1, *top_product)
        for window_index, top_product in enumerate(top_products)
    ]

    features.expire_views(warehouse, date(2026, 3, 19))
    event_inbox.deliver([*first_batch, make_visit_event("2026-03-19 00:00", "jam")])
    features.start_trending(event_inbox.stream, warehouse, k=1).awaitTermination()
    assert [row[2:] for row in rows(warehouse.read(schemas.TRENDING))] == [
        *top_products[:4],
        ("jam", 3),
    ]
    assert rows(warehouse.read(schemas.SLOT_VIEWS), "views") == [(1,), (2,)]


def test_streaming_ingestion_of_sample_backlog_matches_batch_normalization(
    spark, shop_dir
):
    streamed_df = streams.ingest_events(spark, shop_dir)
    batch_df = normalize_events(Warehouse(spark, shop_dir).messages())
    assert rows(streamed_df.drop("event_id")) == rows(
        batch_df.select(*streamed_df.columns[1:])
    )


def test_deduplicated_sample_backlog_has_one_row_per_event_id(spark, shop_dir, shop_db):
    stored_df = streams.stream_dedup_events(spark, shop_dir)
    distinct_ids_sql = f"SELECT DISTINCT coalesce(event_id, 'msg-' || message_id) FROM ({ACCEPTED_MESSAGES})"
    assert rows(stored_df, "event_id") == sort_rows(
        shop_db.sql(distinct_ids_sql).fetchall()
    )

    input_df = normalize_events(Warehouse(spark, shop_dir).messages()).selectExpr(
        "coalesce(sent_event_id, 'msg-' || message_id) AS event_id",
        *stored_df.columns[1:],
    )
    assert set(rows(stored_df)) <= set(rows(input_df))
