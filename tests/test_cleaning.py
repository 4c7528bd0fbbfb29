"""Tests for event and dimension cleaning and the related data quality checks."""

from datetime import date
from decimal import Decimal

from shelfwise.operators import cleaning, dimensions, quality
from shelfwise.plans import loading, maintenance
from shelfwise.sources import schemas
from tests.helpers import at, make_event, events, make_df, get_physical_plan, rows


def test_deduplication_keeps_earliest_row_and_all_rows_without_id(spark):
    events_df = events(
        spark,
        make_event(None, event_id="a", user_id="undated"),
        make_event("2026-03-02", event_id="a", user_id="later"),
        make_event("2026-03-01", event_id="a", user_id=None),
        make_event("2026-03-01", event_id="a", user_id="kept"),
        *[
            make_event(event_id=blank_id, user_id="copy")
            for blank_id in (None, None, "", "")
        ],
    )
    deduplicated_df = cleaning.dedup_events(events_df)
    assert [user for _, user in rows(deduplicated_df, "event_id", "user_id")] == [
        *["copy"] * 4,
        "kept",
    ]
    assert ", 1, Partial" in get_physical_plan(deduplicated_df)


def test_31_minute_gap_starts_new_session(spark):
    times = ["20 23:40", "20 23:40", "21 00:10:59.999999", "21 00:40", "21 01:11"]
    null_session_events = [
        make_event(f"2026-03-{time}", user_id="ann", product_id=product)
        for time, product in zip(times, ["tea", None, "jam", "tea", None])
    ]
    empty_session_id_event = make_event(
        "2026-03-21 01:00", user_id="ann", session_id=""
    )
    assert rows(
        cleaning.infer_sessions(
            events(spark, *null_session_events, empty_session_id_event)
        )
    ) == [
        ("ann", at("2026-03-20 23:40"), at("2026-03-21 00:40"), 4, 2),
        ("ann", at("2026-03-21 01:11"), at("2026-03-21 01:11"), 1, 0),
    ]


def test_latest_products_takes_all_columns_from_one_version(spark):
    updated_at = at("2026-03-01")
    product_versions = [
        {"product_id": "tea", "updated_at": None, "sku": "a"},
        {"product_id": "tea", "updated_at": updated_at, "sku": None, "brand": "a"},
        {"product_id": "tea", "updated_at": updated_at, "sku": "b", "is_active": True},
        {"product_id": "tea", "updated_at": updated_at, "sku": "b", "is_active": False},
        {"product_id": None},
    ]
    latest_df = dimensions.latest_products(
        make_df(spark, schemas.DIM_PRODUCTS, product_versions)
    )
    assert rows(latest_df, "sku", "brand", "is_active", "versions") == [
        ("b", None, False, 4)
    ]


def test_product_backfill_uses_latest_priced_event_and_is_idempotent(spark, warehouse):
    table = warehouse.table(schemas.DIM_PRODUCTS)
    table.create(
        make_df(spark, table.spec, [{"product_id": "tea"}, {"product_id": None}])
    )
    events_df = events(
        spark,
        make_event("2026-03-01", product_id="tea", price="1"),
        make_event(None, product_id="TEA", price="9", currency="USD"),
        make_event("2026-03-02", product_id="TEA", price="2.000000001", currency="EUR"),
        make_event("2026-03-02", product_id="TEA", price="2", currency="BRL"),
        make_event("2026-03-03", product_id="TEA"),
        make_event(None, product_id="", currency="BRL"),
    )
    assert rows(loading.backfill_products(warehouse, events_df)) == [
        ("", None, None, None, None),
        ("TEA", Decimal("2.000000001"), "EUR", at("2026-03-02"), at("2026-03-03")),
    ]
    assert rows(loading.backfill_products(warehouse, events_df)) == []
    assert table.read().count() == 4


def test_user_backfill_uses_most_frequent_device(spark, warehouse):
    warehouse.table(schemas.DIM_USERS).create()
    # Synthetic attributes; the last entry is intentionally malformed JSON.
    without_device = [
        '{"device": 7}',
        '{"Device": "tv"}',
        '[{"device": "tv"}]',
        '{"device": "tv"} x',
    ]
    with_device = ['{"device": "tv", "device": "phone"}', '{"device": "watch"}']
    payloads = [None, *without_device, *without_device, *with_device]
    events_df = events(
        spark, *(make_event(user_id="ann", attributes=payload) for payload in payloads)
    )
    assert rows(loading.backfill_users(warehouse, events_df), "device_type") == [
        ("phone",)
    ]
    assert rows(loading.backfill_users(warehouse, events_df)) == []


def test_attribute_profile_reports_top_level_keys_with_type_of_last_value(spark):
    # Synthetic attributes; the last entry is intentionally malformed JSON.
    payloads = [
        '{"a.b": 1, "\\u0061.b": [1], "n": {"deep": 1}, "": 1e3}',
        '{"n": null}',
        '"x"',
        "{",
    ]
    profile_df = quality.attribute_profile(
        events(spark, *(make_event(attributes=payload) for payload in payloads))
    )
    event_date = date(2026, 3, 20)
    assert rows(profile_df) == [
        (key, value_type, 1, event_date, event_date)
        for key, value_type in [
            ("", "number"),
            ("a.b", "array"),
            ("n", "null"),
            ("n", "object"),
        ]
    ]


def test_failed_and_undefined_checks_are_logged_once_per_run(spark, warehouse):
    for run_time in ("2026-03-30 22:00", "2026-03-31 22:00", "2026-03-30 22:00"):
        log_df = maintenance.log_quality_checks(
            warehouse, events(spark), at(run_time)
        ).read()
    assert log_df.count() == 20
    assert rows(log_df.filter("passed"), "subject") == [("future_rows",)] * 2
    assert log_df.filter("value IS NULL AND NOT passed").count() == 16


def test_all_dimension_checks_are_reported_for_empty_tables(spark):
    users_df, products_df = (
        make_df(spark, spec, []) for spec in (schemas.DIM_USERS, schemas.DIM_PRODUCTS)
    )
    checks_df = quality.check_dimensions(events(spark), users_df, products_df)
    assert rows(checks_df, "checked", "violations") == [(0, 0)] * 9
