"""Merges must be idempotent and produce the same result as a full rebuild."""

import json
from datetime import date

from shelfwise.operators import features
from shelfwise.operators.co_visitation import co_visitation
from shelfwise.operators.popularity import product_popularity
from shelfwise.plans import merges
from shelfwise.plans.feature_tables import CORE_TABLES, FeatureTables
from shelfwise.sources import schemas
from tests.helpers import (
    RUN_DATE,
    list_data_files,
    make_event,
    events,
    failed_write_of,
    make_df,
    make_message_records,
    rows,
)
from tests.stages import tasks_by_stage


def test_merge_inserts_only_new_events(spark, warehouse):
    table = warehouse.table(schemas.FACT_EVENTS)
    table.create(
        events(
            spark,
            make_event(event_id="held", source="stored"),
            make_event(source="stored"),
        )
    )
    payloads = [
        '{"event_id": "held", "source": "resent"}',
        '{"event_id": "new", "source": "first"}',
        '{"event_id": "new", "source": "second"}',
        '{"source": "nameless"}',
        '{"source": "nameless"}',
        "[]",
    ]
    batch_df = make_df(spark, schemas.RAW_MESSAGES, make_message_records(payloads) * 2)
    for _ in range(2):
        merges.merge_new_events(warehouse, batch_df)
        sources = [source for (source,) in rows(table.read(), "source")]
        assert sources == ["first", "nameless", "nameless", "stored", "stored"]
        assert rows(warehouse.read(schemas.DEAD_LETTERS), "reason") == [("not_object",)]


def test_activity_upsert_leaves_older_partitions_untouched(spark, warehouse):
    stored_df = events(spark, make_event("2026-03-29"), make_event("2026-03-30"))
    table = warehouse.table(schemas.USER_DAILY_ACTIVITY)
    table.create(features.user_daily_activity(stored_df, RUN_DATE))
    old_partition_files = list_data_files(f"{table.path}/event_date=2026-03-29")
    all_events_df = stored_df.union(stored_df).union(
        events(spark, make_event("2026-03-31"))
    )

    with failed_write_of(table.spec.name):
        merges.merge_recent_activity(warehouse, all_events_df, RUN_DATE)
    merges.merge_recent_activity(warehouse, all_events_df, RUN_DATE)

    assert [count for _, count in rows(table.read(), "event_date", "events")] == [
        1,
        2,
        1,
    ]
    assert list_data_files(f"{table.path}/event_date=2026-03-29") == old_partition_files


def test_interactions_merge_matches_rebuild_after_multi_day_gap(spark, warehouse):
    def make_interaction(product_id, day):
        return make_event(day, product_id=product_id)

    stored_df = events(
        spark,
        make_interaction("gone", "2026-02-27"),
        make_interaction("shrunk", "2026-02-28"),
        make_interaction("shrunk", "2026-03-10"),
        make_interaction("idle", "2026-03-10"),
        make_interaction(None, "2026-03-10"),
    )
    new_df = events(
        spark,
        make_interaction(None, "2026-03-31"),
        make_interaction("new", "2026-03-02"),
        make_interaction("old", "2026-01-01"),
    )
    table = warehouse.table(schemas.USER_PRODUCT_INTERACTIONS)
    table.create(features.user_product_interactions(stored_df, date(2026, 3, 28)))
    all_events_df = stored_df.union(new_df)
    expected = rows(features.user_product_interactions(all_events_df, RUN_DATE))

    staged_df = merges.merge_recent_interactions(
        warehouse, all_events_df, new_df, RUN_DATE
    )
    assert dict(rows(staged_df, "product_id", "action")) == {
        None: "updated",
        "gone": "deleted",
        "new": "inserted",
        "shrunk": "updated",
    }
    assert rows(table.read()) == expected

    merges.merge_recent_interactions(warehouse, all_events_df, new_df, RUN_DATE)
    assert rows(table.read()) == expected


def test_visit_batch_replayed_with_same_id_is_counted_once(spark, warehouse):
    stored_df, new_df = (
        events(
            spark,
            *(
                make_event(time, session_id="s", product_id=item)
                for time, item in visits
            ),
        )
        for visits in (
            [("2026-03-20 10:00", "tea"), ("2026-03-20 10:20", "jam")],
            [("2026-03-20 10:10", "jam")],
        )
    )
    tables = FeatureTables(warehouse, [schemas.CO_VISITATION])
    tables.rebuild(stored_df, RUN_DATE, for_batches=True)
    for _ in range(2):
        tables.take_in(new_df, "monday")
        assert rows(tables.totals(schemas.CO_VISITATION)) == [
            ("jam", "jam", 1),
            ("tea", "jam", 2),
        ]
        assert rows(tables.settle(schemas.CO_VISITATION).read()) == [("tea", "jam", 2)]


def test_recent_and_rare_pairs_are_written_without_a_shuffle(spark, warehouse):
    counts = [("jam", "tea", 1), ("tea", "jam", 1)]
    pairs_df = make_df(spark, schemas.CO_VISITATION, counts)
    recent_table = warehouse.table(schemas.CO_VISITATION).create().recent()
    with tasks_by_stage(spark) as stages:
        recent_table.append_once(pairs_df, "monday")
        rare_table = warehouse.table(schemas.RARE_PAIRS).replace(pairs_df)
    assert len(stages) == 2
    assert rows(recent_table.read()) == rows(rare_table.read()) == counts


def test_incremental_features_match_rebuild_and_recover_from_failed_writes(
    spark, warehouse
):
    def read_features():
        return [rows(tables.read(spec)) for spec in CORE_TABLES]

    def recompute_features(run_date):
        events_df = warehouse.events()
        return [
            rows(features.user_daily_activity(events_df, run_date)),
            rows(features.user_product_interactions(events_df, run_date)),
            rows(product_popularity(events_df, warehouse.products(), run_date)),
            rows(co_visitation(events_df, run_date)),
        ]

    visits = [("02-28 23:50", "tea"), ("03-01 00:01", "jam"), ("03-01 00:10", "pie")]
    history = [
        make_event(f"2026-{time}", session_id="s", product_id=item)
        for time, item in visits
    ]
    warehouse.table(schemas.FACT_EVENTS).create(events(spark, *history))
    warehouse.table(schemas.DIM_PRODUCTS).create()
    tables = FeatureTables(warehouse)
    yesterday = date(2026, 3, 30)
    tables.rebuild(warehouse.events(), yesterday)
    late_event = {
        "session_id": "s",
        "product_id": "jam",
        "event_ts": "2026-03-01T00:05:00Z",
    }
    batch_df = make_df(
        spark, schemas.RAW_MESSAGES, make_message_records([json.dumps(late_event)])
    )

    features_before = read_features()
    with failed_write_of("product_popularity"):
        merges.merge_new_events(warehouse, batch_df, CORE_TABLES)
    assert read_features() == features_before and warehouse.events().count() == 3

    base_files = [
        path
        for spec in CORE_TABLES
        for path in list_data_files(warehouse.table(spec).path)
    ]
    for _ in range(2):
        merges.merge_new_events(warehouse, batch_df, CORE_TABLES)
    with failed_write_of("co_visitation"):
        tables.move_to(RUN_DATE)
    assert (
        read_features() == recompute_features(yesterday)
        and warehouse.events().count() == 4
    )
    assert all(path.exists() for path in base_files)

    for _ in range(2):
        tables.move_to(RUN_DATE)
    assert read_features() == recompute_features(RUN_DATE)
    assert rows(warehouse.read(schemas.CO_VISITATION)) == [("jam", "pie", 2)]
    assert rows(warehouse.read(schemas.RARE_PAIRS)) == [("jam", "jam", 1)]
    assert warehouse.read(schemas.SESSION_VISITS).count() == 3
