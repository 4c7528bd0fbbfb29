import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from shelfwise.operators import co_visitation as pairing
from tests.helpers import (
    RUN_DATE,
    at,
    make_event,
    events,
    make_df,
    sort_rows,
    get_physical_plan,
    rows,
)

VISIT_SCHEMA = (
    "session_id string, event_ts timestamp, event_id string, product_id string"
)


def generate_random_visits(seed: int, count: int) -> list[tuple]:
    """Generate dense sessions near the epoch with duplicates, time ties, nulls and boundary gaps."""
    rng = random.Random(seed)
    visits = [
        (
            rng.choice(["hot", "hot", "hot", "", "other"]),
            at("1969-12-31 22:00")
            + timedelta(
                minutes=rng.choice(
                    [*range(0, 300, 31), *range(100, 140), 1050, 1100, 1113]
                ),
                microseconds=rng.choice([-1, 0, 0, 1]),
            ),
            rng.choice([None, "e1", "e2"]),
            rng.choice([None, *"abcdef"]),
        )
        for _ in range(count)
    ]
    return visits + visits[:5] * 3


def brute_force_co_visitation(visits: list[tuple]) -> Counter:
    return Counter(
        (earlier[3], later[3])
        for earlier, later in combinations(sort_rows(visits), 2)
        if earlier[0] == later[0] and later[1] - earlier[1] < timedelta(minutes=31)
    )


def counts_to_rows(counts: Counter) -> list[tuple]:
    return sort_rows((*pair, count) for pair, count in counts.items())


def test_pairs_require_gap_under_31_minutes_and_at_least_two_occurrences(spark):
    product_by_time = {
        "10:00:00": "a",
        "10:10:00": "b",
        "10:30:59.999999": "b",
        "10:31:00": "c",
    }
    session_events = [
        make_event(f"2026-03-19 {time}", session_id=session_id, product_id=product)
        for time, product in product_by_time.items()
        for session_id in ("s", None)
    ]
    result_df = pairing.co_visitation(events(spark, *session_events), RUN_DATE)
    assert rows(result_df) == [("a", "b", 2), ("b", "c", 2)]


@pytest.mark.parametrize("crowded_above", [1000, 25, 0], ids=["none", "some", "all"])
def test_pair_counts_match_brute_force_at_any_skew_threshold(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(pairing, "CROWDED_SLOT_EVENTS", crowded_above)
    monkeypatch.setattr(pairing, "SLICE_MARKS", 7)
    visits = generate_random_visits(crowded_above, 400)
    assert rows(
        pairing.pair_counts(make_df(spark, VISIT_SCHEMA, visits))
    ) == counts_to_rows(brute_force_co_visitation(visits))


@pytest.mark.parametrize("crowded_above", [1000, 25], ids=["none", "some"])
def test_incremental_pair_counts_match_brute_force_delta(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(pairing, "CROWDED_SLOT_EVENTS", crowded_above)
    existing_visits = generate_random_visits(1, 200)
    new_visits = generate_random_visits(2, 12) + existing_visits[:2]
    delta_df = pairing.incremental_pair_counts(
        make_df(spark, VISIT_SCHEMA, existing_visits),
        make_df(spark, VISIT_SCHEMA, new_visits),
    )
    assert rows(delta_df) == counts_to_rows(
        brute_force_co_visitation(existing_visits + new_visits)
        - brute_force_co_visitation(existing_visits)
    )


def test_incremental_pairs_are_shuffled_once(spark):
    existing_df, new_df = (
        make_df(spark, VISIT_SCHEMA, generate_random_visits(seed, 10))
        for seed in (1, 2)
    )
    plan_lines = get_physical_plan(
        pairing.incremental_pair_counts(existing_df, new_df)
    ).splitlines()
    assert sum("Exchange" in line and "product_a" in line for line in plan_lines) == 1


def test_same_timestamp_burst_is_counted_without_materializing_pairs(spark):
    num_events = 100_000
    burst_df = spark.range(num_events).selectExpr(
        "'bot' AS session_id",
        "timestamp_seconds(0) AS event_ts",
        "lpad(id, 6, '0') AS event_id",
        "if(id % 2 = 0, 'even', 'odd') AS product_id",
    )
    events_per_product = num_events // 2
    self_pair_count = events_per_product * (events_per_product - 1) // 2
    assert rows(pairing.pair_counts(burst_df)) == [
        ("even", "even", self_pair_count),
        ("even", "odd", self_pair_count + events_per_product),
        ("odd", "even", self_pair_count),
        ("odd", "odd", self_pair_count),
    ]
