"""Synthetic edge-case data for every input table, sampled from few values to force collisions.

Covers nulls in every nullable column, duplicates, ties, empty IDs, characters that sort differently
in byte and UTF-16 order, extreme dates and parameters, and malformed payloads.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta, timezone
from decimal import Decimal

from shelfwise.sources import schemas
from shelfwise.sources.schemas import TableSpec

LABELS = [None, "", "a", "A", "é", "\U0001f600", "￮"]
USERS = [*LABELS, " ", "u|", *(f"user-{i}" for i in range(10))]
PRODUCTS = [*LABELS, "|p", *(f"item-{i}" for i in range(40))]
ORDERS = [None, "", *(f"order-{i}" for i in range(40))]
DAYS = [
    *(date(2026, 3, day) for day in (31, 30, 29, 25, 24, 1)),
    *(date(2026, 2, 28), date(2026, 4, 1), date(1969, 12, 31), date(9999, 12, 20)),
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "5", "5", "-7.5", "0.000000001", "123456789012.987654321"]),
]
ATTRIBUTES = [
    *(
        None,
        "",
        "{",
        "null",
        "[1]",
        "{}",
        '{"device": "a"} x',
        '{"a.b": 1e3, "": true}',
    ),
    *('{"device": "a", "device": "b"}', '{"device": "", "referrer": 7}'),
    '{"device": "é", "referrer": "r", "nested": {"a": 1, "a": 2}}',
]
MAX_INT64 = 2**63 - 1


def generate_edge_case_tables(seed: int = 7) -> list[tuple[TableSpec, list[dict]]]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_rows(count: int, **domains) -> list[dict]:
        return [
            {column: choice(values) for column, values in domains.items()}
            for _ in range(count)
        ]

    def make_timestamp(day: date) -> datetime:
        offset = timedelta(
            minutes=choice([0, 5, 30, 31, 62, 1320]), microseconds=choice([-1, 0, 0, 1])
        )
        return datetime.combine(day, time(), UTC) + offset

    def make_events(count: int) -> list[dict]:
        events = sample_rows(
            count,
            event_id=[None, ""] * 100 + [f"event-{i}" for i in range(500)],
            user_id=USERS,
            session_id=[None, "", "one", "two"],
            product_id=PRODUCTS + PRODUCTS[:8] * 5,
            event_type=["view", "view", "add_to_cart", "purchase", "View", None],
            quantity=[None, 0, -1, 2, 99_999],
            price=AMOUNTS,
            currency=LABELS,
            source=LABELS,
            attributes=ATTRIBUTES,
        )
        for event in events:
            day = choice(DAYS)
            event["event_ts"] = choice([None, *[make_timestamp(day)] * 9])
            event["event_date"] = choice([None, choice(DAYS), *[day] * 8])
        return events

    def make_message(index: int, event: dict) -> dict:
        if event["event_ts"]:
            tz = timezone(timedelta(hours=choice([0, -3, 9])))
            event["event_ts"] = event["event_ts"].astimezone(tz).isoformat()
        fields = {key: value for key, value in event.items() if rng.random() < 0.9}
        encoded = json.dumps(fields, default=str).encode()
        payload = choice(
            [*[encoded] * 12, encoded[:-3], encoded * 2, b"\xff", b"", b"[]"]
        )
        return {
            "message_id": -index,
            "publish_ts": make_timestamp(choice(DAYS[:4])),
            "payload": payload,
        }

    def make_embeddings(id_col: str, ids: list) -> list[dict]:
        def make_vector() -> list[float]:
            random_vector = [rng.randrange(-512, 512) / 512 for _ in range(32)]
            return choice([[0.0] * 32, [0.5] * 32, *[random_vector] * 5])

        return [
            {id_col: id_, "embedding": make_vector()} for id_ in ids if id_ is not None
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[: len(rows) // 10] + rows[:1] * 20

    requests = sample_rows(
        120,
        requested_at=[make_timestamp(DAYS[0])],
        endpoint=["recommend", "recommend", "similar", "trending", "top_category"],
        user_id=[*USERS, "idle", "unknown"],
        product_id=PRODUCTS,
        category=[*LABELS, "unknown"],
        top_k=[None, None, 0, 1, 3, 50, MAX_INT64],
        alpha=[None, None, 0.0, -0.0, 0.5, 1.0, 2.0, float("nan")],
        page_offset=[None, None, 0, 2, -1, MAX_INT64],
    )
    products = sample_rows(
        80,
        product_id=[*PRODUCTS[:35], "never seen"],
        sku=LABELS,
        category=LABELS,
        brand=LABELS,
        price=AMOUNTS,
        is_active=[None, True, True, False],
        updated_at=[None, make_timestamp(DAYS[0])],
    )
    orders = sample_rows(
        50,
        order_id=ORDERS,
        user_id=USERS,
        order_date=[None, *DAYS[:2]],
        order_total=AMOUNTS,
        status=[*["completed"] * 5, "Completed", None],
    )
    order_items = sample_rows(
        400,
        order_id=ORDERS + ORDERS[2:4] * 30,
        product_id=PRODUCTS,
        quantity=[None, 1, 1, 1, -1],
        unit_price=AMOUNTS,
        currency=LABELS[:3],
    )
    return [
        (schemas.FACT_EVENTS, add_duplicates(make_events(1500))),
        (
            schemas.RAW_MESSAGES,
            add_duplicates(
                [make_message(*args) for args in enumerate(make_events(400), 1)]
            ),
        ),
        (
            schemas.DIM_USERS,
            sample_rows(30, user_id=USERS[:14], country=LABELS, device_type=LABELS),
        ),
        (schemas.DIM_PRODUCTS, add_duplicates(products)),
        (schemas.FACT_ORDERS, add_duplicates(orders)),
        (schemas.FACT_ORDER_ITEMS, add_duplicates(order_items)),
        (schemas.PRODUCT_EMBEDDINGS, make_embeddings("product_id", PRODUCTS[:42])),
        (schemas.USER_EMBEDDINGS, make_embeddings("user_id", [*USERS[:15], "idle"])),
        (
            schemas.RECOMMENDATION_REQUESTS,
            [{"request_id": -i, **request} for i, request in enumerate(requests, 1)],
        ),
    ]
