import json
import random
import uuid
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfwise.operators import messages
from shelfwise.queries import loading
from shelfwise.sources.schemas import RAW_MESSAGES
from shelfwise.sources.streams import kafka_messages
from tests.helpers import at, make_df, make_message_records, collect_records, rows

ACCEPTED_PAYLOADS = {
    "{}": {
        "quantity": 1,
        "attributes": "{}",
        "sent_event_id": None,
        "event_date": None,
    },
    ' \n{"user_id": " u 1 "}\t': {"user_id": " u 1 "},
    '{"User_ID": "x", "event_date": "2020-02-02"}': {
        "user_id": None,
        "event_date": None,
    },
    '{"source": "a", "source": "b"}': {"source": "b"},
    '{"quantity": "two", "quantity": 2}': {"quantity": 2},
    '{"session_id": 17, "user_id": true}': {"session_id": "17", "user_id": "true"},
    '{"product_id": [1, "a"]}': {"product_id": '[1,"a"]'},
    '{"event_id": "x"}': {"sent_event_id": "x"},
    '{"event_id": 12}': {"sent_event_id": "12"},
    '{"event_id": "0"}': {"sent_event_id": "0"},
    '{"event_id": "false"}': {"sent_event_id": "false"},
    '{"event_id": ""}': {"sent_event_id": None},
    '{"event_id": 0}': {"sent_event_id": None},
    '{"event_id": false}': {"sent_event_id": None},
    '{"event_id": null}': {"sent_event_id": None},
    '{"quantity": null, "attributes": null}': {"quantity": None, "attributes": "null"},
    '{"quantity": 0}': {"quantity": 0},
    '{"quantity": "-9999999999"}': {"quantity": -9_999_999_999},
    '{"price": "18.75"}': {"price": Decimal("18.75")},
    '{"price": 4e1}': {"price": Decimal(40)},
    '{"price": 0.0000000015}': {"price": Decimal("0.000000002")},
    '{"price": 999999999999999999.123456789}': {
        "price": Decimal("999999999999999999.123456789")
    },
    '{"price": 1.23456789123456789e8}': {"price": Decimal("123456789.123456789")},
    f'{{"event_id": {"1234567890" * 4}}}': {"sent_event_id": "1234567890" * 4},
    '{"event_id": -0.0e7, "user_id": 1E+400}': {
        "sent_event_id": None,
        "user_id": "1E+400",
    },
    '{"attributes": {"a": 1e999 }}': {"attributes": '{"a":1e999}'},
    '{"attributes": 2e-999, "source": [1e1]}': {
        "attributes": "2e-999",
        "source": "[1e1]",
    },
    r'{"attributes": ["\\", "\":1e5,", 7e0]}': {"attributes": r'["\\","\":1e5,",7e0]'},
    '{"attributes": "{}"}': {"attributes": '"{}"'},
    '{"attributes": {"a": {"b": 1, "b": [1, 2]}}}': {"attributes": '{"a":{"b":[1,2]}}'},
    '{"event_ts": "2025-11-19T23:30:00-03:00"}': {
        "event_ts": at("2025-11-20 02:30"),
        "event_date": date(2025, 11, 19),
    },
    '{"event_ts": "2025-11-19T15:12:00.123456Z"}': {
        "event_ts": at("2025-11-19 15:12:00.123456")
    },
    '{"event_ts": "2025-11-19T15:12:07"}': {"event_ts": at("2025-11-19 15:12:07")},
    '{"event_ts": "2025-11-19T15:12"}': {"event_ts": at("2025-11-19 15:12")},
    '{"event_ts": "2025-11-19T15:12+0530"}': {"event_ts": at("2025-11-19 09:42")},
    '{"event_ts": "2025-11-19T15:12:00,5+01"}': {
        "event_ts": at("2025-11-19 14:12:00.5")
    },
}

# Synthetic payloads that are intentionally malformed.
REJECTED_PAYLOADS = {
    "bad_utf8": [b"\xff", b'{"user_id": "\xe7"}', b'{"user_id": "\xed\xa0\x80"}'],
    "bad_json": [
        *(
            "",
            " ",
            "{bad",
            "{'a': 1}",
            '{"a": 1,}',
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "x\ny"}',
        ),
        *("{} x", "{}{}", "{},{}", "{}]", "{},1]", "{} // note", "[" * 5000),
        *(
            '{"a": 1, 1e5: 2}',
            '{"a": 01e5}',
            '{"a": 1.e5}',
            '{"a": 1e}',
            '{"a": 1e5.1}',
        ),
    ],
    "not_object": ["[{}]", "null", "7", '"{}"'],
    "bad_value": [
        *(
            f'{{"event_ts": {value}}}'
            for value in ('"soon"', '""', "1774600000000", "{}")
        ),
        *(
            f'{{"event_ts": "{text}"}}'
            for text in ("2026-03-01", "2026-02-30T10:00:00Z")
        ),
        *(
            f'{{"quantity": {value}}}'
            for value in ("2.5", '""', "10000000000", "true", '"1\\n"')
        ),
        *(f'{{"quantity": {value}}}' for value in ("2.0", '"2.0"', "1e2", '"1e2"')),
        *(
            f'{{"price": {value}}}'
            for value in ("1e18", '"1,5"', '"NaN"', '"1e-999999999"', "[]")
        ),
    ],
}
PAYLOADS = [
    *ACCEPTED_PAYLOADS,
    *(payload for group in REJECTED_PAYLOADS.values() for payload in group),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, RAW_MESSAGES, make_message_records(PAYLOADS))


@pytest.fixture(scope="module")
def parsed(raw):
    return {
        PAYLOADS[row["message_id"]]: row
        for row in collect_records(messages.parse_messages(raw))
    }


@pytest.mark.parametrize("payload", ACCEPTED_PAYLOADS)
def test_valid_payloads_parse_to_typed_columns(parsed, payload):
    expected = {"reason": None, **ACCEPTED_PAYLOADS[payload]}
    assert {column: parsed[payload][column] for column in expected} == expected


@pytest.mark.parametrize("reason", REJECTED_PAYLOADS)
def test_invalid_payloads_have_expected_rejection_reason(parsed, reason):
    actual = {
        payload: parsed[payload]["reason"] for payload in REJECTED_PAYLOADS[reason]
    }
    assert actual == dict.fromkeys(REJECTED_PAYLOADS[reason], reason)


def test_json_validation_matches_python_on_fuzzed_payloads(spark):
    # Fuzz a synthetic payload by mutating it at a random position.
    valid_payload = '{"user_id": "u\\u00e9", "attributes": {"tags": [1.5, null, true]}}'
    rng, payloads = random.Random(1), []
    for _ in range(2000):
        position = rng.randint(0, len(valid_payload))
        char = rng.choice(["", *'"\\,:{}[] \n\0e-0./'])
        payloads.append(
            valid_payload[:position]
            + char
            + valid_payload[position + rng.randint(0, 1) :]
        )

    def get_expected_reason(payload: str) -> str | None:
        try:
            json.loads(payload)
        except ValueError:
            return "bad_json"
        return None

    parsed_df = messages.parse_messages(
        make_df(spark, RAW_MESSAGES, make_message_records(payloads))
    )
    assert rows(parsed_df, "message_id", "reason") == list(
        enumerate(map(get_expected_reason, payloads))
    )


def test_large_payload_preserves_numeric_literals(spark):
    attributes = "[" + '"text",1.5,' * 50_000 + "1e999]"
    batch_df = make_df(
        spark, RAW_MESSAGES, make_message_records([f'{{"attributes": {attributes}}}'])
    )
    assert rows(messages.normalize_events(batch_df), "attributes") == [(attributes,)]


def test_dead_letters_preserve_raw_bytes_of_all_rejected_messages(raw):
    dead_letters = rows(
        messages.dead_letters(messages.parse_messages(raw)), "message_id", "payload"
    )
    assert dead_letters == rows(raw, "message_id", "payload")[len(ACCEPTED_PAYLOADS) :]
    assert messages.normalize_events(raw).count() == len(ACCEPTED_PAYLOADS)


def test_missing_event_ids_are_random_unless_derived_from_message(spark):
    redelivered_df = make_df(
        spark, RAW_MESSAGES, make_message_records(["{}", "{}"]) * 3
    )
    random_ids = {
        uuid.UUID(row["event_id"])
        for row in collect_records(messages.normalize_events(redelivered_df))
    }
    assert [event_id.version for event_id in random_ids] == [4] * 6

    deterministic_df = messages.accepted_events(
        messages.parse_messages(redelivered_df), missing_id=messages.message_uuid()
    )
    assert (
        len({uuid.UUID(row["event_id"]) for row in collect_records(deterministic_df)})
        == 2
    )


def test_sample_message_parsing_matches_python(spark, shop_dir):
    raw_messages = pq.read_table(f"{shop_dir}/raw_messages.parquet").to_pylist()
    payloads = {message["message_id"]: message["payload"] for message in raw_messages}
    accepted = collect_records(loading.normalize_events(spark, shop_dir))
    rejected = collect_records(loading.dead_letters(spark, shop_dir))

    assert Counter(row["message_id"] for row in accepted + rejected) == Counter(
        message["message_id"] for message in raw_messages
    )
    for row in accepted:
        payload = json.loads(payloads[row["message_id"]])
        for key in messages.TEXT_KEYS:
            assert row[key] == (None if payload.get(key) is None else str(payload[key]))
        event_ts = payload.get("event_ts")
        quantity = payload.get("quantity", 1)
        price = payload.get("price")
        assert row["sent_event_id"] == (payload.get("event_id") or None)
        assert row["event_id"] == (
            payload.get("event_id") or str(uuid.UUID(row["event_id"]))
        )
        assert row["event_ts"] == (event_ts and datetime.fromisoformat(event_ts))
        assert row["event_date"] == (event_ts and date.fromisoformat(event_ts[:10]))
        assert row["quantity"] == (None if quantity is None else int(quantity))
        assert row["price"] == (None if price is None else Decimal(str(price)))
        assert json.loads(row["attributes"]) == payload.get("attributes", {})


def test_kafka_records_become_messages_with_distinct_ids(spark):
    publish_ts = at("2026-03-30 12:00")
    kafka_df = make_df(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        [(0, 1, publish_ts, b"{}"), (1, 1, publish_ts, None)],
    )
    assert kafka_messages(kafka_df).dtypes == list(RAW_MESSAGES.types.items())
    assert rows(kafka_messages(kafka_df)) == [
        (1, publish_ts, b"{}"),
        (2**48 + 1, publish_ts, b""),
    ]
