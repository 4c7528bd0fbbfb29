"""Parse raw JSON payloads into typed events, in both batch and streaming jobs.

Parsing uses built-in Spark expressions and never fails on malformed input: an invalid payload is
tagged with a ``reason`` instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.documents import (
    NUMBER_MARKER,
    prevent_inlining,
    protect_numbers,
    restore_numbers,
    with_parsed_json,
)
from shelfwise.functions.money import MONEY
from shelfwise.functions.parallelism import ensure_parallelism
from shelfwise.sources.schemas import DEAD_LETTERS, FACT_EVENTS

TEXT_KEYS = ("user_id", "session_id", "product_id", "event_type", "currency", "source")

# Fields are read as strings, or as variants to distinguish missing, null and string values.
PAYLOAD_TYPE = (
    "struct<{}, event_id: variant, quantity: variant, attributes: variant>".format(
        ", ".join(f"{key}: string" for key in (*TEXT_KEYS, "event_ts", "price"))
    )
)

# Defaults for fields that are missing from the payload.
DEFAULT_QUANTITY = 1
DEFAULT_ATTRIBUTES = "{}"
# JSON values of event_id that count as missing, in addition to null and the empty string.
BLANK_IDS = ("0", "0.0", "false", "[]", "{}")

ISO_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
QUANTITY_PATTERN = r"\A[+-]?\d{1,10}\z"
NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?\z"
# A price may have up to 18 integer digits.
ACCEPTED_PRICE_TYPE = "decimal(27,9)"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed event columns, ``sent_event_id`` and ``reason`` to rows with a ``payload``.

    ``reason`` is null for a valid payload, and otherwise the first of ``bad_utf8``,
    ``bad_json``, ``not_object`` and ``bad_value`` that applies.
    """
    decoded = ensure_parallelism(messages).selectExpr(
        "*", "try_validate_utf8(string(payload)) _text"
    )
    protected = decoded.selectExpr("*", f"{protect_numbers('_text')} AS _protected")
    converters = {
        "event_ts": _parse_timestamp_sql,
        "quantity": _parse_quantity_sql,
        "price": _price,
    }
    field_exprs = {
        key: f"string(_sent.{key})" for key in ("event_id", *TEXT_KEYS, *converters)
    }
    field_exprs["attributes"] = "to_json(_sent.attributes)"
    typed = (
        with_parsed_json(protected, "_protected", "_json", PAYLOAD_TYPE)
        .selectExpr("*", "_json.object AS _sent")
        .selectExpr(
            "*", *(f"{expr} AS _marked_{key}" for key, expr in field_exprs.items())
        )
        .selectExpr(
            "*",
            *(f"{restore_numbers(f'_marked_{key}')} AS _{key}" for key in field_exprs),
        )
        .selectExpr(
            "*",
            *(f"{convert(f'_{key}')} AS {key}" for key, convert in converters.items()),
        )
    )
    cast_failed = " OR ".join(
        f"(_{key} IS NOT NULL AND {key} IS NULL)" for key in converters
    )
    reason = f"""
        CASE WHEN _text IS NULL THEN 'bad_utf8'
             WHEN _json IS NULL THEN 'bad_json'
             WHEN _sent IS NULL THEN 'not_object'
             WHEN {cast_failed} THEN 'bad_value'
        END"""
    sent_event_id = f"""
        CASE WHEN _marked_event_id RLIKE '^{NUMBER_MARKER}[-0.]+([eE]|$)' THEN NULL
             WHEN _event_id NOT IN {BLANK_IDS} OR schema_of_variant(_sent.event_id) = 'STRING'
             THEN nullif(_event_id, '')
        END"""
    return typed.select(
        *messages.columns,
        F.expr(f"{prevent_inlining(reason)} AS reason"),
        F.expr(f"{sent_event_id} AS sent_event_id"),
        *(F.col(f"_{key}").alias(key) for key in TEXT_KEYS),
        "event_ts",
        # Use the date as sent by the client, which may differ from the UTC date.
        F.expr("try_cast(left(_event_ts, 10) AS date) AS event_date"),
        F.expr(f"if(_sent.quantity IS NULL, {DEFAULT_QUANTITY}, quantity) AS quantity"),
        "price",
        F.coalesce("_attributes", F.lit(DEFAULT_ATTRIBUTES)).alias("attributes"),
    )


def accepted_events(
    parsed: DataFrame, *extra_cols: str, missing_id: Column | None = None
) -> DataFrame:
    """Return the valid rows from `parse_messages` as events, preceded by ``extra_cols``.

    Events sent without an id get ``missing_id``, by default a random UUID.
    """
    if missing_id is None:
        # A retried task regenerates the same random values, possibly for different messages.
        missing_id = _deterministic_uuid("uuid(), message_id", version=4)
    event_id = F.coalesce("sent_event_id", missing_id)
    return (
        parsed.filter("reason IS NULL")
        .withColumn("event_id", event_id)
        .selectExpr(*extra_cols, *FACT_EVENTS.columns)
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_messages` with their reason and original payload."""
    return parsed.filter("reason IS NOT NULL").select(*DEAD_LETTERS.columns)


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out payloads that `dead_letters` does not need, halving the size of a parsed batch."""
    return parsed.withColumn("payload", F.expr("nvl2(reason, payload, NULL)"))


def normalize_events(messages: DataFrame) -> DataFrame:
    """Return one typed event per valid delivery, with ``message_id`` and ``sent_event_id``."""
    return accepted_events(parse_messages(messages), "message_id", "sent_event_id")


def fallback_event_id() -> Column:
    """Derive a fallback event id from the message id, so it is stable across redeliveries."""
    return F.expr("'msg-' || message_id")


def message_uuid() -> Column:
    """Return a name-based UUID that is stable when the same message is reprocessed."""
    return _deterministic_uuid("message_id, unix_micros(publish_ts)", version=3)


def _deterministic_uuid(values_sql: str, version: int) -> Column:
    digest = F.expr(f"md5(concat_ws(':', {values_sql}))")
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, rf"$1-$2-\{version}$3-8$4-$5")


def _parse_timestamp_sql(text: str) -> str:
    """Build SQL to parse an ISO-8601 timestamp.

    Spark's cast requires seconds and needs an explicit zone to read the value as UTC, so both are
    added when missing.
    """
    missing_seconds = f"if(substr({text}, 17, 1) = ':', '', ':00')"
    with_seconds = f"overlay({text} PLACING {missing_seconds} FROM 17 FOR 0)"
    zone = f"if(trim('0123456789:.,' FROM substr({text}, 12)) = '', 'Z', '')"
    value = f"try_cast(replace({with_seconds}, ',', '.') || {zone} AS timestamp)"
    return f"if({text} RLIKE r'{ISO_DATETIME_PATTERN}', {value}, NULL)"


def _parse_quantity_sql(text: str) -> str:
    """Build SQL to parse a quantity, which must be a quoted or unquoted integer literal.

    The JSON parser renders 2.0 as 2, so the variant type is checked to reject decimals.
    """
    is_integer = f"{text} RLIKE r'{QUANTITY_PATTERN}' AND schema_of_variant(_sent.quantity) NOT LIKE 'DEC%'"
    return f"if({is_integer}, try_cast({text} AS bigint), NULL)"


def _price(text: str) -> str:
    value = f"cast(try_cast({text} AS {ACCEPTED_PRICE_TYPE}) AS {MONEY})"
    return f"if({text} RLIKE r'{NUMBER_PATTERN}', {value}, NULL)"
