"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfwise.sources.schemas import FACT_EVENTS, TableSpec
from shelfwise.sources.tables import Table

RUN_DATE = date(2026, 3, 31)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(38,9)": pa.decimal128(38, 9),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing mid-run."""


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(spec: TableSpec, records) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples of all columns."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in spec.types.items()}
    )
    dicts = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, schema)


def make_df(spark, schema: TableSpec | str, records) -> DataFrame:
    if isinstance(schema, str):
        schema = TableSpec(
            "rows", dict(column.split() for column in schema.split(", "))
        )
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_event(
    time: str | datetime | None = "2026-03-20 12:00", kind="view", **columns
) -> dict:
    """Build an event record. ``event_date`` defaults to the date of its UTC timestamp."""
    event_ts = at(time) if isinstance(time, str) else time
    if columns.get("price") is not None:
        columns["price"] = Decimal(columns["price"])
    day = event_ts.date() if event_ts else None
    return {
        "event_ts": event_ts,
        "event_date": day,
        "event_type": kind,
        "quantity": 1,
        **columns,
    }


def events(spark, *records: dict) -> DataFrame:
    return make_df(spark, FACT_EVENTS, records)


def make_message_records(payloads, first_id: int = 0) -> list[tuple]:
    return [
        (
            message_id,
            at("2026-03-30 12:00"),
            text.encode() if isinstance(text, str) else text,
        )
        for message_id, text in enumerate(payloads, first_id)
    ]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(tuples) -> list[tuple]:
    def sort_key(value):
        return (
            (0,)
            if value is None
            else (1, round(value, 7) if type(value) is float else value)
        )

    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def list_data_files(data_dir: str) -> list[Path]:
    return sorted(path for path in Path(data_dir).rglob("*.parquet") if path.is_file())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def crash_in(owner, method: str, on_call: int = 1):
    """Patch a method to raise `SimulatedCrash` instead of running its ``on_call``-th call."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == on_call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, crash_on_nth_call):
        yield


def inject_write_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises at execution time, failing the job that writes the DataFrame."""
    return df.filter("assert_true(rand() < 0) IS NULL")


@contextmanager
def failed_write_of(table_name: str):
    """Inject a failure into the given table's write job and assert that the error is raised."""
    original = Table._conform

    def patched_conform(table: Table, df: DataFrame) -> DataFrame:
        return original(
            table, inject_write_failure(df) if table.spec.name == table_name else df
        )

    with mock.patch.object(Table, "_conform", patched_conform), pytest.raises(
        Exception, match="not true"
    ):
        yield
