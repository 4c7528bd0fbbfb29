"""Create and load the star schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY
from shelfwise.operators.dimensions import find_missing_products, find_missing_users
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.schemas import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_EVENTS,
    STAR_SCHEMA,
    TableSpec,
)
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import Table
from shelfwise.sources.warehouse import Warehouse


def load_star_schema(warehouse: Warehouse, source: Warehouse | None = None) -> None:
    """Create the three fact tables and two dimensions, either empty or loaded from ``source``.

    Nothing is written if any target table already exists or a source table has a schema mismatch.
    """
    existing_tables = [
        spec.name for spec in STAR_SCHEMA if warehouse.table(spec).exists()
    ]
    if existing_tables:
        raise FileExistsError(
            f"{warehouse.root} already holds {', '.join(existing_tables)}"
        )
    if source:
        run_concurrently(
            warehouse.spark, lambda spec: source.table(spec).verify(), STAR_SCHEMA
        )
    run_concurrently(
        warehouse.spark,
        lambda spec: warehouse.table(spec).create(
            source.read(spec) if source else None
        ),
        STAR_SCHEMA,
    )


def copy_to_scratch_warehouse(source: Warehouse) -> Warehouse:
    """Copy events and products to a new warehouse in shared scratch storage, for trial runs."""
    scratch = Warehouse.scratch(source.spark)
    scratch.table(FACT_EVENTS).create().append(source.events())
    scratch.table(DIM_PRODUCTS).create(source.products())
    return scratch


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct id count and total amount for each table and partition."""

    def compute_totals(spec: TableSpec) -> DataFrame:
        amount_expr = next(
            (column for column, dtype in spec.types.items() if dtype == MONEY), "NULL"
        )
        return (
            warehouse.read(spec)
            .groupBy(*filter(None, [spec.partition_by]))
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"count(DISTINCT {spec.columns[0]}) AS distinct_ids"),
                F.expr(f"sum(cast({amount_expr} AS {MONEY})) AS amount"),
            )
            .selectExpr(
                f"'{spec.name}' AS table_name",
                f"{spec.partition_by or 'date(NULL)'} AS partition_date",
                "row_count",
                "distinct_ids",
                "amount",
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(warehouse.spark, compute_totals, STAR_SCHEMA),
    )


def backfill_products(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Insert and return the products in ``events`` that are missing from the product dimension."""
    table = warehouse.table(DIM_PRODUCTS)
    return _insert_partial_rows(table, find_missing_products(events, table.read()))


def backfill_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Insert and return the users in ``events`` that are missing from the user dimension."""
    table = warehouse.table(DIM_USERS)
    return _insert_partial_rows(table, find_missing_users(events, table.read()))


def _insert_partial_rows(table: Table, rows: DataFrame) -> DataFrame:
    rows = materialize(rows)
    missing_columns = {
        column: F.lit(None).cast(dtype)
        for column, dtype in table.spec.types.items()
        if column not in rows.columns
    }
    table.append(rows.withColumns(missing_columns))
    return rows
