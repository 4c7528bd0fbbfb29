"""Every query with a reference SQL implementation must match its DuckDB result."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise.queries.catalog import find_queries
from tests.awkward_shop import generate_edge_case_tables
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    rows,
)


@pytest.fixture(scope="module")
def tables(shop_dir, tmp_path_factory) -> str:
    """Return a directory holding the sample dataset with edge-case rows added to every table."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for spec, records in generate_edge_case_tables():
        edge_cases = make_arrow_table(spec, records)
        sample = pq.read_table(f"{shop_dir}/{spec.name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), tables_dir / f"{spec.name}.parquet"
        )
    return str(tables_dir)


def get_query_sql_pairs():
    """Pair each query with the matching SQL constant in its sibling `_sql` module, if any."""
    for name, query in find_queries().items():
        sql_module = f"{query.__module__}_sql"
        if sql := find_spec(sql_module) and getattr(
            import_module(sql_module), name.upper(), None
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_query_sql_pairs()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    with connect_duckdb(tables) as connection:
        expected = connection.sql(sql).to_arrow_table()
    result_df = query(spark, tables)

    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(rows(result_df), rows(expected))
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result_df)
