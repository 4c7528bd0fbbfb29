import shutil
from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import loading, maintenance
from shelfwise.queries import loading as loading_queries
from shelfwise.queries import quality as quality_queries
from shelfwise.sources import schemas, scratch
from shelfwise.sources.files import FileSystem
from shelfwise.sources.merging import sum_by, upsert
from shelfwise.sources.schemas import TableSpec
from shelfwise.sources.tables import (
    SchemaMismatchError,
    Table,
    append_atomically,
    replace_atomically,
)
from shelfwise.sources.warehouse import Warehouse
from tests.helpers import (
    SimulatedCrash,
    crash_in,
    list_data_files,
    failed_write_of,
    make_df,
    sort_rows,
    collect_records,
    rows,
)

SALES = TableSpec(
    "sales", {"day": "date", "shop": "string", "units": "bigint"}, "day", ("shop",)
)
KEYS = ["day", "shop"]
MONDAY = date(2026, 3, 30)
TUESDAY = date(2026, 3, 31)
STORED_ROWS = [(None, None, 1), (MONDAY, "a", 2), (TUESDAY, None, 3), (TUESDAY, "b", 4)]


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table(SALES).create(make_df(spark, SALES, STORED_ROWS))


def test_table_validates_existence_and_schema(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table(SALES).verify()
    table = warehouse.table(SALES).create()
    assert rows(table.verify().read()) == []
    with pytest.raises(FileExistsError):
        table.create()

    mismatched_spec = replace(SALES, types={**SALES.types, "units": "int"})
    with pytest.raises(SchemaMismatchError, match="units is bigint, expected int"):
        warehouse.table(mismatched_spec).verify()
    with pytest.raises(SchemaMismatchError):
        table.append(make_df(spark, mismatched_spec, STORED_ROWS))


def test_table_with_missing_partitioning_is_read_only(spark, warehouse):
    warehouse.table(replace(SALES, partition_by=None)).replace(
        make_df(spark, SALES, STORED_ROWS)
    )
    assert rows(warehouse.table(SALES).verify().read()) == STORED_ROWS
    with pytest.raises(SchemaMismatchError, match="not partitioned by day"):
        warehouse.table(SALES).open_for_changes()


def test_merge_handles_dates_outside_python_range(spark, table):
    far_future_df = spark.sql(
        "SELECT DATE '9999-12-31' + 1 AS day, 'a' AS shop, 1L AS units"
    )
    for batch_id in ("first", "second"):
        table.append_once(far_future_df, batch_id)
    table.rewrite_partitions(sum_by(table.read_partitions_of(far_future_df), KEYS))
    assert rows(table.read().filter("year(day) = 10000").select("units")) == [(2,)]


def test_replace_drops_partitions_missing_from_new_data(spark, table):
    assert (
        rows(table.replace(make_df(spark, SALES, STORED_ROWS[1:2])).verify().read())
        == STORED_ROWS[1:2]
    )
    assert rows(table.replace(make_df(spark, SALES, [])).verify().read()) == []


def test_write_sorts_by_key_range_and_splits_hot_key_across_files(spark, warehouse):
    sales_df = spark.range(9000, numPartitions=8).selectExpr(
        "DATE '2026-03-30' AS day",
        "if(id % 3 = 0, 'hot', string(id)) AS shop",
        "id AS units",
    )
    paths = list_data_files(warehouse.table(SALES).create(sales_df).path)
    shops_per_file = sorted(
        pq.ParquetFile(path).read()["shop"].to_pylist() for path in paths
    )
    assert all(shops == sorted(shops) for shops in shops_per_file)
    assert all(lower[-1] <= upper[0] for lower, upper in pairwise(shops_per_file))
    assert sum("hot" in shops for shops in shops_per_file) > 1


def test_append_once_recovers_from_crash_without_duplicates(spark, table):
    batch_df = make_df(spark, SALES, STORED_ROWS)
    with crash_in(FileSystem, "move", on_call=3), pytest.raises(SimulatedCrash):
        table.append_once(batch_df, "batch")
    for _ in range(2):
        assert rows(table.append_once(batch_df, "batch").read()) == sort_rows(
            STORED_ROWS * 2
        )


def test_upsert_matches_null_keys(spark, table):
    changes = [(None, None, 10), (TUESDAY, None, 30), (TUESDAY, "c", 50)]
    upsert(table, make_df(spark, SALES, changes), KEYS)
    assert rows(table.read()) == sort_rows([*changes, STORED_ROWS[1], STORED_ROWS[3]])


def test_interrupted_rewrite_recovers_deleted_partition_without_loss_or_duplicates(
    table,
):
    untouched_files = list_data_files(f"{table.path}/day={MONDAY}")
    updated_df = table.read_partitions([str(TUESDAY)]).selectExpr(
        *KEYS, "units + 10 AS units"
    )
    with crash_in(Table, "_overwrite"), pytest.raises(SimulatedCrash):
        table.rewrite_partitions(updated_df)
    shutil.rmtree(f"{table.path}/day={TUESDAY}")

    for _ in range(2):
        assert rows(table.open_for_changes().read(), "units") == [
            (1,),
            (2,),
            (13,),
            (14,),
        ]
    assert list_data_files(f"{table.path}/day={MONDAY}") == untouched_files


def test_multi_table_replace_is_atomic_and_isolates_readers(spark, warehouse, table):
    other_table = warehouse.table(SALES.named("other"))
    replace_atomically(
        dict.fromkeys([table, other_table], make_df(spark, SALES, STORED_ROWS)),
        {"run": 1},
    )
    replacements = dict.fromkeys(
        [table, other_table], make_df(spark, SALES, STORED_ROWS[:1])
    )
    snapshot_df = table.read()

    with failed_write_of("other"):
        replace_atomically(replacements, {"run": 2})
    assert (rows(table.read()), rows(other_table.read()), table.note()) == (
        STORED_ROWS,
        STORED_ROWS,
        {"run": 1},
    )

    replace_atomically(replacements, {"run": 2})
    assert rows(table.read()) == rows(other_table.read()) == STORED_ROWS[:1]
    assert rows(snapshot_df) == STORED_ROWS


def test_multi_table_append_is_atomic_and_idempotent(spark, warehouse, table):
    other_table = warehouse.table(SALES.named("other")).create()
    appends = dict.fromkeys([table, other_table], make_df(spark, SALES, STORED_ROWS))
    with failed_write_of("other"):
        append_atomically(appends, "batch")
    assert rows(table.open_for_changes().read()) == STORED_ROWS

    for _ in range(2):
        append_atomically(appends, "batch")
    assert (rows(table.read()), rows(other_table.read())) == (
        sort_rows(STORED_ROWS * 2),
        STORED_ROWS,
    )


def test_compaction_clusters_large_partition_with_few_overlapping_files(
    spark, warehouse
):
    table = warehouse.table(SALES).create()
    for batch in range(5):
        table.append(
            make_df(spark, SALES, [(MONDAY, f"{i:02}-{batch}", 1) for i in range(20)])
        )
    maintenance.compact(table, rows_per_file=10)

    paths = list_data_files(table.path)
    shops_per_file = sorted(
        pq.ParquetFile(path).read()["shop"].to_pylist() for path in paths
    )
    assert sum(map(len, shops_per_file)) == 100 and 1 < len(shops_per_file) <= 5
    assert all(lower[-1] < upper[0] for lower, upper in pairwise(shops_per_file))
    maintenance.compact(table, rows_per_file=10)
    assert list_data_files(table.path) == paths


def test_compaction_merges_small_files_and_splits_large_partitions_by_key(
    spark, warehouse
):
    table = warehouse.table(SALES).create().append(make_df(spark, SALES, STORED_ROWS))
    for batch in range(8):
        monday_rows = [(MONDAY, f"shop-{i:02}", batch) for i in range(20)]
        table.append(make_df(spark, SALES, [*monday_rows, (None, "x", batch)]))
    rows_before = rows(table.read())
    untouched_files = list_data_files(f"{table.path}/day={TUESDAY}")
    assert (
        collect_records(maintenance.lookup_costs(table, ["shop"]))[0]["mean_files_read"]
        > 7
    )

    maintenance.compact(table, rows_per_file=100)

    assert rows(table.read()) == rows_before
    file_stats = rows(maintenance.partition_file_stats(table))
    assert file_stats == [
        (None, 1, 9, False),
        (MONDAY, 2, 161, False),
        (TUESDAY, 1, 2, False),
    ]
    assert list_data_files(f"{table.path}/day={TUESDAY}") == untouched_files
    assert (
        collect_records(maintenance.lookup_costs(table, ["shop"]))[0]["mean_files_read"]
        < 1.2
    )


def test_interrupted_compaction_is_recovered_before_next_append(spark, table):
    batch_df = make_df(spark, SALES, STORED_ROWS)
    table.append(batch_df)
    with crash_in(Table, "_overwrite"), pytest.raises(SimulatedCrash):
        maintenance.compact(table)
    shutil.rmtree(f"{table.path}/day={MONDAY}")

    assert rows(table.append(batch_df).read()) == sort_rows(STORED_ROWS * 3)


def test_lookup_costs_count_files_whose_range_covers_each_value(spark, warehouse):
    table = warehouse.table(SALES).create()
    for shops in (["a", "c"], ["b", "b", None], [None]):
        table.append(make_df(spark, SALES, [(MONDAY, shop, 1) for shop in shops]))
    # Lookups for "a" and "c" scan the first file (2 rows); "b" also scans the second (3 rows).
    assert rows(maintenance.lookup_costs(table, ["day", "shop"])) == [
        ("day", 1, 3, 6, 3.0, 6.0, 1.0, 1.0),
        ("shop", 3, 3, 6, pytest.approx(4 / 3), 3.0, 0.5, 9 / 4),
    ]


def test_compact_fact_events_preserves_data_in_one_file_per_date(
    spark, shop_dir, shop_db
):
    report = loading_queries.compact_fact_events(spark, shop_dir).toArrow()
    expected = shop_db.sql(
        "SELECT event_date, count(*), count(DISTINCT user_id), sum(price), 1 "
        "FROM fact_events GROUP BY event_date"
    )
    assert rows(report.drop_columns("files_before")) == sort_rows(expected.fetchall())
    assert max(report["files_before"].to_pylist()) > 1


def test_event_date_lookup_has_no_read_amplification(spark, shop_dir):
    report_df = quality_queries.clustering_effectiveness(spark, shop_dir)
    amplification = dict(rows(report_df, "lookup", "read_amplification"))
    assert amplification["event_date"] == 1
    assert amplification.keys() == {"event_date", "user_id", "product_id"}


def test_load_writes_nothing_on_schema_mismatch_or_existing_table(
    spark, warehouse, tmp_path
):
    source = Warehouse(spark, str(tmp_path / "source"))
    for spec in schemas.STAR_SCHEMA:
        source.table(
            SALES.named(spec.name) if spec is schemas.DIM_USERS else spec
        ).create()
    with pytest.raises(SchemaMismatchError, match="dim_users"):
        loading.load_star_schema(warehouse, source)
    assert not Path(warehouse.root).exists()

    with pytest.raises(FileExistsError):
        loading.load_star_schema(source)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse.scratch(spark).root.startswith(checkpoint_dir)
    assert checkpoint_dir in scratch.store(spark.range(1)).inputFiles()[0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
