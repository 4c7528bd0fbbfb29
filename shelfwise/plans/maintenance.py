"""Table maintenance: compaction, file layout reports and data quality logging."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parallelism import estimate_partition_count
from shelfwise.functions.times import as_utc
from shelfwise.operators.quality import event_checks
from shelfwise.operators.ranking import with_global_position
from shelfwise.sources.schemas import DQ_RESULTS
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import Table, is_one_of
from shelfwise.sources.warehouse import Warehouse

ROWS_PER_FILE = 4_000_000
# Rewrite large partitions in batches to limit the size of the query plan and the staged copy.
PARTITIONS_PER_REWRITE = 16


def partition_file_stats(table: Table) -> DataFrame:
    """Count each partition's ``files`` and ``rows``, and flag file key ranges that ``overlap``."""
    partition_column = table.spec.partition_by
    cluster_key = F.struct(F.lit(0), *table.spec.cluster_by)
    window = Window.partitionBy(partition_column).orderBy("low", "high")
    return (
        table.read_with_file()
        .groupBy(partition_column, "file")
        .agg(
            F.count("*").alias("rows"),
            F.min(cluster_key).alias("low"),
            F.max(cluster_key).alias("high"),
        )
        .withColumn("overlaps", F.col("low") < F.lag("high").over(window))
        .groupBy(partition_column)
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(rows) AS rows"),
            F.expr("count_if(overlaps) > 0 AS overlap"),
        )
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact and cluster fragmented partitions; return the pre-compaction `partition_file_stats`.

    A partition of any size is rewritten if its files' key ranges overlap, or if it has at least
    twice the target file count. Its file count never increases. If the job is interrupted, the next
    write to the table completes the rewrite from the staged copy.
    """
    table.open_for_changes()
    partition_column = table.spec.partition_by
    stats_before = materialize(partition_file_stats(table))
    target_expr = f"ceil(rows / {rows_per_file})"
    fragmented = stats_before.filter(f"overlap OR files >= 2 * {target_expr}")
    target_counts = dict(
        fragmented.selectExpr(
            f"string({partition_column})", f"least(files, {target_expr})"
        ).collect()
    )

    if small_partitions := [
        value for value, num_files in target_counts.items() if num_files == 1
    ]:
        num_tasks = min(len(small_partitions), estimate_partition_count(table.spark))
        table.rewrite_partitions(
            table.read_partitions(small_partitions),
            lambda rows: rows.repartition(num_tasks, partition_column),
        )
    large_partitions = [
        value for value, num_files in target_counts.items() if num_files > 1
    ]
    for start in range(0, len(large_partitions), PARTITIONS_PER_REWRITE):
        batch = {
            value: target_counts[value]
            for value in large_partitions[start : start + PARTITIONS_PER_REWRITE]
        }
        table.rewrite_partitions(
            table.read_partitions([*batch]),
            partial(_split_into_key_ranges, table, batch),
        )
    return stats_before


def _split_into_key_ranges(
    table: Table, files_of: dict[str | None, int], rows: DataFrame
) -> DataFrame:
    """Range-partition each table partition into its target file count from ``files_of``."""
    partitions = (
        table.by_key_range(
            rows.filter(is_one_of(table.spec.partition_by, [value])), num_files
        )
        for value, num_files in files_of.items()
    )
    return reduce(DataFrame.union, partitions)


def lookup_costs(table: Table, columns: list[str]) -> DataFrame:
    """Estimate the files and rows scanned by an equality lookup on each of ``columns``.

    A reader can skip a file only if the value is outside the file's min/max range. Metrics are
    averaged over the column's distinct non-null values; ``read_amplification`` is the number of
    rows read per matching row.
    """
    stack_args = ", ".join(f"'{column}', string({column})" for column in columns)
    value_counts = materialize(
        table.read_with_file()
        .selectExpr("file", f"stack({len(columns)}, {stack_args}) AS (lookup, value)")
        .groupBy("lookup", "file", "value")
        .count()
    )
    non_null = value_counts.filter("value IS NOT NULL")
    ranked = with_global_position(
        non_null.select("lookup", "value").distinct(), ["lookup", "value"]
    )
    return (
        value_counts.groupBy("lookup", "file")
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(count) AS rows"),
            F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS keyed_rows"),
        )
        .join(ranked.toDF("lookup", "low", "first"), ["lookup", "low"], "left")
        .join(ranked.toDF("lookup", "high", "last"), ["lookup", "high"], "left")
        .withColumn("lookups_served", F.expr("last - first + 1"))
        .groupBy("lookup")
        .agg(
            F.expr("coalesce(max(last) - min(first) + 1, 0) AS distinct_values"),
            F.expr("count(*) AS total_files"),
            F.expr("sum(rows) AS total_rows"),
            F.expr("sum(keyed_rows) AS rows_found"),
            F.expr("sum(double(lookups_served)) AS files_read"),
            F.expr("sum(double(lookups_served) * rows) AS rows_read"),
        )
        .selectExpr(
            "lookup",
            "distinct_values",
            "total_files",
            "total_rows",
            "try_divide(files_read, distinct_values) AS mean_files_read",
            "try_divide(rows_read, distinct_values) AS mean_rows_read",
            "try_divide(rows_read, distinct_values) / total_rows AS share_read",
            "rows_read / rows_found AS read_amplification",
        )
    )


def log_quality_checks(
    warehouse: Warehouse, events: DataFrame, run_ts: datetime
) -> Table:
    """Append the results of the event quality checks to ``dq_results``. Idempotent per ``run_ts``.

    Failed checks are logged as rows and do not fail the job.
    """
    table = warehouse.table(DQ_RESULTS).ensure()
    return table.append_once(
        event_checks(events, run_ts), f"{as_utc(run_ts):%Y%m%dT%H%M%S%f}"
    )
