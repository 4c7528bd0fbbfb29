"""Ranking and row numbering that never sort a whole table or skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_null_safe
from shelfwise.sources.scratch import materialize

Order = Sequence[Column | str]

# Below this threshold Spark applies a window group limit in each task, before the shuffle.
GROUP_LIMIT = 1000
# monotonically_increasing_id uses this many low bits for the row number, below the partition ID.
ROW_BITS = 33
CHUNK_ROWS = 4000


def top_n(rows: DataFrame, n: int, order: Order, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` rows of each ``per`` group, or of the table, with a 1-based ``rank``."""
    if n < 1:
        raise ValueError(f"a list needs at least one place, got {n}")
    if n >= GROUP_LIMIT:
        return _top_n_large(rows, n, order, per)
    if not per:
        rows = rows.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {n}")


def top_n_by_group_limit(
    rows: DataFrame, length: str, asked: DataFrame, order: Order, per: Sequence[str]
) -> DataFrame:
    """Apply `top_n` with a per-group limit read from the column named by ``length``.

    ``asked`` must be cheap to scan and have the same values in that column. Small limits are
    applied within each task and large ones use a distributed sort, so a group with a large limit
    does not slow down the others.
    """
    is_small = F.col(length) < GROUP_LIMIT
    max_small_n, max_n = asked.agg(
        F.max(F.when(is_small, F.col(length))), F.max(length)
    ).first()
    ranked = top_n(rows.filter(is_small), max(max_small_n or 1, 1), order, per)
    if max_n != max_small_n:
        ranked = ranked.unionByName(top_n(rows.filter(~is_small), max_n, order, per))
    return ranked.filter(F.col("rank") <= F.col(length))


def _top_n_large(
    rows: DataFrame, n: int, order: Order, per: Sequence[str]
) -> DataFrame:
    indexed = with_global_position(rows, [*per, *order])
    if per:
        group_offsets = indexed.groupBy(*per).agg(F.min("position").alias("_start"))
        indexed = join_null_safe(indexed, group_offsets, per, "inner")
    rank = F.expr("position - _start + 1" if per else "position + 1")
    return (
        indexed.filter(rank <= n)
        .withColumn("rank", rank.cast("int"))
        .drop("position", "_start")
    )


def with_global_position(rows: DataFrame, order: Order) -> DataFrame:
    """Add each row's 0-based ``position`` in the global sort order.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected, to convert local row numbers to global ones. Evaluates eagerly.
    """
    indexed = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = f"cast(shiftright(_serial, {ROW_BITS}) AS int)"
    sizes = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    position = F.expr(f"{offset_sql} + _serial % {2**ROW_BITS}")
    return indexed.withColumn("position", position).drop("_serial")


def with_global_lag(rows: DataFrame, order: Order, columns: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` of the preceding row in the global sort order.

    The lag runs over bounded chunks, each of which includes the last row of the preceding chunk.
    """
    chunk_id = f"position div {CHUNK_ROWS}"
    next_row_chunk_id = f"(position + 1) div {CHUNK_ROWS}"
    previous = F.lag(F.struct(*columns)).over(
        Window.partitionBy("_chunk").orderBy("position")
    )
    return (
        with_global_position(rows, order)
        .withColumn(
            "_chunk", F.expr(f"explode(sequence({chunk_id}, {next_row_chunk_id}))")
        )
        .withColumn("previous", previous)
        .filter(f"_chunk = {chunk_id}")
        .drop("position", "_chunk")
    )


def as_array(ranked: DataFrame) -> Column:
    """Collect an ungrouped `top_n` result into an array of structs, ordered by rank.

    The result is a scalar subquery, so any number of rows can use the array without a join.
    """
    fields = ["rank", *(column for column in ranked.columns if column != "rank")]
    return ranked.agg(F.sort_array(F.collect_list(F.struct(*fields)))).scalar()
