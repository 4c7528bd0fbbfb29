"""Helpers for merging new rows into stored tables and expiring old partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_null_safe
from shelfwise.sources.tables import Table, replace_atomically


def upsert(table: Table, updates: DataFrame, keys: Sequence[str]) -> Table:
    """Upsert ``updates``, replacing all stored rows that match on ``keys`` (null-safe).

    Rewrites the whole table, so use it for aggregates that grow with time rather than traffic.
    """
    unchanged = join_null_safe(table.read(), updates.select(*keys), keys, "left_anti")
    return table.replace(unchanged.unionByName(updates).hint("rebalance"))


def expire_partitions(log: Table, cutoff: int | str) -> None:
    """Permanently drop a stream log's partitions before ``cutoff``. No-op if the log is missing."""
    if log.exists() and ("since" not in log.note() or log.note()["since"] < cutoff):
        retained = (
            log.open_for_changes().read().filter(F.col(log.spec.partition_by) >= cutoff)
        )
        replace_atomically({log: retained}, {"since": cutoff})


def filter_unexpired(log: Table, df: DataFrame) -> DataFrame:
    """Filter out late rows that belong to log partitions dropped by `expire_partitions`."""
    cutoff = log.note().get("since")
    return df if cutoff is None else df.filter(F.col(log.spec.partition_by) >= cutoff)


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys``, taking the max of timestamp columns and summing the rest."""
    aggregations = [
        (F.max if dtype == "timestamp" else F.sum)(column).alias(column)
        for column, dtype in df.dtypes
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations).select(*df.columns)
