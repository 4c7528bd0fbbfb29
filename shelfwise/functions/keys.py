"""Helpers for joining, salting and sorting on nullable keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 1 << 30


def join_skewed(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left equi-join that splits hot keys in ``left`` across tasks.

    Spark's skew join optimization applies only if both sides come directly from a shuffle (not the
    case if ``right`` was just aggregated by the join keys) and no downstream step depends on the
    join's partitioning. Hiding the right side's partitioning from the planner handles the first
    condition, and `shelfwise.session.configure` handles the second. Neither adds overhead if
    ``right`` can be broadcast.
    """
    unpartitioned = right.coalesce(_PARTITION_COUNT_UPPER_BOUND)
    return left.join(unpartitioned, keys if isinstance(keys, str) else list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of each join key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salt(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Hash ``columns`` to a salt in ``[0, num_buckets)`` that is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def explode_salts(num_buckets: Column | int) -> Column:
    """Replicate the row once per possible `salt` value."""
    return F.explode(F.sequence(F.lit(0), (F.lit(num_buckets) - 1).cast("int")))


def nulls_last(*expressions: str) -> Column:
    """Build a struct sort key that orders by the SQL expressions, ascending with nulls last."""
    fields = ", ".join(
        f"({expression}) IS NULL, {expression}" for expression in expressions
    )
    return F.expr(f"struct({fields})")
