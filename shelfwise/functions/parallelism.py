"""Partitioning helpers for workloads with a high cost per row.

Spark sizes tasks by bytes. That suits most workloads, but leaves a small input in a single task
even when each row is expensive, as in parsing, pair generation or opening a file per partition.
"""

import math

from pyspark.sql import DataFrame, SparkSession

PAIRS_PER_TASK = 20_000_000


def estimate_partition_count(spark: SparkSession, pairs: float = 0) -> int:
    """Return an explicit partition count for ``repartition``, which Spark will not coalesce.

    Uses the session's shuffle partition count, or more if the expected ``pairs`` require it.
    """
    return max(_get_shuffle_partitions(spark), math.ceil(pairs / PAIRS_PER_TASK))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stream or a scan with too few partitions; return larger scans unchanged."""
    spark = df.sparkSession
    num_partitions = min(
        spark.sparkContext.defaultParallelism, _get_shuffle_partitions(spark)
    )
    if df.isStreaming or df.rdd.getNumPartitions() < num_partitions:
        return df.repartition(num_partitions)
    return df


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
