"""Expose each job as a ``query(spark, data_dir)`` function that returns its result.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified. Queries write any
tables, models or streaming state to a scratch warehouse in the cluster's shared directory, which
makes them suitable for experiments, backtests and benchmarks. To run the same jobs against a
persistent warehouse, use `shelfwise.plans`, `shelfwise.streaming` or the CLI.

Each ``*_sql`` module holds DuckDB reference SQL that tests compare with the matching query module.
"""

from datetime import UTC, datetime

# Snapshot time of the sample dataset. Pass your own value for other datasets.
NOW = datetime(2026, 3, 31, 22, tzinfo=UTC)
RUN_DATE = NOW.date()
