"""Date filters on the event table. They use the partition column directly for partition pruning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS


def window_start(run_date: date, days: int = WINDOW_DAYS) -> date:
    if days < 0:
        raise ValueError(f"a window cannot reach back {days} days")
    return run_date - timedelta(days=days)


def rolling_window(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Keep events dated ``days`` before the run date or later.

    There is no upper bound, so future-dated events are included. Null dates are excluded.
    """
    return events.filter(F.col("event_date") >= window_start(run_date, days))


def events_as_of(events: DataFrame, end_date: date) -> DataFrame:
    """Keep events dated on or before ``end_date`` to prevent look-ahead bias in backtests."""
    return events.filter(F.col("event_date") <= end_date)


def between(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep events dated from ``start_date`` to ``end_date``, inclusive."""
    return events.filter(F.col("event_date").between(start_date, end_date))


def backtest_split(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS, test_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Split the window into a training set and a test set of ``test_days`` up to the run date."""
    cutoff = run_date - timedelta(days=test_days)
    return (
        between(events, window_start(run_date, days), cutoff),
        between(events, cutoff + timedelta(days=1), run_date),
    )
