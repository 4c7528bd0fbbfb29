"""Date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def gap_limit(max_minutes: int) -> timedelta:
    """Return the exclusive upper bound for a gap of at most ``max_minutes`` whole minutes."""
    return timedelta(minutes=max_minutes + 1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def period_number(timestamp: str, duration: timedelta) -> Column:
    """Return the timestamp's tumbling window index since the Unix epoch; negative before 1970."""
    epoch_micros = f"unix_micros({timestamp})"
    period_micros = to_micros(duration)
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) div {period_micros}"
    )


def period_start(timestamp: str, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``duration``, such as the start of its UTC hour."""
    return F.timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def shift_timestamp(timestamp: str, offset: timedelta) -> Column:
    """Shift a timestamp by elapsed time, regardless of daylight saving transitions."""
    return F.expr(f"timestamp_micros(unix_micros({timestamp}) + {to_micros(offset)})")


def utc_date(timestamp: str) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def build_date_range(
    spark: SparkSession, start: date, end: date, output_col: str
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(output_col)
    )
