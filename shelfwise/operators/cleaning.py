"""Event deduplication and sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.defaults import MAX_GAP_MINUTES
from shelfwise.functions.keys import join_skewed
from shelfwise.functions.times import gap_limit, to_micros, period_number
from shelfwise.operators.ranking import top_n


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep the earliest row for each event id, and all rows with a null or empty id.

    Ties are broken by the remaining columns in ascending order. Each task keeps one row per id
    before the shuffle, so even a heavily duplicated id shuffles only a few rows.
    """
    tie_breakers = [
        column for column in events.columns if column not in ("event_id", "event_ts")
    ]
    sort_cols = [F.asc_nulls_last(column) for column in ("event_ts", *tie_breakers)]
    deduped = top_n(
        events.filter("event_id != ''"), 1, sort_cols, per=["event_id"]
    ).drop("rank")
    return deduped.unionByName(events.filter("event_id IS NULL OR event_id = ''"))


def select_new_records(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the row with the lowest ``message_id`` for each ``key`` not already in ``stored``.

    Duplicates are dropped within each task first. The large stored table is semi-joined to the
    batch's keys, so only matching keys reach the anti join.
    """
    seen = join_skewed(
        stored.select(key), batch.select(key).distinct(), key, "left_semi"
    ).distinct()
    deduped = top_n(batch, 1, ["message_id"], per=[key]).drop("rank")
    return deduped.join(seen, key, "left_anti")


def infer_sessions(events: DataFrame, max_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Sessionize each user's events that have no session id, splitting on inactivity gaps.

    Events are bucketed into time slots as long as the gap limit, so a slot never spans sessions.
    The window sorts one row per slot, which bounds its size by time range rather than event volume.
    """
    max_gap = gap_limit(max_minutes)
    visits = (
        events.filter(
            "session_id IS NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL"
        )
        .withColumn("slot", period_number("event_ts", max_gap))
        .select("user_id", "slot", "product_id", "event_ts")
    )
    slots = visits.groupBy("user_id", "slot").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(user_window))
    start_ts = F.when(gap.isNull() | (gap >= to_micros(max_gap)), F.col("first_ts"))
    sessions = slots.withColumn("opening", start_ts).select(
        "user_id", "slot", F.max("opening").over(user_window).alias("session_start")
    )
    return (
        join_skewed(visits, sessions, ["user_id", "slot"], "inner")
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("distinct_products"),
        )
    )
