"""Attribute purchases to the channels of the buyer's preceding visits.

Purchases are never joined to individual visits, because shared accounts can have very many.
Instead, the touch count per channel is the difference between the cumulative visit counts at the
two ends of the lookback window. Cumulative counts are computed within one-minute buckets and then
across buckets using one summary row each, so no single task has to process all of a buyer's events.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS
from shelfwise.functions import money
from shelfwise.functions.events import PURCHASE, is_event_type
from shelfwise.functions.keys import join_null_safe, join_skewed
from shelfwise.functions.times import to_micros, period_number
from shelfwise.operators.windows import rolling_window
from shelfwise.sources.scratch import store

LOOKBACK_WINDOW = timedelta(hours=720)
_TIME_BUCKET = timedelta(minutes=1)
# Equal timestamps sort as window start, visit, window end, which makes both bounds inclusive.
_OPENS, _VISIT, _CLOSES = range(3)


def purchase_attribution(
    events: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
    lookback: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Compute first-touch, last-touch and linear purchases and revenue per channel and currency.

    A visit is a user's session in one channel, timestamped by its first event. Timestamp ties are
    broken by ascending channel. ``attributed`` is false for purchases with no visit in the lookback
    window.
    """
    purchase_keys = ["user_id", "event_ts"]
    revenue = F.coalesce(money.multiply_money("price", "quantity"), F.lit(0))
    purchases = store(
        rolling_window(events.filter(is_event_type(PURCHASE)), run_date, days)
        .groupBy(*purchase_keys, "currency")
        .agg(F.count("*").alias("purchases"), F.sum(revenue).alias("revenue"))
    )
    touches = _touches_per_channel(
        events, purchases.select(*purchase_keys).dropna().distinct(), lookback
    )
    by_purchase = Window.partitionBy(*purchase_keys)
    credits = touches.select(
        *purchase_keys,
        "source",
        (F.row_number().over(by_purchase.orderBy("first_start", "source")) == 1).alias(
            "first"
        ),
        (
            F.row_number().over(by_purchase.orderBy(F.desc("last_start"), "source"))
            == 1
        ).alias("last"),
        (F.col("touches") / F.sum("touches").over(by_purchase)).alias("share"),
    )
    aggregations = [
        F.expr(f"sum({credit_expr}) AS {model}_{metric}")
        for metric in ("purchases", "revenue")
        for model, credit_expr in (
            ("first", f"if(first IS NOT FALSE, {metric}, 0)"),
            ("last", f"if(last IS NOT FALSE, {metric}, 0)"),
            ("linear", f"double({metric}) * coalesce(share, 1)"),
        )
    ]
    return (
        purchases.join(credits, purchase_keys, "left")
        .groupBy(F.col("share").isNotNull().alias("attributed"), "source", "currency")
        .agg(*aggregations)
    )


def _touches_per_channel(
    events: DataFrame, purchase_times: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return non-zero touch counts and first/last visit starts per (user_id, event_ts, source)."""
    channel_keys = ["user_id", "source"]
    visits = store(
        events.dropna(subset=["user_id", "session_id", "event_ts"])
        .groupBy(*channel_keys, "session_id")
        .agg(F.min("event_ts").alias("at"))
        .drop("session_id")
    )
    lookback_start = f"timestamp_micros(unix_micros(event_ts) - {to_micros(lookback)})"
    boundaries = join_skewed(
        purchase_times, visits.select(*channel_keys).distinct(), "user_id", "inner"
    ).selectExpr(
        *channel_keys,
        "event_ts",
        f"stack(2, {lookback_start}, {_OPENS}, event_ts, {_CLOSES}) AS (at, kind)",
    )
    timeline = store(
        boundaries.unionByName(
            visits.withColumn("kind", F.lit(_VISIT)), allowMissingColumns=True
        )
        .withColumn("slot", period_number("at", _TIME_BUCKET))
        .withColumn("start", F.expr(f"if(kind = {_VISIT}, at, NULL)"))
    )

    by_channel = Window.partitionBy(*channel_keys)
    by_bucket = Window.partitionBy(*channel_keys, "slot")
    preceding_buckets, following_buckets = (
        by_channel.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("slot"), F.desc("slot"))
    )
    cross_bucket_stats = store(
        timeline.groupBy(*channel_keys, "slot").agg(
            F.sum(F.count("start")).over(preceding_buckets).alias("visits_before"),
            F.max(F.max("start")).over(preceding_buckets).alias("start_before"),
            F.min(F.min("start")).over(following_buckets).alias("start_after"),
        )
    )
    ascending_window = by_bucket.orderBy("at", "kind")
    descending_window = by_bucket.orderBy(F.desc("at"), F.desc("kind"))
    return (
        join_null_safe(timeline, cross_bucket_stats, [*channel_keys, "slot"], "inner")
        .withColumns(
            {
                "so_far": F.count("start").over(ascending_window)
                + F.coalesce("visits_before", F.lit(0)),
                "previous": F.coalesce(
                    F.max("start").over(ascending_window), "start_before"
                ),
                "next": F.coalesce(
                    F.min("start").over(descending_window), "start_after"
                ),
            }
        )
        .filter(f"kind != {_VISIT}")
        .groupBy(*channel_keys, "event_ts")
        .agg(
            F.expr("max(so_far) - min(so_far) AS touches"),
            F.expr("min(next) AS first_start"),
            F.expr("max(previous) AS last_start"),
        )
        .filter("touches > 0")
    )
