"""Product popularity metrics and the fallback recommendations built from them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import TOP_K, TRENDING_DAYS, WINDOW_DAYS
from shelfwise.functions import events as measure
from shelfwise.functions import money
from shelfwise.operators.ranking import top_n
from shelfwise.operators.windows import between, rolling_window, window_start

MEASURES = ("views", "purchases", "revenue")


def popularity_order() -> list[Column]:
    """Return the sort order: views, purchases and revenue descending, then id and category."""
    return [*map(F.desc, MEASURES), F.asc("product_id"), F.asc("category")]


def product_totals(events: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate views, purchases and revenue per product. Supports streaming DataFrames."""
    return events.groupBy("product_id", *extra_group_cols).agg(
        measure.views(), measure.purchases(), measure.revenue()
    )


def with_categories(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add categories, multiplying each product's totals by its catalogue row count per category.

    Unmatched and null products count once, under a null category. This is equivalent to joining
    every event to the catalogue, but joins only one pre-aggregated row per product.
    """
    listings = products.groupBy("product_id", "category").agg(
        F.count("*").alias("listings")
    )
    multiplier = "coalesce(listings, 1)"
    return totals.join(listings, "product_id", "left").select(
        "product_id",
        "category",
        F.expr(f"views * {multiplier} AS views"),
        F.expr(f"purchases * {multiplier} AS purchases"),
        money.multiply_money("revenue", multiplier).alias("revenue"),
    )


def product_popularity(
    events: DataFrame, products: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Aggregate views, purchases and revenue per product and category, tagged with the run date."""
    totals = product_totals(rolling_window(events, run_date, days))
    return with_categories(totals, products).withColumn(
        "partition_date", F.lit(run_date)
    )


def popularity_scores(popularity: DataFrame) -> DataFrame:
    """Add ``pop_score``: views divided by the maximum view count, or null if there are no views."""
    max_views = popularity.agg(F.max("views")).scalar()
    return popularity.drop("partition_date").withColumn(
        "pop_score", F.try_divide("views", max_views)
    )


def most_popular(popularity: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most popular rows with their rank, without filtering the input."""
    metrics = popularity.drop("partition_date")
    return top_n(metrics, k, popularity_order()).select("rank", *metrics.columns)


def top_by_category(popularity: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most popular rows per category, including the null category."""
    other_cols = popularity.drop("partition_date", "category").columns
    ranked = top_n(popularity, k, popularity_order(), per=["category"])
    return ranked.select("category", "rank", *other_cols)


def trending(
    events: DataFrame,
    products: DataFrame,
    run_date: date,
    days: int = TRENDING_DAYS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the most popular products over a short rolling window."""
    return most_popular(product_popularity(events, products, run_date, days), k)


def popularity_history(
    events: DataFrame, start_date: date, end_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute point-in-time rolling popularity for each date in a range, without look-ahead.

    Events are read once and aggregated to daily totals. Only those totals are exploded into their
    snapshot dates, after the last shuffle.
    """
    events_in_range = between(events, window_start(start_date, days), end_date)
    daily_totals = product_totals(
        events_in_range.filter("product_id IS NOT NULL"), "event_date"
    )
    snapshot_days = F.sequence(
        F.unix_date(F.greatest("event_date", F.lit(start_date))),
        F.unix_date(F.least(F.date_add("event_date", days), F.lit(end_date))),
    )
    return (
        daily_totals.repartition("product_id")
        .withColumn("day", F.explode(snapshot_days))
        .groupBy(F.date_from_unix_date("day").alias("snapshot_date"), "product_id")
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )
