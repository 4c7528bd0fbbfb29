"""Build training data for the recommender from events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import WINDOW_DAYS
from shelfwise.functions.events import PURCHASE, is_event_type, rating
from shelfwise.operators.windows import rolling_window

# User-product pairs are hashed into SPLIT_BUCKETS buckets; the first HOLDOUT_BUCKETS are held out.
SPLIT_BUCKETS = 10
HOLDOUT_BUCKETS = 2


def rated_events(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return events in the window with non-null user and product IDs, adding a ``rating``."""
    return (
        rolling_window(events, run_date, days)
        .filter("user_id IS NOT NULL AND product_id IS NOT NULL")
        .withColumn("rating", rating())
    )


def interactions_for_ml(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one (user, product, rating) row per rated event, without deduplicating pairs."""
    return rated_events(events, run_date, days).select(
        "user_id", "product_id", "rating"
    )


def purchase_interactions(
    events: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return ratings from purchase events, for training on explicit feedback only."""
    return interactions_for_ml(events.filter(is_event_type(PURCHASE)), run_date, days)


def holdout_split(
    ratings: DataFrame,
    num_buckets: int = SPLIT_BUCKETS,
    holdout_buckets: int = HOLDOUT_BUCKETS,
) -> DataFrame:
    """Add ``bucket`` and ``split`` columns based only on a hash of the user and product IDs.

    All ratings for a pair are assigned to the same split, in every run and on every cluster.
    """
    bucket = hash_bucket("concat(user_id, '|', product_id)", num_buckets)
    return ratings.withColumn("bucket", bucket).selectExpr(
        "*", f"if(bucket < {holdout_buckets}, 'holdout', 'train') AS split"
    )


def hash_bucket(key_sql: str, num_buckets: int = SPLIT_BUCKETS) -> Column:
    """Return the first 32 bits of a string expression's MD5 digest, modulo ``num_buckets``."""
    return F.expr(f"int(bigint(conv(left(md5({key_sql}), 8), 16, 10)) % {num_buckets})")


def train_and_holdout(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and holdout sets using `holdout_split`."""
    split = holdout_split(ratings)
    train = split.filter("split = 'train'")
    holdout = split.filter("split = 'holdout'")
    return train.drop("bucket", "split"), holdout.drop("bucket", "split")
