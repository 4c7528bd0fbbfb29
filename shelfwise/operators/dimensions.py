"""Deduplicate dimension tables and infer missing members when keys are not enforced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.documents import extract_string_fields
from shelfwise.functions.keys import nulls_last
from shelfwise.sources.scratch import store


def attributes_per_key(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key with each attribute's non-null minimum, to avoid join fan-out."""
    return dimension.groupBy(key).agg(*(F.min(name).alias(name) for name in attributes))


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).filter(f"{key} IS NOT NULL").distinct()


def latest_products(products: DataFrame) -> DataFrame:
    """Return the latest catalogue row for each product, with its row count as ``versions``.

    Ties are broken by the remaining columns in ascending order, so the result is deterministic.
    """
    value_cols = [column for column in products.columns if column != "product_id"]
    latest = F.min_by(
        F.struct(*value_cols), nulls_last("-unix_micros(updated_at)", *value_cols)
    )
    return (
        products.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(latest.alias("latest"), F.count("*").alias("versions"))
        .select("product_id", "latest.*", "versions")
    )


def find_missing_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Find products in events but not in the catalogue, with their latest price and time range."""
    price_struct = F.struct("price", "currency")
    sort_key = nulls_last("-unix_micros(event_ts)", "-price", "currency")
    return (
        _orphan_events(events, products, "product_id")
        .groupBy("product_id")
        .agg(
            F.min_by(price_struct, F.when(F.col("price").isNotNull(), sort_key)).alias(
                "offer"
            ),
            F.min("event_ts").alias("created_at"),
            F.max("event_ts").alias("updated_at"),
        )
        .select("product_id", "offer.*", "created_at", "updated_at")
    )


def find_missing_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find users missing from the dimension, with their first event time and most used device."""
    orphans = extract_string_fields(
        _orphan_events(events, users, "user_id"), "attributes", ["device"]
    )
    per_device = orphans.groupBy("user_id", "device").agg(
        F.count("*").alias("events"), F.min("event_ts").alias("first_ts")
    )
    return per_device.groupBy("user_id").agg(
        F.min("first_ts").alias("created_at"),
        F.min("first_ts").alias("first_seen_ts"),
        F.expr(
            "min_by(device, struct(device IS NULL, -events, device)) AS device_type"
        ),
    )


def _orphan_events(events: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return events whose key is missing from the dimension.

    Missing keys are computed from distinct ids first. There are usually few, in which case Spark
    broadcasts them and avoids shuffling event rows, regardless of the dimension's size.
    """
    missing_keys = distinct_ids(events, key).join(
        distinct_ids(dimension, key), key, "left_anti"
    )
    return events.join(store(missing_keys), key, "left_semi")
