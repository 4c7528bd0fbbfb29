"""Business definitions for event types, ratings and aggregate metrics.

Event types are an open set and are matched exactly, so ``PURCHASE`` does not count as a purchase.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions import money

VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
CORE_TYPES = (VIEW, ADD_TO_CART, PURCHASE)

# Implicit feedback weights: how strongly each event type signals interest in a product.
RATINGS = {PURCHASE: 3.0, ADD_TO_CART: 1.5}
DEFAULT_RATING = 1.0
RATING_EXPRESSION = "CASE event_type {} ELSE {}D END".format(
    " ".join(f"WHEN '{kind}' THEN {weight}D" for kind, weight in RATINGS.items()),
    DEFAULT_RATING,
)


def is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def rating() -> Column:
    """Return an event's training rating. Unknown and null types are rated the same as a view."""
    return F.expr(RATING_EXPRESSION).alias("rating")


def events() -> Column:
    return F.count("*").alias("events")


def views() -> Column:
    return F.count_if(is_event_type(VIEW)).alias("views")


def adds() -> Column:
    return F.count_if(is_event_type(ADD_TO_CART)).alias("adds")


def purchases() -> Column:
    return F.count_if(is_event_type(PURCHASE)).alias("purchases")


def last_event_ts() -> Column:
    return F.max("event_ts").alias("last_event_ts")


def revenue() -> Column:
    """Sum price times quantity over a group's purchases, regardless of currency.

    Other events contribute zero, so the sum is null only when every event in the group is a
    purchase with a null price or quantity.
    """
    amount = F.when(
        is_event_type(PURCHASE), money.multiply_money("price", "quantity")
    ).otherwise(0)
    return F.sum(amount).alias("revenue")
