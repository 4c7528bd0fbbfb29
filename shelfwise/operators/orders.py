"""Reports on order headers and order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.functions.keys import join_skewed
from shelfwise.operators.dimensions import attributes_per_key

# Maximum allowed difference between a header's total and the sum of its lines.
TOTAL_TOLERANCE = "0.01"


def reconcile_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile each order's headers with its lines and report the first failed check."""
    headers = orders.groupBy("order_id").agg(
        F.count("*").alias("header_rows"), F.max("order_total").alias("order_total")
    )
    lines = items.groupBy("order_id").agg(
        F.count("*").alias("line_rows"),
        F.sum(money.multiply_money("unit_price", "quantity")).alias("lines_total"),
        F.expr("any(quantity IS NULL OR unit_price IS NULL) AS has_gaps"),
    )
    # Subtracting two maximum-precision decimals would lose the ninth decimal place.
    difference = "try_cast(order_total AS decimal(37,9)) - try_cast(lines_total AS decimal(37,9))"
    verdict = F.expr(f"""
        CASE WHEN header_rows = 0 THEN 'no_header'
             WHEN line_rows = 0 THEN 'no_lines'
             WHEN header_rows > 1 THEN 'repeated_header'
             WHEN order_total IS NULL OR has_gaps THEN 'incomplete'
             WHEN abs({difference}) <= {TOTAL_TOLERANCE} THEN 'ok'
             ELSE 'mismatch'
        END AS verdict""")
    return (
        headers.filter("order_id IS NOT NULL")
        .join(lines.filter("order_id IS NOT NULL"), "order_id", "full")
        .fillna(0, ["header_rows", "line_rows"])
        .select(
            "order_id",
            "header_rows",
            "line_rows",
            "order_total",
            "lines_total",
            verdict,
        )
    )


def daily_order_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by day, currency, status and payment method.

    Exact duplicate rows are counted once.
    """
    return (
        orders.distinct()
        .groupBy("order_date", "currency", "status", "payment_method")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("order_total").alias("total"),
            F.max("order_total").alias("largest"),
        )
    )


def category_revenue_by_country(
    orders: DataFrame, items: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue of completed orders by buyer country, product category and currency.

    Headers and dimensions are first deduplicated to one row per join key to prevent fan-out.
    """
    countries = attributes_per_key(users, "user_id", ["country"])
    categories = attributes_per_key(products, "product_id", ["category"])
    completed = (
        orders.groupBy("order_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.expr("every(status <=> 'completed') AS done"),
        )
        .filter("done")
    )
    order_subtotals = (
        join_skewed(items, categories, "product_id", "left")
        .groupBy("order_id", "category", "currency")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(money.multiply_money("unit_price", "quantity")).alias("revenue"),
        )
    )
    return (
        order_subtotals.join(
            join_skewed(completed, countries, "user_id", "left"), "order_id"
        )
        .groupBy("country", "category", "currency")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
