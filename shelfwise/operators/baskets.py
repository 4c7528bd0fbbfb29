"""Market basket analysis: products that are frequently bought together.

A pair must share at least two orders, so a single large order is never enough. Each product's
largest bulk order is therefore skipped during candidate generation and counted afterwards only for
the candidate pairs (prefix filtering: Bayardo, Ma and Srikant, 2007). The largest bulk order is
never self-joined, and the remaining lines of the others are split into chunks of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_skewed, salt
from shelfwise.functions.parallelism import estimate_partition_count
from shelfwise.sources.scratch import materialize

MIN_SHARED_ORDERS = 2
# Orders with more products than this are bulk orders.
BULK_ORDER_PRODUCTS = 32
CHUNK_PRODUCTS = 256


def bought_together(items: DataFrame) -> DataFrame:
    """Compute shared orders, confidence and lift for both directions of each frequent pair."""
    lines = items.select("order_id", "product_id").dropna().distinct()
    order_sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    bulk_orders = order_sizes.filter(f"size > {BULK_ORDER_PRODUCTS}").selectExpr(
        "order_id", "struct(size, order_id) AS bulk"
    )
    lines = materialize(join_skewed(lines, bulk_orders, "order_id", "left"))
    products = materialize(
        lines.groupBy("product_id").agg(
            F.count("*").alias("orders"), F.max("bulk").alias("skipped")
        )
    )
    candidate_pairs = _count_shared_orders(lines, products)
    for side in "ab":
        product_stats = products.toDF(
            f"product_{side}", f"orders_{side}", f"skipped_{side}"
        )
        candidate_pairs = candidate_pairs.join(product_stats, f"product_{side}")
    total_orders = lines.agg(F.count_distinct("order_id")).scalar()
    return (
        _add_skipped_order_counts(candidate_pairs, lines)
        .filter(f"shared_orders >= {MIN_SHARED_ORDERS}")
        .withColumn(
            "lift",
            F.expr("shared_orders / (double(orders_a) * orders_b)") * total_orders,
        )
        .selectExpr("*", "explode(array(true, false)) AS forward")
        .selectExpr(
            "if(forward, product_a, product_b) AS product_a",
            "if(forward, product_b, product_a) AS product_b",
            "shared_orders",
            "shared_orders / if(forward, orders_a, orders_b) AS confidence",
            "lift",
        )
    )


def _count_shared_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count shared orders for ``product_a < product_b``, excluding each product's skipped order."""
    skipped_lines = products.filter("skipped IS NOT NULL").select(
        "product_id", "skipped.order_id"
    )
    (bulk_lines,) = lines.agg(F.count("bulk")).first()
    prefix_lines = lines.join(skipped_lines, ["order_id", "product_id"], "left_anti")
    pairs = pairs_within_orders(prefix_lines, bulk_lines)
    return pairs.groupBy("product_a", "product_b").agg(
        F.count("*").alias("shared_orders")
    )


def pairs_within_orders(lines: DataFrame, bulk_lines: int) -> DataFrame:
    """Generate all ``product_a < product_b`` pairs in each order using a chunked self-join."""
    num_chunks = F.expr(f"int(coalesce(ceil(bulk.size / {CHUNK_PRODUCTS}), 1))")
    chunked = lines.withColumns(
        {"chunk": salt(["product_id"], num_chunks), "chunks": num_chunks}
    )
    left = chunked.selectExpr(
        "order_id",
        "product_id",
        "chunk",
        "explode(sequence(chunk, chunks - 1)) AS home",
    )
    right = chunked.selectExpr(
        "order_id",
        "product_id AS other",
        "chunk AS home",
        "explode(sequence(0, chunk)) AS chunk",
    )
    # Repartition both sides by chunk pair so the work stays distributed even if one is broadcast.
    join_keys = ["order_id", "chunk", "home"]
    num_partitions = estimate_partition_count(
        lines.sparkSession, pairs=bulk_lines * CHUNK_PRODUCTS
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .filter("chunk < home OR product_id < other")
        .selectExpr(
            "least(product_id, other) AS product_a",
            "greatest(product_id, other) AS product_b",
        )
    )


def _add_skipped_order_counts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the smaller of a pair's two skipped orders if shared; the larger one never is."""
    bulk_items = lines.filter("bulk IS NOT NULL").selectExpr(
        "order_id", "product_id", "1 AS credit"
    )
    lookups = pairs.withColumns(
        {
            "order_id": F.expr("least(skipped_a, skipped_b).order_id"),
            "product_id": F.expr(
                "if(skipped_b IS NULL OR skipped_a <= skipped_b, product_b, product_a)"
            ),
        }
    )
    return lookups.join(bulk_items, ["order_id", "product_id"], "left").withColumn(
        "shared_orders", F.expr("shared_orders + coalesce(credit, 0)")
    )
