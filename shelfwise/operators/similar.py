"""Item-to-item recommendations based on the co-visitation table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import TOP_K
from shelfwise.functions.keys import join_skewed
from shelfwise.operators.dimensions import distinct_ids
from shelfwise.operators.popularity import most_popular, popularity_order
from shelfwise.operators.ranking import as_array, top_n
from shelfwise.sources.scratch import materialize


def similar_items(
    co_visitation: DataFrame, products: DataFrame | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` products most often visited after each of ``products`` (default: all).

    Only outgoing edges count. Results may include the product itself and null product IDs.
    """
    edges = co_visitation.selectExpr(
        "product_a AS product_id", "product_b AS similar_product", "co_occurrences"
    )
    if products is not None:
        edges = join_skewed(
            edges, distinct_ids(products, "product_id"), "product_id", "left_semi"
        )
    ranked = top_n(
        edges, k, [F.desc("co_occurrences"), "similar_product"], per=["product_id"]
    )
    return ranked.select("product_id", "rank", "similar_product", "co_occurrences")


def drop_self_and_null_pairs(co_visitation: DataFrame) -> DataFrame:
    """Drop self-pairs and pairs with a null product ID."""
    return co_visitation.filter("product_a != product_b")


def neighbour_lists(co_visitation: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return `similar_items` for every product, excluding self-pairs and null product IDs."""
    return similar_items(drop_self_and_null_pairs(co_visitation), k=k)


def similar_items_with_fallback(
    products: DataFrame, co_visitation: DataFrame, popularity: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each product's `similar_items`, or the most popular other products if it has none."""
    co_visited = materialize(similar_items(co_visitation, products, k))
    # A result uses at most k rows per product, so the top 2k suffice after excluding any product.
    candidates = top_n(popularity, k, popularity_order(), per=["product_id"]).drop(
        "rank"
    )
    other_products_sql = (
        f"slice(filter(shortlist, row -> NOT row.product_id <=> product_id), 1, {k})"
    )
    fallback = (
        distinct_ids(products, "product_id")
        .join(co_visited.filter("rank = 1"), "product_id", "left_anti")
        .withColumn("shortlist", as_array(most_popular(candidates, 2 * k)))
        .selectExpr("product_id", f"posexplode({other_products_sql}) AS (place, other)")
        .selectExpr(
            "product_id",
            "place + 1 AS rank",
            "other.product_id AS similar_product",
            "other.views AS score",
            "'popular' AS source",
        )
    )
    return (
        co_visited.withColumnRenamed("co_occurrences", "score")
        .withColumn("source", F.lit("co_visitation"))
        .unionByName(fallback)
    )
