"""Product similarity queries based on co-visitation and model embeddings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.defaults import TARGET_RECALL
from shelfwise.operators import graph, similar
from shelfwise.operators.co_visitation import co_visitation
from shelfwise.operators.factor_model import similar_by_factors
from shelfwise.operators.popularity import product_popularity
from shelfwise.operators.requests import SIMILAR, filter_by_endpoint
from shelfwise.plans.serving import write_similar_products
from shelfwise.queries import RUN_DATE
from shelfwise.sources.schemas import PRODUCT_EMBEDDINGS
from shelfwise.sources.warehouse import Warehouse


def similar_items(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten products most often visited after each requested product."""
    warehouse = Warehouse(spark, data_dir)
    requests = filter_by_endpoint(warehouse.requests(), SIMILAR)
    return similar.similar_items(co_visitation(warehouse.events(), run_date), requests)


def similar_items_fallback(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write co-visited products for the whole catalogue, falling back to popular ones if none."""
    warehouse = Warehouse(spark, data_dir)
    events = warehouse.events()
    products = warehouse.products()
    return write_similar_products(
        Warehouse.scratch(spark),
        products,
        co_visitation(events, run_date),
        product_popularity(events, products, run_date),
    ).read()


def similar_items_multi_hop(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extend short similar-product lists by traversing up to three co-visitation hops."""
    events = Warehouse(spark, data_dir).events()
    return graph.similar_items_multi_hop(co_visitation(events, run_date))


def product_families(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster co-visited products into connected components of mutual similar-product edges."""
    return graph.product_clusters(
        co_visitation(Warehouse(spark, data_dir).events(), run_date)
    )


def product_centrality(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute product PageRank on the co-visitation graph, as a prior alongside raw view counts."""
    return graph.product_centrality(
        co_visitation(Warehouse(spark, data_dir).events(), run_date)
    )


def similar_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten exact nearest neighbours by embedding cosine similarity."""
    return similar_by_factors(Warehouse(spark, data_dir).read(PRODUCT_EMBEDDINGS))


def approx_similar_by_factors(
    spark: SparkSession, data_dir: str, recall: float = TARGET_RECALL
) -> DataFrame:
    """Find approximate nearest neighbours by cosine similarity, comparing only nearby products."""
    return similar_by_factors(
        Warehouse(spark, data_dir).read(PRODUCT_EMBEDDINGS), recall=recall
    )
