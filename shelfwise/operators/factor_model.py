"""Rating prediction and top-k retrieval with a trained matrix factorization model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import FACTORS, TOP_K
from shelfwise.functions import vectors
from shelfwise.operators.vector_search import top_k_matches
from shelfwise.sources.scratch import store


@dataclass(frozen=True)
class FactorModel:
    """User and product factor tables, each with one ``embedding`` of length ``size`` per id.

    A predicted rating is the dot product of the two embeddings, without clipping or rescaling.
    """

    users: DataFrame
    products: DataFrame
    size: int = FACTORS

    @classmethod
    def from_factors(cls, factors: DataFrame, size: int = FACTORS) -> "FactorModel":
        """Build a model from the (kind, id, ratings, factors) table that training produces."""
        users, products = (
            factors.filter(f"kind = '{kind}'").selectExpr(
                f"id AS {kind}_id", "ratings", "factors AS embedding"
            )
            for kind in ("user", "product")
        )
        return cls(users, products, size)

    def with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_vector``, ``product_vector`` and ``predicted_rating``; null where unknown."""
        users = self.users.selectExpr("user_id", "embedding AS user_vector")
        products = self.products.selectExpr("product_id", "embedding AS product_vector")
        return (
            pairs.join(products, "product_id", "left")
            .join(users, "user_id", "left")
            .withColumn(
                "predicted_rating",
                vectors.dot("user_vector", "product_vector", self.size),
            )
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to (user, product) rows; null if either has no vector."""
        return self.with_vectors(pairs).select(*pairs.columns, "predicted_rating")

    def top_products(
        self,
        users: DataFrame | None = None,
        k: int | Column = TOP_K,
        *,
        among: DataFrame | None = None,
        excluded: DataFrame | None = None,
        recall: float | None = None,
    ) -> DataFrame:
        """Return each user's top ``k`` products by predicted rating, breaking ties by product id.

        Args:
            users: distinct ``user_id`` rows; defaults to all. Users without a vector are skipped.
            k: the number of results per user, or a column of ``users`` with per-user limits.
            among: candidate ``product_id`` values; defaults to all.
            excluded: (user, product) pairs to exclude.
            recall: target recall for faster, approximate search; defaults to exact search.
        """
        queries = self.users.select("user_id", "embedding")
        if users is not None:
            queries = queries.join(users, "user_id")
        items = self.products
        if among is not None:
            items = items.join(among, "product_id", "left_semi")
        if excluded is not None:
            pairs = excluded.selectExpr("user_id AS query", "product_id AS item")
            excluded = store(pairs.distinct())
        return top_k_matches(
            queries.withColumnsRenamed({"user_id": "query", "embedding": "vector"}),
            items.selectExpr("product_id AS item", "embedding AS vector"),
            k,
            excluded=excluded,
            recall=recall,
        ).toDF("user_id", "rank", "product_id", "predicted_rating")


def score_pairs(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return the mean observed rating and the prediction for each rated (user, product) pair."""
    return model.predict(
        ratings.groupBy("user_id", "product_id").agg(
            F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating")
        )
    )


def similar_by_factors(
    embeddings: DataFrame, k: int = TOP_K, recall: float | None = None
) -> DataFrame:
    """Return each product's ``k`` nearest neighbours by cosine similarity, excluding itself.

    Zero vectors are skipped because they cannot be normalized.
    """
    unit_vectors = (
        embeddings.withColumn("length", vectors.length("embedding"))
        .filter("exists(embedding, x -> x != 0)")
        .selectExpr(
            "product_id",
            "zip_with(embedding, array_repeat(length, size(embedding)), (x, y) -> x / y)",
        )
    )
    return top_k_matches(
        unit_vectors.toDF("query", "vector"),
        unit_vectors.toDF("item", "vector"),
        k,
        skip_self=True,
        recall=recall,
    ).toDF("product_id", "rank", "similar_product", "cosine")
