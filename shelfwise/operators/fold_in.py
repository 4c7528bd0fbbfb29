"""Fit embeddings for users who appeared after training, holding product embeddings fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import L2_REGULARIZATION
from shelfwise.functions.keys import join_skewed
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.least_squares import solve_ridge
from shelfwise.sources.scratch import store


def fold_in_users(
    model: FactorModel, ratings: DataFrame, l2: float = L2_REGULARIZATION
) -> DataFrame:
    """Solve one ridge regression per user who has ratings but is not in the model.

    ``embedding`` minimizes the squared error over the user's ratings of known products plus
    ``l2`` times its squared norm, and ``objective`` is that minimum. Repeated ratings of a
    product are aggregated into one equation for their mean, weighted by their count.
    """
    pairs = store(
        ratings.groupBy("user_id", "product_id")
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("avg(rating) AS target"),
            # The squared error that remains even if the mean is predicted exactly.
            F.expr("var_pop(rating) * count(*) AS scatter"),
        )
        .join(model.users.select("user_id"), "user_id", "left_anti")
        .join(model.products, "product_id", "left_semi")
        .withColumnsRenamed({"user_id": "key", "product_id": "partner"})
    )
    user_stats = pairs.groupBy("key").agg(
        F.expr("count(*) AS key_rows"),
        F.expr("sum(weight) AS ratings"),
        F.expr("sum(scatter) AS rest"),
    )
    equations = join_skewed(
        pairs, user_stats.select("key", "key_rows"), "key", "inner"
    ).join(
        model.products.selectExpr("product_id AS partner", "embedding AS vector"),
        "partner",
    )
    return (
        solve_ridge(equations.withColumn("l2", F.lit(l2)), model.size)
        .join(user_stats, "key")
        .selectExpr(
            "key AS user_id",
            "ratings",
            "solution AS embedding",
            "minimum + rest AS objective",
        )
    )
