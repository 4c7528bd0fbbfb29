"""Train the matrix factorization model with MLlib's alternating least squares (ALS).

MLlib requires integer ids, so string ids are indexed with a distributed sort, which avoids hash
collisions. It also solves each id in a single task, so the ratings of a hot id are salted across
several indices (shards, called ``shares`` in the columns). The last iteration always solves the
same equations for the unsalted ids, distributing each id over as many tasks as it needs. The
iteration schedule is therefore independent of the data size.

MLlib shuffles several copies of every vector in each iteration. Larger training sets therefore use
it only for random initialization and run the same iterations in `RatingBlocks`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import FACTORS, L2_REGULARIZATION, MAX_ITERATIONS
from shelfwise.functions.keys import explode_salts, salt
from shelfwise.operators.least_squares import gram_matrix, solve_ridge
from shelfwise.operators.ranking import with_global_position
from shelfwise.operators.rating_blocks import (
    DOUBLE,
    PACKED,
    SINGLE,
    ModelPart,
    RatingBlocks,
    deduplicate_vectors,
)
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.schemas import MODEL_FACTORS
from shelfwise.sources.scratch import materialize, store

KINDS = ("user", "product")
OTHER_KIND = {"user": "product", "product": "user"}
MAX_RATINGS_PER_NUMBER = 2_000_000
# ALS blocks are added for parallelism above the first threshold, and for memory above the second.
MIN_BLOCK_RATINGS = 5_000
MAX_BLOCK_RATINGS = 5_000_000
MAX_BLOCKS_FOR_PARALLELISM = 64
# Up to this size, shuffling the vectors is cheaper than running a job per half-iteration.
MAX_SHUFFLED_RATINGS = 200_000
# Limit the total factors of jointly trained models to bound memory use per task.
MAX_JOINT_FACTORS = 96


@dataclass(frozen=True)
class TrainingSettings:
    factors: int = FACTORS
    l2: float = L2_REGULARIZATION
    max_iterations: int = MAX_ITERATIONS
    seed: int = 42

    @property
    def share_iterations(self) -> int:
        """Number of iterations on salted ids: all but the last, which uses unsalted ids."""
        return max(self.max_iterations - 1, 0)


DEFAULT_SETTINGS = TrainingSettings()


class TrainingSet:
    """(user, product, rating) rows, indexed and checkpointed once for reuse across fits.

    With ``implicit`` feedback a pair's summed ratings are the confidence that the user likes the
    product, and unrated pairs are weak negatives (Hu, Koren and Volinsky, 2008). Otherwise every
    row is one observed rating.
    """

    def __init__(self, ratings: DataFrame, implicit: bool = False):
        self.implicit = implicit
        ratings = ratings.select(
            "user_id", "product_id", "rating", F.lit(1).alias("ratings")
        )
        if implicit:
            ratings = ratings.groupBy("user_id", "product_id").agg(
                F.sum("rating").alias("rating"), F.sum("ratings").alias("ratings")
            )
        # The row id distinguishes duplicate rows; checkpointing keeps it stable across retries.
        ratings = materialize(
            ratings.withColumn("serial", F.monotonically_increasing_id())
        )
        self._ids = _index_ids(ratings)
        self.rows = ratings.count()
        for kind in KINDS:
            id_index = self._ids.filter(f"kind = '{kind}'").selectExpr(
                f"id AS {kind}_id",
                f"number AS {kind}",
                f"rows AS {kind}_rows",
                "shares",
                "second",
            )
            bucket = salt(["serial", kind], F.col("shares"))
            shard_id = F.when(bucket == 0, F.col(kind)).otherwise(
                F.col("second") + bucket - 1
            )
            ratings = (
                ratings.join(id_index, f"{kind}_id")
                .withColumn(f"{kind}_share", shard_id)
                .drop(f"{kind}_id", "shares", "second")
            )
        self._ratings = materialize(ratings.drop("serial", "ratings"))
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        parallelism = min(
            cores, MAX_BLOCKS_FOR_PARALLELISM, self.rows / MIN_BLOCK_RATINGS
        )
        self._block_count = math.ceil(max(parallelism, self.rows / MAX_BLOCK_RATINGS))
        self._blocks = {}
        if self.rows > MAX_SHUFFLED_RATINGS:
            for kind, other_kind in OTHER_KIND.items():
                keyed_ratings = self._ratings.selectExpr(
                    f"{kind}_share AS key", f"{other_kind}_share AS partner", "rating"
                )
                self._blocks[kind] = RatingBlocks(
                    self._equations(keyed_ratings), self._block_count
                )

    def fit(self, settings: TrainingSettings = DEFAULT_SETTINGS) -> DataFrame:
        """Fit a model and return one (kind, id, ratings, factors) row per user and product."""
        return self.fit_each([settings])[0]

    def fit_each(self, grid: Sequence[TrainingSettings]) -> list[DataFrame]:
        """Return the `fit` result for each entry in ``grid``, using as few passes as possible."""
        spark, shard_vectors = self._ratings.sparkSession, {}
        if not self.rows:
            return [spark.createDataFrame([], MODEL_FACTORS.ddl) for _ in grid]
        if self._blocks:
            for group in _group_compatible_settings(grid):
                shard_vectors |= self._iterate_in_blocks(group)

        def fit_final_vectors(settings: TrainingSettings) -> DataFrame:
            if not self._blocks:
                return self._fit_by_shuffles(settings)
            products = self._finish_in_blocks(
                "product", shard_vectors[settings], settings
            )
            users = self._finish_in_blocks("user", products, settings)
            return deduplicate_vectors(users).union(deduplicate_vectors(products))

        columns = ("kind", "id", "ratings", "vector AS factors")
        fitted = run_concurrently(spark, fit_final_vectors, grid)
        return [
            self._ids.join(vectors, "number").selectExpr(*columns) for vectors in fitted
        ]

    def _fit_by_shuffles(self, settings: TrainingSettings) -> DataFrame:
        """Run MLlib on salted ids, then one unsalted iteration; return (number, vector) rows."""
        users = self._fit_user_shares(
            self._ratings, settings, settings.share_iterations
        )
        products = self._solve_whole_ids("product", self._ratings, users, settings)
        return self._solve_whole_ids("user", self._ratings, products, settings).union(
            products
        )

    def _iterate_in_blocks(
        self, group: Sequence[TrainingSettings]
    ) -> dict[TrainingSettings, DataFrame]:
        """Fit user shard vectors for several models, exchanging vectors via shared storage."""
        current = self._blocks["user"].hand_out(self._random_start(group))
        schedule = ("product", "user") * group[0].share_iterations
        for step, kind in enumerate(schedule, 1):
            fixed = current
            vector_type = SINGLE if step == len(schedule) else PACKED
            models = self._model_parts(deduplicate_vectors(fixed.rows), group)
            current = self._blocks[kind].solve(fixed.rows, models, vector_type)
            fixed.folder.remove()
        return {
            settings: current.rows.withColumn(
                "vector", F.slice("vector", offset + 1, settings.factors)
            )
            for settings, offset in zip(group, _factor_offsets(group))
        }

    def _random_start(self, group: Sequence[TrainingSettings]) -> DataFrame:
        """Return MLlib's initial (number, vector) per user shard, concatenated across models."""
        shards = self._ratings.select("user_share").distinct()
        dummy_ratings = shards.selectExpr(
            "user_share", "user_share AS product_share", "1D AS rating"
        )
        columns = [f"start_{settings.factors}_{settings.seed}" for settings in group]
        initial_vectors = (
            self._fit_user_shares(dummy_ratings, settings, 0).toDF("number", column)
            for column, settings in dict(zip(columns, group)).items()
        )
        joined = reduce(lambda left, right: left.join(right, "number"), initial_vectors)
        return joined.select("number", F.concat(*columns).alias("vector"))

    def _finish_in_blocks(
        self, kind: str, fixed: DataFrame, settings: TrainingSettings
    ) -> DataFrame:
        """Solve unsalted ids from stored vectors. Only hot ids are solved outside their block."""
        other_kind = OTHER_KIND[kind]
        hot_ids = self._ids.filter("shares > 1")
        salted_kinds = {row.kind for row in hot_ids.select("kind").distinct().collect()}
        fixed = fixed.filter(F.col("number") < self._ids.count())
        deduped = deduplicate_vectors(fixed)
        if other_kind in salted_kinds:
            replicas = deduped.join(F.broadcast(hot_ids), "number").selectExpr(
                "explode(sequence(second, second + shares - 2)) AS number", "vector"
            )
            fixed = fixed.unionByName(self._blocks[other_kind].hand_out(replicas).rows)
        solved = (
            self._blocks[kind]
            .solve(fixed, self._model_parts(deduped, [settings]), DOUBLE)
            .rows
        )
        if kind not in salted_kinds:
            return solved
        ratings = self._ratings.filter(f"{kind}_rows > {MAX_RATINGS_PER_NUMBER}")
        hot_vectors = self._blocks[kind].hand_out(
            self._solve_whole_ids(kind, ratings, deduped, settings)
        )
        return solved.join(F.broadcast(hot_ids), "number", "left_anti").unionByName(
            hot_vectors.rows
        )

    def _fit_user_shares(
        self, ratings: DataFrame, settings: TrainingSettings, iterations: int
    ) -> DataFrame:
        """Run MLlib ALS on salted ids and return one (number, vector) row per user shard."""
        model = ALS(
            rank=settings.factors,
            regParam=settings.l2,
            maxIter=iterations,
            implicitPrefs=self.implicit,
            seed=settings.seed,
            userCol="user_share",
            itemCol="product_share",
            numUserBlocks=self._block_count,
            numItemBlocks=self._block_count,
        ).fit(ratings)
        return model.userFactors.selectExpr(
            "bigint(id) AS number", "features AS vector"
        )

    def _solve_whole_ids(
        self,
        kind: str,
        ratings: DataFrame,
        fixed: DataFrame,
        settings: TrainingSettings,
    ) -> DataFrame:
        """Run a half-iteration for unsalted ids of ``kind``, holding the other kind fixed."""
        keyed_ratings = ratings.selectExpr(
            f"{kind} AS key",
            f"{kind}_rows AS key_rows",
            f"{OTHER_KIND[kind]} AS partner",
            "rating",
        )
        shared_gram = self._common(
            fixed.join(self._ids, "number", "left_semi"), settings.factors
        )
        # MLlib scales the regularization by each id's row count.
        l2 = settings.l2 * F.col("key_rows")
        equations = self._equations(keyed_ratings).join(
            fixed.toDF("partner", "vector"), "partner"
        )
        solved = solve_ridge(
            equations.withColumn("l2", l2), settings.factors, shared_gram
        )
        return solved.selectExpr("key AS number", "solution AS vector")

    def _equations(self, ratings: DataFrame) -> DataFrame:
        """Aggregate ``rating`` by all other columns into ``rows``, ``weight`` and ``target``."""
        # With implicit feedback every pair has a baseline equation with target 0 and weight 1.
        # A rated pair adds a correction that yields target 1 and weight 1 + rating.
        weight, target = (
            ("sum(rating)", "1 + 1 / sum(rating)")
            if self.implicit
            else ("count(*)", "avg(rating)")
        )
        return ratings.groupBy(*ratings.drop("rating").columns).agg(
            F.expr("count(*) AS rows"),
            F.expr(f"{weight} AS weight"),
            F.expr(f"{target} AS target"),
        )

    def _common(self, fixed: DataFrame, size: int) -> np.ndarray | None:
        """Return the Gram matrix shared by all ids, or None for explicit feedback."""
        return gram_matrix(fixed, size) if self.implicit else None

    def _model_parts(
        self, fixed: DataFrame, group: Sequence[TrainingSettings]
    ) -> list[ModelPart]:
        offsets = _factor_offsets(group)
        gram = self._common(fixed, offsets[-1])
        return [
            ModelPart(
                settings.factors,
                settings.l2,
                None if gram is None else gram[dims, dims],
            )
            for settings, dims in zip(group, map(slice, offsets, offsets[1:]))
        ]


def _factor_offsets(group: Sequence[TrainingSettings]) -> list[int]:
    """Return each model's offset in the concatenated vector, followed by the total length."""
    return list(accumulate((settings.factors for settings in group), initial=0))


def _group_compatible_settings(
    grid: Sequence[TrainingSettings],
) -> list[list[TrainingSettings]]:
    """Deduplicate the settings and group those that can be trained jointly."""
    groups = []
    for settings in dict.fromkeys(grid):
        for group in groups:
            has_capacity = (
                _factor_offsets(group)[-1] + settings.factors <= MAX_JOINT_FACTORS
            )
            if has_capacity and group[0].share_iterations == settings.share_iterations:
                group.append(settings)
                break
        else:
            groups.append([settings])
    return groups


def _index_ids(ratings: DataFrame) -> DataFrame:
    """Assign each id an integer index (``number``) and a shard count (``shares``).

    Additional shards get consecutive indices starting at ``second``. These follow all primary
    indices, so salting an id does not change any other id's ``number`` or random initialization.
    """
    ids = (
        ratings.selectExpr(
            "stack(2, 'user', user_id, 'product', product_id) AS (kind, id)", "ratings"
        )
        .groupBy("kind", "id")
        .agg(F.sum("ratings").alias("ratings"), F.count("*").alias("rows"))
        .withColumn("shares", F.expr(f"ceil(rows / {MAX_RATINGS_PER_NUMBER})"))
        .withColumn("share", explode_salts(F.col("shares")))
    )
    indexed = with_global_position(ids, [F.col("share") > 0, "kind", "id", "share"])
    second_shards = indexed.filter("share = 1").selectExpr(
        "kind", "id", "position AS second"
    )
    first_shards = indexed.filter("share = 0").withColumnRenamed("position", "number")
    return store(first_shards.join(second_shards, ["kind", "id"], "left"))
