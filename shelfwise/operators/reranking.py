"""Second-stage re-ranking of the model's candidates using behavioural and content features."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import events as measure
from shelfwise.functions.keys import join_skewed
from shelfwise.operators.dimensions import attributes_per_key
from shelfwise.operators.ranking import top_n
from shelfwise.operators.windows import between, events_as_of
from shelfwise.sources.scratch import materialize, store

LABEL_HORIZON = timedelta(days=7)
# Half-life of the exponentially decayed event counts (the "heat" features).
HALF_LIFE_DAYS = 14

PAIR_KEYS = ["user_id", "product_id"]
NUMERIC_FEATURES = {
    "model_rating": "predicted_rating",
    "met_before": "sign(pair_events)",
    "log_pair_events": "log1p(pair_events)",
    "log_pair_purchases": "log1p(purchases)",
    "log_pair_heat": "log1p(pair_heat)",
    "log_user_events": "log1p(user_events)",
    "log_user_heat": "log1p(user_heat)",
    "log_product_users": "log1p(product_users)",
    "log_product_heat": "log1p(product_heat)",
    "log_category_events": "log1p(category_events)",
    "category_share": "category_events / user_events",
    "log_list_price": "log1p(greatest(price, 0))",
}
CATEGORICAL_FEATURES = ["country", "device_type", "category", "is_active"]
HASHED_FEATURES = 256
RANKER_L2 = 0.001
RANKER_ITERATIONS = 30


def with_features(
    candidates: DataFrame,
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    as_of: date,
) -> DataFrame:
    """Add features to each (user, product, predicted rating) row, using events up to ``as_of``.

    Every joined table has one row per join key, so candidates are neither dropped nor duplicated.
    The candidates far outnumber the rows of those tables, so product and user features are each
    assembled first, and the widest table is joined last. An existing ``engaged`` label is kept.
    """
    decay = F.pow(0.5, F.date_diff(F.lit(as_of), "event_date") / HALF_LIFE_DAYS)
    pair_stats = store(
        events_as_of(events, as_of)
        .dropna(subset=PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("pair_events"),
            measure.purchases(),
            F.sum(decay).alias("pair_heat"),
        )
    )
    catalogue = store(
        attributes_per_key(products, "product_id", ["category", "price", "is_active"])
    )
    user_stats = pair_stats.groupBy("user_id").agg(
        F.sum("pair_events").alias("user_events"), F.sum("pair_heat").alias("user_heat")
    )
    product_stats = pair_stats.groupBy("product_id").agg(
        F.count("*").alias("product_users"), F.sum("pair_heat").alias("product_heat")
    )
    user_category_counts = (
        pair_stats.join(catalogue.filter("category IS NOT NULL"), "product_id")
        .groupBy("user_id", "category")
        .agg(F.sum("pair_events").alias("events"))
        .groupBy("user_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(category, events))) AS by_category"
            )
        )
    )
    user_features = user_stats.join(user_category_counts, "user_id", "left").join(
        attributes_per_key(users, "user_id", ["country", "device_type"]),
        "user_id",
        "full",
    )
    enriched = candidates.join(pair_stats, PAIR_KEYS, "left")
    return (
        join_skewed(
            enriched,
            catalogue.join(product_stats, "product_id", "full"),
            "product_id",
            "left",
        )
        .join(user_features, "user_id", "left")
        .withColumn("category_events", F.try_element_at("by_category", "category"))
        .selectExpr(
            *PAIR_KEYS,
            "predicted_rating",
            *({"engaged"} & set(candidates.columns)),
            *(
                f"coalesce({expr}, 0D) AS {name}"
                for name, expr in NUMERIC_FEATURES.items()
            ),
            *CATEGORICAL_FEATURES,
        )
    )


def with_engagement(candidates: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Add ``engaged``: whether the pair has any event within `LABEL_HORIZON` after ``as_of``."""
    engaged = (
        between(events, as_of + timedelta(days=1), as_of + LABEL_HORIZON)
        .select(*PAIR_KEYS)
        .distinct()
    )
    return candidates.join(
        engaged.withColumn("engaged", F.lit(True)), PAIR_KEYS, "left"
    ).fillna(False, ["engaged"])


def fit_ranker(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression pipeline that predicts the probability of engagement.

    ``examples`` are candidates processed by `with_features` and `with_engagement`.
    """
    encoders = [
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES,
            outputCol="hashed",
            numFeatures=HASHED_FEATURES,
        ),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "hashed"], outputCol="features"),
    ]
    encoded = PipelineModel(encoders).transform(examples)
    labelled = materialize(encoded.selectExpr("features", "double(engaged) AS label"))
    estimator = LogisticRegression(
        family="binomial", regParam=RANKER_L2, maxIter=RANKER_ITERATIONS
    )
    return PipelineModel([*encoders, estimator.fit(labelled)])


def rerank(ranker: PipelineModel, candidate_features: DataFrame, k: int) -> DataFrame:
    """Score the output of `with_features` and return the top ``k`` candidates per user."""
    scored = ranker.transform(candidate_features).select(
        *PAIR_KEYS,
        "predicted_rating",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
    return top_n(scored, k, [F.desc("score"), "product_id"], per=["user_id"])
