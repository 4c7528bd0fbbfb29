"""Embeddings for cold-start products, predicted from their catalogue attributes.

A ridge regression maps hashed content features to embeddings. Category, brand and price band have
full weight; name and description tokens share a small weight so that long text cannot dominate.
Spark sums the normal equations over all products, and their size is fixed by the number
of hash buckets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 2048
L2 = 1.0
TEXT_WEIGHT = 0.5
# The bias feature learns the mean vector; a large value limits shrinkage from regularization.
BIAS_FEATURE_VALUE = 10.0
_BATCH_ROWS = 1024


def fit_content_model(products: DataFrame, dim: int, l2: float = L2) -> DataFrame:
    """Fit (feature, weights) rows that predict ``embedding``. Empty input gives an empty model."""

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + dim))
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                content, vectors = batch.slice(start, _BATCH_ROWS).columns
                row_idx = np.repeat(np.arange(len(content)), content.value_lengths())
                features, values = (
                    field.to_numpy() for field in content.flatten().flatten()
                )
                inputs = np.zeros((len(content), FEATURES))
                np.add.at(inputs, (row_idx, features), values)
                total += inputs.T @ np.hstack(
                    [inputs, np.reshape(vectors.flatten(), (-1, dim))]
                )
        flat_idx = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": flat_idx, "value": total.ravel()[flat_idx]})

    partial_sums = products.select(
        _content_features().alias("content"), "embedding"
    ).mapInArrow(sum_normal_equations, "cell bigint, value double")
    flat_idx, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    system = np.zeros((FEATURES, FEATURES + dim))
    system.ravel()[flat_idx.to_numpy()] = values.to_numpy()
    seen = np.flatnonzero(system.diagonal())
    upper = system[np.ix_(seen, seen)]
    gram = upper + np.triu(upper, 1).T + l2 * np.eye(len(seen))
    weights = pa.array(
        list(np.linalg.solve(gram, system[seen, FEATURES:])), pa.list_(pa.float64())
    )
    table = {"feature": seen.astype(np.int32), "weights": weights}
    return products.sparkSession.createDataFrame(pa.table(table))


def with_content_vectors(products: DataFrame, model: DataFrame, dim: int) -> DataFrame:
    """Set each product's ``embedding`` to its predicted value. An empty model returns no rows.

    Null and unseen features are ignored, so a product with no others gets roughly the mean vector.
    """
    weights = np.zeros((FEATURES, dim))
    model_rows = model.collect()
    for feature, feature_weights in model_rows:
        weights[feature] = feature_weights

    @F.arrow_udf("array<double>")
    def predict(content: pa.Array) -> pa.Array:
        features, values = (field.to_numpy() for field in content.flatten().flatten())
        row_idx = np.repeat(np.arange(len(content)), content.value_lengths())
        sums = [
            np.bincount(row_idx, column[features] * values, len(content))
            for column in weights.T
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(content) + 1) * dim, np.ravel(sums, "F")
        )

    predictions = products.withColumn("embedding", predict(_content_features()))
    return predictions if model_rows else predictions.limit(0)


def _content_features() -> Column:
    """Build a product's sparse feature vector as an array of (feature, value) structs."""
    terms = F.expr("""array_compact(array(
        'category:' || lower(trim(category)),
        'brand:' || lower(trim(brand)),
        'price:' || floor(log2(price))))""")
    bias = F.array(
        F.struct(F.lit(0).alias("feature"), F.lit(BIAS_FEATURE_VALUE).alias("value"))
    )
    return F.concat(
        bias, _hash_terms(terms, F.lit(1.0)), _words("name"), _words("description")
    )


def _words(column: str) -> Column:
    text = F.lower(F.coalesce(column, F.lit("")))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
    return _hash_terms(
        tokens, TEXT_WEIGHT / F.sqrt(F.greatest(F.size(tokens), F.lit(1)))
    )


def _hash_terms(terms: Column, value: Column) -> Column:
    def hash_term(term: Column, weight: Column) -> Column:
        feature = 1 + F.pmod(F.hash(term), F.lit(FEATURES - 1))
        return F.struct(feature.alias("feature"), weight.alias("value"))

    return F.zip_with(terms, F.array_repeat(value, F.size(terms)), hash_term)
