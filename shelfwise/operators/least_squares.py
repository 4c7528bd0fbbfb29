"""Solve one small ridge regression per key, for keys with any number of equations.

Each task builds and solves the normal equations for a batch of keys with vectorized matrix
operations. A key with too many equations for one task is split into chunks, and only their
small partial Gram matrices are merged.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import salt
from shelfwise.functions.matrices import split_into_chunks, to_matrix
from shelfwise.sources.scratch import store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_EQUATIONS = 20_000


def solve_ridge(
    equations: DataFrame, size: int, shared_gram: np.ndarray | None = None
) -> DataFrame:
    """Minimize squared error plus ``l2 |x|^2`` per ``key``; return ``solution`` and ``minimum``.

    Each row of ``equations`` represents ``vector . x = target`` with a ``weight``. It also has the
    key's ``l2``, an upper bound ``key_rows`` on the key's row count, and a ``partner`` that
    identifies the row within its key. ``shared_gram`` is the Gram matrix of additional vectors,
    with target 0, that apply to every key.
    """
    num_chunks = F.ceil(F.col("key_rows") / CHUNK_EQUATIONS)
    chunks = (
        equations.withColumns(
            {"l2": F.col("l2").cast("double"), "is_whole": num_chunks == 1}
        )
        .groupBy("key", "l2", "is_whole", salt(["partner"], num_chunks).alias("chunk"))
        .agg(
            F.expr(
                "flatten(collect_list(vector || array(double(target), weight))) AS terms"
            )
        )
    )
    base = np.pad(
        np.zeros((size, size)) if shared_gram is None else shared_gram, (0, 1)
    )
    key_type = dict(equations.dtypes)["key"]
    schema = f"key {key_type}, l2 double, numbers array<double>, minimum double"
    chunk_results = store(chunks.mapInArrow(partial(_solve_chunks, base), schema))
    multi_chunk_solutions = (
        chunk_results.filter("minimum IS NULL")
        .groupBy("key", "l2")
        .agg(F.collect_list("numbers").alias("grams"))
        .mapInArrow(partial(_solve_partial_grams, base), schema)
    )
    solutions = chunk_results.filter("minimum IS NOT NULL").union(multi_chunk_solutions)
    return solutions.selectExpr("key", "numbers AS solution", "minimum")


def gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """Return the sum of the outer products of every ``vector`` with itself."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            to_matrix(batch["vector"]).astype(float) for batch in batches if len(batch)
        )
        total = sum((matrix.T @ matrix for matrix in matrices), np.zeros((size, size)))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(
        compute_partition_gram, "cell bigint, value double"
    )
    totals = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(size, size)


def _solve_chunks(
    base: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield solutions for single-chunk keys and partial Gram matrices for multi-chunk keys."""
    for batch in batches:
        counts = batch["terms"].value_lengths().to_numpy() // (len(base) + 1)
        # Pad chunks to a power-of-two length so that similar sizes can be multiplied as one batch.
        padded_counts = 2 ** np.ceil(np.log2(counts)).astype(int)
        for length in np.unique(padded_counts):
            chunk_elements = max(length, len(base)) * len(base)
            for rows in split_into_chunks(
                np.flatnonzero(padded_counts == length), chunk_elements
            ):
                sub_batch = batch.take(rows)
                terms = (
                    sub_batch["terms"].flatten().to_numpy().reshape(-1, len(base) + 1)
                )
                stacked = np.zeros((len(rows), length, len(base)))
                valid_mask = np.arange(length) < counts[rows, None]
                stacked[valid_mask] = terms[:, :-1] * np.sqrt(terms[:, -1:])
                grams = stacked.mT @ stacked
                is_complete = np.array(sub_batch["is_whole"])
                yield _solve_gram_matrices(
                    sub_batch.filter(is_complete), grams[is_complete] + base
                )
                yield _build_result_batch(
                    sub_batch.filter(~is_complete),
                    grams[~is_complete].reshape(-1, base.size),
                )


def _solve_partial_grams(
    base: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        counts = batch["grams"].value_lengths().to_numpy()
        sums = np.add.reduceat(
            to_matrix(batch["grams"].flatten()), counts.cumsum() - counts
        )
        yield _solve_gram_matrices(batch, sums.reshape(-1, *base.shape) + base)


def _solve_gram_matrices(keys: pa.RecordBatch, grams: np.ndarray) -> pa.RecordBatch:
    """Solve a stack of Gram matrices augmented with the target in the last row and column."""
    penalties = keys["l2"].to_numpy()[:, None, None] * np.eye(grams.shape[1] - 1)
    moments = grams[:, :-1, -1:]
    solutions = np.linalg.solve(grams[:, :-1, :-1] + penalties, moments)
    minima = grams[:, -1, -1] - (solutions * moments).sum(axis=(1, 2))
    return _build_result_batch(keys, solutions[:, :, 0], minima)


def _build_result_batch(
    keys: pa.RecordBatch, numbers: np.ndarray, minima: np.ndarray | None = None
) -> pa.RecordBatch:
    offsets = np.arange(len(keys) + 1) * numbers.shape[1]
    return pa.record_batch(
        {
            "key": keys["key"],
            "l2": keys["l2"],
            "numbers": pa.ListArray.from_arrays(offsets, numbers.ravel()),
            "minimum": pa.nulls(len(keys), pa.float64()) if minima is None else minima,
        }
    )
