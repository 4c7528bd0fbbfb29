"""Alternating least squares (ALS) half-iterations that avoid shuffling factor vectors.

IDs are partitioned into *blocks* by their numeric index (``number``), and each block's equations
are stored once. In every iteration, a shuffle would rewrite an ID's vector for each block that
contains one of its *partners*, the users or products it shares a rating with. Instead, the vector
is stored once per group of blocks (``team``), with the blocks that need it (``readers``). Each
block's task scans its ``team`` partition and filters on ``readers``. Blocks and block groups are
bounded in size, so neither a task's memory use nor its scan size grows with the number of ratings.

Several models can be trained in the same iteration by concatenating their vectors for each ID.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.matrices import split_into_chunks, to_matrix
from shelfwise.sources.files import FileSystem, OwnedFolder
from shelfwise.sources.scratch import new_scratch_path, store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEAM_BLOCKS = 16
# Vector storage types. PACKED and SINGLE both hold float32 values; binary is faster to scan.
PACKED = "binary"
SINGLE = "array<float>"
DOUBLE = "array<double>"


class ModelPart(NamedTuple):
    """Solver parameters for one model, which uses ``size`` factors of each concatenated vector.

    The ``l2`` penalty is scaled by each key's rating count. ``common`` is the Gram matrix of
    additional vectors with target 0, shared by all keys.
    """

    size: int
    l2: float
    common: np.ndarray | None


class StoredVectors:
    """Eagerly written (number, readers, vector) ``rows``, partitioned by block group (``team``).

    Each row is replicated to every block group that contains one of its readers.
    """

    def __init__(self, vectors: DataFrame):
        spark = vectors.sparkSession
        path = new_scratch_path(spark, "vectors")
        self.folder = OwnedFolder(FileSystem(spark, path), path)
        groups = (
            f"array_distinct(transform(readers, block -> int(block div {TEAM_BLOCKS})))"
        )
        replicated = vectors.selectExpr(
            "number", "readers", "vector", f"explode({groups}) AS team"
        )
        replicated.write.mode("append").partitionBy("team").parquet(path)
        self.rows = spark.read.schema(replicated.schema).parquet(path)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate `StoredVectors` rows across block groups, to one (number, vector) row per ID."""
    return vectors.filter(f"team = readers[0] div {TEAM_BLOCKS}").select(
        "number", "vector"
    )


class RatingBlocks:
    """The user-side or product-side ALS equations, partitioned into ``count`` blocks.

    Each row of ``equations`` aggregates ``rows`` ratings and gives the ``target`` and ``weight``
    for the dot product of the ``key`` and ``partner`` vectors.
    """

    def __init__(self, equations: DataFrame, count: int):
        self.count = count
        self._keys = store(
            equations.withColumn("block", F.expr(f"int(key % {count})"))
            .repartitionById(count, "block")
            .groupBy("block", F.col("key").alias("number"))
            .agg(
                F.expr(f"sort_array(collect_set(int(partner % {count}))) AS readers"),
                F.expr("sum(rows) AS rows"),
                F.expr("collect_list(struct(partner, weight, target)) AS terms"),
            ),
            partition_by="block",
        )

    def hand_out(self, vectors: DataFrame) -> StoredVectors:
        """Store this side's (number, vector) rows for the partner blocks that read them."""
        return StoredVectors(
            vectors.join(self._keys.select("number", "readers"), "number")
        )

    def solve(
        self, partners: DataFrame, models: Sequence[ModelPart], vector_type: str
    ) -> StoredVectors:
        """Solve for each key's factor vector, given the other side's `StoredVectors` rows."""
        spark = partners.sparkSession
        # Use empty arrays for missing values, as Spark converts null arrays to Arrow very slowly.
        empty_vector = "X''" if dict(partners.dtypes)["vector"] == PACKED else "array()"
        blocks_sql = " UNION ALL ".join(
            f"""SELECT /*+ COALESCE(1) */ * FROM (
                SELECT number, readers, rows, terms, {empty_vector} AS vector FROM {{keys}}
                WHERE block = {block}
                UNION ALL
                SELECT number, array(), NULL, array(), vector FROM {{partners}}
                WHERE team = {block // TEAM_BLOCKS} AND array_contains(readers, {block}))"""
            for block in range(self.count)
        )
        blocks = spark.sql(blocks_sql, keys=self._keys, partners=partners)
        # Add an empty RDD, as Spark merges a union of only single-partition inputs into one task.
        blocks = blocks.union(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), blocks.schema)
        )
        schema = f"number bigint, readers array<int>, vector {vector_type}"
        solve_block = partial(_solve_block, models, vector_type)
        return StoredVectors(blocks.mapInArrow(solve_block, schema))


def _solve_block(
    models: Sequence[ModelPart], vector_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Append to one buffer; concatenating batches afterwards would hold each vector in memory twice.
    key_batches, partner_ids, buffer = [], [], bytearray()
    for batch in batches:
        key_batches.append(batch.filter(batch["rows"].is_valid()))
        if len(partners := batch.filter(batch["rows"].is_null())):
            partner_ids.append(partners["number"])
            matrix = to_matrix(partners["vector"])
            buffer += matrix.tobytes()
    if not partner_ids:
        return
    key_batches, sizes = list(filter(len, key_batches)), [
        model.size for model in models
    ]
    vectors = np.frombuffer(buffer, matrix.dtype).reshape(-1, sum(sizes))
    lookup_ids = pa.chunked_array(
        batch["terms"].flatten().field("partner") for batch in key_batches
    )
    vector_indices = pc.index_in(lookup_ids, pa.chunked_array(partner_ids)).to_numpy()
    batch_ends = np.cumsum([len(chunk) for chunk in lookup_ids.chunks])
    for batch, batch_indices in zip(key_batches, np.split(vector_indices, batch_ends)):
        solutions = [
            _solve_keys(batch, model_vectors, batch_indices, model.l2, model.common)
            for model, model_vectors in zip(
                models, np.hsplit(vectors, np.cumsum(sizes))
            )
        ]
        yield batch.select(["number", "readers"]).append_column(
            "vector", _to_arrow_array(np.hstack(solutions), vector_type)
        )


def _solve_keys(
    keys: pa.RecordBatch,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
    l2: float,
    shared_gram: np.ndarray | None,
) -> np.ndarray:
    """Solve each key's regularized least squares problem, batching keys with the same term count.

    ``vector_indices`` maps each term to its row in ``vectors``. In its eigenbasis, ``shared_gram``
    reduces to an extra penalty per factor. A key with fewer terms than factors can then be solved
    in dual form, with one unknown per term.
    """
    rank = vectors.shape[1]
    terms = keys["terms"].flatten()
    sqrt_weights = np.sqrt(terms.field("weight").to_numpy())
    targets = terms.field("target").to_numpy() * sqrt_weights
    eigvals, eigvecs = (
        (np.zeros(rank), None) if shared_gram is None else np.linalg.eigh(shared_gram)
    )
    penalties = (l2 * keys["rows"].to_numpy()[:, None] + eigvals)[:, None, :]

    def build_equations(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (
            vectors[vector_indices[indices.ravel()]]
            * sqrt_weights[indices.ravel(), None]
        )
        inputs = inputs if eigvecs is None else inputs @ eigvecs
        return inputs.reshape(*indices.shape, rank), targets[indices, None]

    term_counts = keys["terms"].value_lengths().to_numpy()
    offsets = term_counts.cumsum() - term_counts
    solutions = np.empty((len(keys), rank, 1))
    for count in np.unique(term_counts).tolist():
        for rows in split_into_chunks(
            np.flatnonzero(term_counts == count), count * rank
        ):
            term_indices = offsets[rows, None] + np.arange(count)
            if count < rank and l2 > 0:
                inputs, outputs = build_equations(term_indices)
                scaled = (inputs / penalties[rows]).mT
                solutions[rows] = scaled @ np.linalg.solve(
                    inputs @ scaled + np.eye(count), outputs
                )
            else:
                grams, rhs = penalties[rows] * np.eye(rank), 0
                for chunk in split_into_chunks(term_indices.T, len(rows) * rank):
                    inputs, outputs = build_equations(chunk.T)
                    grams = grams + inputs.mT @ inputs
                    rhs = rhs + inputs.mT @ outputs
                solutions[rows] = np.linalg.solve(grams, rhs)
    return solutions[:, :, 0] if eigvecs is None else solutions[:, :, 0] @ eigvecs.T


def _to_arrow_array(vectors: np.ndarray, vector_type: str) -> pa.Array:
    values = vectors.astype(np.float64 if vector_type == DOUBLE else np.float32).ravel()
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    if vector_type != PACKED:
        return pa.ListArray.from_arrays(offsets, values)
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
