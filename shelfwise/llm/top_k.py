"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile scored by
one task. Each tile emits score histograms. The merged histograms identify the bin containing each
query's k-th score, and each subsequent pass subdivides only that bin until its width is 1. A final
pass selects the scores above that threshold and breaks ties by id.

Individual scores are not shuffled until the final pass, nothing is broadcast, and only two counts
and two norms are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.keys import explode_salts, salt
from shelfwise.llm.workers import distribute_library
from shelfwise.operators.ranking import top_n
from shelfwise.sources.scratch import store

SCALE = 1024
BIN_BITS = 12
QUERY_BLOCK_ROWS = 4096
CANDIDATE_BLOCK_ROWS = 4096
SCORE_LIMIT = 2**61

_QUERY_BATCH_SIZE = 256
_DOUBLE_PRECISION_LIMIT = 2.0**52


def to_fixed_point(vector: Column | str, scale: int = SCALE) -> Column:
    """Quantize components to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_invalid = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    return F.when(
        ~is_invalid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    bin_bits: int = BIN_BITS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    candidate_block_rows: int = CANDIDATE_BLOCK_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top ``k`` candidates of each query.

    ``queries`` (query_id, vector) and ``candidates`` (vec_id, vector) contain integer vectors. Ties
    are broken by ascending id, and self-matches are excluded. Rows with a null id, vector or
    component are dropped, and duplicate ids keep their smallest vector. Shorter vectors are
    zero-padded and other columns are ignored. Scores are exact up to a magnitude of 2 ** 61 and
    clipped beyond that.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, got {k}")
    distribute_library(queries.sparkSession)
    queries, query_count, query_norm = _prepare_vectors(queries, "query_id")
    candidates, candidate_count, candidate_norm = _prepare_vectors(candidates, "vec_id")
    block_counts = (
        max(math.ceil(query_count / query_block_rows), 1),
        max(math.ceil(candidate_count / candidate_block_rows), 1),
    )

    # Invariant: each query's k-th score is in [low, low + 2 ** range_bits), and ``wanted`` results
    # are still needed from that range.
    score_bound = min(math.ceil(query_norm * candidate_norm * (1 + 1e-9)), SCORE_LIMIT)
    range_bits = (2 * score_bound).bit_length()
    ranges = queries.selectExpr("*", f"{-score_bound}L AS low", f"{k}L AS wanted")
    while range_bits:
        bins = 1 << min(bin_bits, range_bits)
        range_bits = max(range_bits - bin_bits, 0)
        histogram_fn = partial(_compute_histograms, bins, range_bits)
        counts = _map_tiles(
            ranges,
            candidates,
            block_counts,
            histogram_fn,
            "query_id long, bin long, n long",
        )
        ranges = store(_narrow_ranges(ranges, counts, 1 << range_bits))

    matches = _map_tiles(
        ranges,
        candidates,
        block_counts,
        _select_top_k,
        "query_id long, vec_id long, score long",
    )
    ranked = top_n(matches, k, [F.desc("score"), "vec_id"], per=["query_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, key: str) -> tuple[DataFrame, int, float]:
    """Materialize valid, deduplicated (key, vector) rows; return them, their count and max norm."""
    valid_df = store(
        df.select(F.col(key).cast("long"), F.col("vector").cast("array<bigint>"))
        .filter(F.col(key).isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy(key)
        .agg(F.min("vector").alias("vector"))
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))")
    count, max_norm = valid_df.agg(F.count("*"), F.max(norm)).first()
    return valid_df, count, max_norm or 0.0


def _map_tiles(
    ranges: DataFrame,
    candidates: DataFrame,
    block_counts: tuple[int, int],
    map_fn: Callable[[pa.Table, np.ndarray, np.ndarray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each (query batch, sorted candidate ids, score offsets) of every tile."""

    def score_tile(tile_ranges: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        scored_batches = _score_slices(tile_ranges, tile_candidates.sort_by("vec_id"))
        return pa.concat_tables(pa.table(map_fn(*batch)) for batch in scored_batches)

    query_blocks, candidate_blocks = block_counts
    left = ranges.withColumn("row", salt(["query_id"], query_blocks))
    right = candidates.withColumn("column", salt(["vec_id"], candidate_blocks))
    left = left.withColumn("column", explode_salts(candidate_blocks)).groupBy(
        "row", "column"
    )
    right = right.withColumn("row", explode_salts(query_blocks)).groupBy(
        "row", "column"
    )
    return left.cogroup(right).applyInArrow(score_tile, schema)


def _narrow_ranges(ranges: DataFrame, counts: DataFrame, bin_width: int) -> DataFrame:
    """Narrow each query's score range to the lowest bin that contributes to its top k."""
    descending_window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    cumulative_counts = (
        counts.groupBy("query_id", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(descending_window) - F.col("n"))
        .groupBy("query_id")
        .agg(F.collect_list(F.struct("bin", "above")).alias("bins"))
    )
    threshold_bin = F.expr("array_min(filter(bins, entry -> entry.above < wanted))")
    return ranges.join(cumulative_counts, "query_id").select(
        "query_id",
        "vector",
        (F.col("low") + threshold_bin["bin"] * bin_width).alias("low"),
        (F.col("wanted") - threshold_bin["above"]).alias("wanted"),
    )


def _score_slices(
    ranges: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield (query batch, candidate ids, heights), where heights are score offsets from ``low``."""
    sizes = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (ranges, candidates)
    )
    dimension = max(size or 0 for size in sizes)
    ids = candidates["vec_id"].to_numpy()
    matrix = _to_matrix(candidates["vector"], dimension)
    for start in range(0, max(len(ranges), 1), _QUERY_BATCH_SIZE):
        batch = ranges.slice(start, _QUERY_BATCH_SIZE)
        heights = _inner_products(_to_matrix(batch["vector"], dimension), matrix)
        heights -= batch["low"].to_numpy()[:, None]
        heights[batch["query_id"].to_numpy()[:, None] == ids] = -1
        yield batch, ids, heights


def _compute_histograms(
    bins: int, width_bits: int, ranges: pa.Table, _: np.ndarray, heights: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the tile's scores per query and bin, from the top bin down until ``wanted`` is met."""
    bin_indices = np.clip(heights >> width_bits, -1, bins) + 1
    bin_indices += np.arange(len(ranges))[:, None] * (bins + 2)
    counts = np.bincount(bin_indices.ravel(), minlength=len(ranges) * (bins + 2))
    counts = counts.reshape(len(ranges), bins + 2)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_ids = np.nonzero(
        (counts > 0) & (counts_above < ranges["wanted"].to_numpy()[:, None])
    )
    query_ids = ranges["query_id"].to_numpy()
    return {"query_id": query_ids[rows], "bin": bin_ids, "n": counts[rows, bin_ids]}


def _select_top_k(
    ranges: pa.Table, ids: np.ndarray, heights: np.ndarray
) -> dict[str, np.ndarray]:
    """Select all scores above the k-th score, plus up to ``wanted`` ties in ascending id order."""
    tied = heights == 0
    tied &= tied.cumsum(axis=1) <= ranges["wanted"].to_numpy()[:, None]
    rows, columns = np.nonzero((heights > 0) | tied)
    return {
        "query_id": ranges["query_id"].to_numpy()[rows],
        "vec_id": ids[columns],
        "score": heights[rows, columns] + ranges["low"].to_numpy()[rows],
    }


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension), np.int64)
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products in float64, recomputing with integers where precision may be lost."""
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    scores = np.clip(left_doubles @ right_doubles.T, -SCORE_LIMIT, SCORE_LIMIT).astype(
        np.int64
    )
    left_norms = np.linalg.norm(left_doubles, axis=1)
    right_norms = np.linalg.norm(right_doubles, axis=1)
    for row in np.flatnonzero(
        left_norms * right_norms.max(initial=0) >= _DOUBLE_PRECISION_LIMIT
    ):
        columns = left_norms[row] * right_norms >= _DOUBLE_PRECISION_LIMIT
        exact_scores = right[columns].astype(object) @ left[row].astype(object)
        scores[row, columns] = np.clip(exact_scores, -SCORE_LIMIT, SCORE_LIMIT)
    return scores
