"""A distributed inverted file (IVF) index for large sets of vectors.

Items are clustered into *cells* of similar vectors. A query is shuffled only to the cells that can
contain its top matches. Each task holds one bounded *block* of a cell's items in memory and streams
one shard (*lane*) of the cell's queries against it in batches. The driver collects only per-cell
statistics and the bounded samples used to fit the centroids. These affect how the work is
distributed but never change the result of an exact search.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import explode_salts, salt
from shelfwise.functions.matrices import (
    MATCH_COLUMNS,
    SAMPLED_ITEMS_PER_CELL,
    ApproximateSearchConfig,
    BoundedCells,
    ItemBlock,
    fit_approximate_search,
    fit_centroids,
    split_into_chunks,
    place,
    to_matrix,
)
from shelfwise.sources.scratch import materialize

CELL_ITEMS = 120_000
MAX_CELLS = 4096
MIN_SAMPLED_ITEMS = 20_000
SAMPLED_QUERIES = 256
BLOCK_ITEMS = 160_000
LANE_QUERIES = 400_000
# Smaller query shards keep all cores busy, but each one pays the cost of building its item block.
MIN_LANE_QUERIES = 20_000


def plan_approximation(
    queries: DataFrame, items: DataFrame, item_count: int, recall: float
) -> ApproximateSearchConfig | None:
    """Fit the centroids and probe count on hash samples; return None if there are no queries.

    These alone determine the results of an approximate search, regardless of partitioning.
    """
    query_sample = _sample(queries, "query", SAMPLED_QUERIES)
    if not query_sample.num_rows:
        return None
    num_cells = min(MAX_CELLS, math.isqrt(item_count))
    k = int(np.median(query_sample["depth"]))
    item_sample = _item_sample(items, item_count, num_cells)
    return fit_approximate_search(
        to_matrix(query_sample["vector"]), item_sample, num_cells, recall, k
    )


class VectorIndex:
    """An eagerly built index of (item, vector) rows, tuned for the given (query, vector) rows."""

    def __init__(
        self, items: DataFrame, queries: DataFrame, centroids: np.ndarray | None = None
    ):
        if centroids is None:
            item_count = items.count()
            num_cells = min(MAX_CELLS, math.ceil(item_count / CELL_ITEMS))
            centroids = fit_centroids(
                _item_sample(items, item_count, num_cells), num_cells
            )
        mean_query = to_matrix(
            _sample(queries, "query", SAMPLED_QUERIES)["vector"]
        ).mean(axis=0)

        @F.arrow_udf("cell int, distance double, lift double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            assignments = place(to_matrix(vectors), centroids, mean_query)
            return pa.StructArray.from_arrays(assignments, ["cell", "distance", "lift"])

        assigned_items = items.withColumn("placement", assign_cells("vector"))
        self._items = materialize(
            assigned_items.select("item", "vector", "placement.*")
        )
        summary = self._items.groupBy("cell").agg(
            F.count("*"), F.max("distance"), F.max("lift")
        )
        sizes, radii, lifts = _collect_cell_stats(summary, len(centroids))
        self._cells = BoundedCells(centroids, sizes, mean_query, radii, lifts)

    def first_look(self, queries: DataFrame) -> DataFrame:
        """Search each query's top-ranked cell, or as many as needed to find ``depth`` items."""
        return self._match(queries, partial(self._cells.promising, probes=1), "depth")

    def matches_above_floor(self, queries: DataFrame) -> DataFrame:
        """Search every cell whose score upper bound is at least the query's ``floor``."""
        return self._match(queries, self._cells.reachable, "floor")

    def likely_matches(self, queries: DataFrame, probes: int) -> DataFrame:
        """Run an approximate search over each query's top ``probes`` cells."""
        return self._match(queries, partial(self._cells.probed, probes=probes), "depth")

    def _match(
        self, queries: DataFrame, select_cells: Callable, param_column: str
    ) -> DataFrame:
        """Search the cells ``select_cells`` picks from each query's vector and ``param_column``."""
        sizes = self._cells.sizes

        @F.arrow_udf("array<int>")
        def route_queries(vectors: pa.Array, params: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            values = params.to_numpy()
            chunks = split_into_chunks(np.arange(len(matrix)), len(sizes))
            cell_mask = np.vstack(
                [select_cells(matrix[chunk], values[chunk]) for chunk in chunks]
            )
            offsets = np.append(0, cell_mask.sum(axis=1).cumsum())
            return pa.ListArray.from_arrays(
                offsets, cell_mask.nonzero()[1].astype(np.int32)
            )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_tile, item_batches, block = None, [], None
            for batch in batches:
                tile_runs = np.unique(
                    batch["tile"], return_index=True, return_counts=True
                )
                for tile, start, length in zip(*tile_runs):
                    if tile != current_tile:
                        current_tile, item_batches, block = tile, [], None
                    rows = batch.slice(start, length)
                    if item_count := rows["depth"].null_count:
                        item_batches.append(
                            rows.select(["item", "vector"])[:item_count]
                        )
                    if item_count < length and item_batches:
                        block = ItemBlock(pa.Table.from_batches(item_batches))
                        item_batches = []
                    if item_count < length and block:
                        yield from block.match(rows[item_count:])

        routed = materialize(
            queries.withColumn("cells", route_queries("vector", param_column))
        )
        cell_queries = routed.withColumn("cell", F.explode("cells")).drop("cells")
        (query_counts,) = _collect_cell_stats(
            cell_queries.groupBy("cell").count(), len(sizes)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        block_counts = np.ceil(sizes / BLOCK_ITEMS)
        lane_size = min(
            LANE_QUERIES, max(MIN_LANE_QUERIES, block_counts @ query_counts / cores)
        )
        lane_counts = np.ceil(query_counts / lane_size).clip(1)
        num_blocks = _lookup_cell_count(block_counts)
        num_lanes = _lookup_cell_count(lane_counts)
        cell_queries = cell_queries.withColumn("lane", salt(["query"], num_lanes))
        items = self._items.select(
            "item", "vector", "cell", salt(["item"], num_blocks).alias("block")
        )
        combined = cell_queries.withColumn(
            "block", explode_salts(num_blocks)
        ).unionByName(
            items.withColumn("lane", explode_salts(num_lanes)), allowMissingColumns=True
        )
        # Tiles (block-lane pairs) are compute-heavy for their size, so each gets its own partition.
        tile_ends = (block_counts * lane_counts).cumsum()
        tile = (
            _lookup_cell_count(tile_ends)
            - 1
            - F.col("block") * num_lanes
            - F.col("lane")
        )
        return (
            combined.select(tile.alias("tile"), "item", *queries.columns)
            .repartitionById(int(tile_ends[-1]), "tile")
            .sortWithinPartitions("tile", F.col("depth").isNotNull())
            .mapInArrow(match_batches, MATCH_COLUMNS)
        )


def _collect_cell_stats(summary: DataFrame, num_cells: int) -> np.ndarray:
    """Collect at most `MAX_CELLS` rows of (cell, stats...) as one array per statistic."""
    stats = np.zeros((num_cells, len(summary.columns) - 1))
    for cell, *values in summary.collect():
        stats[cell] = values
    return stats.T


def _lookup_cell_count(counts: np.ndarray) -> Column:
    """Look up the row's cell in ``counts``, clamping the result to a minimum of 1."""
    return F.expr(
        f"array({', '.join(str(max(1, int(count))) for count in counts)})[cell]"
    )


def _item_sample(items: DataFrame, item_count: int, num_cells: int) -> np.ndarray:
    size = max(MIN_SAMPLED_ITEMS, num_cells * SAMPLED_ITEMS_PER_CELL)
    return to_matrix(_sample(items, "item", size, item_count)["vector"])


def _sample(
    rows: DataFrame, key: str, size: int, row_count: int | None = None
) -> pa.Table:
    """Sample the ``size`` rows with the lowest key hash, stable across partitioning and retries."""
    hash_fraction = F.xxhash64(key, F.lit("sample")) / 2.0**64 + 0.5
    if row_count is not None:
        rows = rows.filter(hash_fraction <= 2 * size / row_count)
    return rows.orderBy(hash_fraction).limit(size).toArrow()
