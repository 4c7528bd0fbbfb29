"""Dense matrix operations that a task runs on one Arrow batch or size-bounded block of vectors."""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_COLUMNS = "query string, wanted bigint, rank int, item string, score double"
# Maximum number of elements in a matrix that a task allocates at once (16 MB).
MATRIX_SIZE = 1 << 21
# Conservative bound on floating-point error, relative to the vector norms.
RELATIVE_ERROR = 1e-12
# Norms below this may underflow to zero when squared.
TINY_LENGTH = 1e-150
CENTRE_ITERATIONS = 8
SAMPLED_ITEMS_PER_CELL = 48
FLOOR_PROBES = 2
# Items whose norm exceeds LONG_RATIO times the median dominate most top-k results, regardless of
# their cell. The first pass scores up to FLOOR_LONG_ITEMS of them.
LONG_RATIO = 2
FLOOR_LONG_ITEMS = 2048
# A cell's items are scored by descending upper bound, in batches that end at these offsets.
SHELL_ENDS = 16 * 3 ** np.arange(12)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a non-empty column of equal-length vectors as rows. Binary data is read as float32."""
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        packed = vectors.cast(pa.binary(len(vectors[0].as_py())))
        dtype = np.dtype((np.float32, (packed.type.byte_width // 4,)))
        return np.frombuffer(
            packed.buffers()[1], dtype, len(packed), packed.offset * dtype.itemsize
        )
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def split_into_chunks(rows: np.ndarray, num_cols: int) -> list[np.ndarray]:
    """Split rows into chunks of roughly `MATRIX_SIZE` elements at most, at ``num_cols`` per row."""
    num_chunks = min(len(rows), math.ceil(len(rows) * num_cols / MATRIX_SIZE))
    return np.array_split(rows, num_chunks) if num_chunks > 1 else [rows]


def fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Run a few k-means iterations on a shuffled sample. Empty clusters keep their centroid."""
    centroids = sample[:count].copy()
    for _ in range(CENTRE_ITERATIONS):
        cell_ids = find_nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(cell_ids, minlength=len(centroids))
        np.add.at(sums, cell_ids, sample)
        np.divide(sums, sizes[:, None], out=centroids, where=sizes[:, None] > 0)
    return np.unique(centroids, axis=0)


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    offsets = 0.5 * (centroids**2).sum(axis=1)
    chunks = split_into_chunks(vectors, 16 * len(centroids))
    return np.concatenate(
        [(chunk @ centroids.T - offsets).argmax(axis=1) for chunk in chunks]
    )


def place(
    vectors: np.ndarray, centroids: np.ndarray, typical_query: np.ndarray
) -> list[np.ndarray]:
    """Return each vector's cell id, residual norm and residual score for the typical query."""
    cell_ids = find_nearest_centroids(vectors, centroids)
    residuals = vectors - centroids[cell_ids]
    return [
        cell_ids.astype(np.int32),
        np.linalg.norm(residuals, axis=1),
        residuals @ typical_query,
    ]


@dataclass
class Cells:
    """Clusters of similar items (IVF cells), each with a centroid and an item count."""

    centres: np.ndarray
    sizes: np.ndarray

    def promising(
        self, queries: np.ndarray, depths: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return a mask of each query's top ``probes`` cells, extended to cover ``depth`` items."""
        order = np.argsort(-queries @ self.centres.T, axis=1)
        items_before = self.sizes[order].cumsum(axis=1) - self.sizes[order]
        sorted_mask = (items_before < depths[:, None]) | (
            np.arange(len(self.sizes)) < probes
        )
        cell_mask = np.empty_like(sorted_mask)
        np.put_along_axis(cell_mask, order, sorted_mask, axis=1)
        return cell_mask & (self.sizes > 0)

    def probed(
        self, queries: np.ndarray, depths: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return the cell mask for approximate search. Zero vectors probe all non-empty cells."""
        is_zero = ~queries.any(axis=1, keepdims=True)
        return self.promising(queries, depths, probes) | is_zero & (self.sizes > 0)


@dataclass
class BoundedCells(Cells):
    """Cells that also store their maximum residual norm and residual score (see `place`)."""

    typical_query: np.ndarray
    radii: np.ndarray
    lifts: np.ndarray

    def reachable(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of cells that could meet each query's threshold; the rest can be pruned.

        Given the typical query ``m`` and a cell's centroid ``c``, an item ``x`` in that cell scores
        ``q.c + m.(x - c) + (q - m).(x - c)``. ``lifts`` bounds the second term and ``radii``
        the third.
        """
        query_dists = np.linalg.norm(queries - self.typical_query, axis=1)[:, None]
        max_norms = np.linalg.norm(self.centres, axis=1) + self.radii
        tolerance = (
            RELATIVE_ERROR
            * (query_dists + np.linalg.norm(self.typical_query))
            * max_norms
        )
        upper_bounds = (
            queries @ self.centres.T + self.lifts + query_dists * self.radii + tolerance
        )
        return (upper_bounds >= thresholds[:, None]) & (self.sizes > 0)


class ApproximateSearchConfig(NamedTuple):
    """Centroids and the number of top-scoring cells to probe per query in approximate search."""

    centres: np.ndarray
    probes: int


def fit_approximate_search(
    queries: np.ndarray, items: np.ndarray, num_cells: int, recall: float, k: int
) -> ApproximateSearchConfig:
    """Fit centroids on sampled items and tune probes for the target recall@k on sampled queries.

    Neighbours are further apart in a sample than in the full data, so the estimate is conservative.
    """
    centroids, k = fit_centroids(items, num_cells), min(k, len(items))
    cell_ids = find_nearest_centroids(items, centroids)
    chunks = split_into_chunks(queries, len(items))
    cell_ranks = np.argsort(np.argsort(-queries @ centroids.T, axis=1), axis=1)
    top_cells = np.vstack(
        [cell_ids[np.argpartition(chunk @ items.T, -k)[:, -k:]] for chunk in chunks]
    )
    top_ranks = np.take_along_axis(cell_ranks, top_cells, axis=1)
    return ApproximateSearchConfig(
        centroids, int(np.quantile(top_ranks, recall, method="higher")) + 1
    )


class ItemBlock:
    """Index over a bounded block of (item, vector) rows. Exact unless given ``search_config``."""

    def __init__(
        self, items: pa.Table, search_config: ApproximateSearchConfig | None = None
    ):
        id_order = pc.sort_indices(items["item"])
        self.ids = items["item"].take(id_order).combine_chunks()
        self.vectors = _to_ordered_matrix(items["vector"], id_order.to_numpy())
        self.earlier_copies = _count_prior_duplicates(self.vectors)
        centroids, self.probes = search_config or (self._own_centres(), None)
        cell_ids = find_nearest_centroids(self.vectors, centroids)
        self.cells = Cells(centroids, np.bincount(cell_ids, minlength=len(centroids)))
        self.members = np.split(
            np.argsort(cell_ids, kind="stable"), self.cells.sizes.cumsum()[:-1]
        )
        norms = np.sqrt(_squared_norms(self.vectors))
        self.reaches = np.array([norms[items].max(initial=0) for items in self.members])
        self.longest = norms.max()
        top_idx = np.argsort(-norms)[:FLOOR_LONG_ITEMS]
        self.long_items = self.vectors[
            top_idx[norms[top_idx] > LONG_RATIO * np.median(norms)]
        ]

    def match(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``depth`` items scoring at least ``floor``; lower ids win ties."""
        vectors = to_matrix(queries["vector"])
        thresholds = queries["floor"].to_numpy()
        depths = np.minimum(queries["depth"].to_numpy(), len(self.ids))
        # Bucket queries by depth so one query with a large depth does not slow down the rest.
        buckets = 4 ** np.ceil(np.log2(depths) / 2).astype(int)
        for bucket in np.unique(buckets):
            for chunk in split_into_chunks(
                np.flatnonzero(buckets == bucket), max(bucket, len(self.members))
            ):
                rows, items, scores = self._best(
                    vectors[chunk], depths[chunk], thresholds[chunk]
                )
                yield pa.record_batch(
                    {
                        "query": queries["query"].take(chunk[rows]),
                        "wanted": queries["wanted"].take(chunk[rows]),
                        "rank": (_positions_within_groups(rows) + 1).astype(np.int32),
                        "item": self.ids.take(items),
                        "score": scores,
                    }
                )

    def _own_centres(self) -> np.ndarray:
        num_cells = math.isqrt(len(self.ids))
        order = np.random.default_rng(0).permutation(len(self.ids))
        return fit_centroids(
            self.vectors[order[: num_cells * SAMPLED_ITEMS_PER_CELL]], num_cells
        )

    def _best(self, vectors: np.ndarray, depths: np.ndarray, thresholds: np.ndarray):
        """Tighten thresholds with a first pass over the top cells, then collect all matches."""
        depth = depths.max()
        seed_mask = np.zeros((len(vectors), len(self.members)), bool)
        search_mask = ~seed_mask
        for idx in split_into_chunks(np.arange(len(vectors)), 16 * len(self.members)):
            # The first pass is unlikely to tighten a threshold that exceeds every centroid score.
            loose_idx = idx[
                thresholds[idx] <= (vectors[idx] @ self.cells.centres.T).max(axis=1)
            ]
            seed_mask[loose_idx] = self.cells.promising(
                vectors[loose_idx], np.full(len(loose_idx), depth), FLOOR_PROBES
            )
            if self.probes:
                search_mask[idx] = self.cells.probed(
                    vectors[idx], depths[idx], self.probes
                )
        # All items tie for a zero vector, so skip the search and return the lowest ids.
        zero_rows = np.flatnonzero(~vectors.any(axis=1))
        search_mask[zero_rows] = False
        top_scores = np.full((len(vectors), depth), -np.inf)
        for rows, _, scores in self._scan(
            vectors, seed_mask & search_mask, thresholds, depth
        ):
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], scores]), -depth
            )[:, -depth:]
        if not self.probes and depth <= len(self.long_items):
            thresholds = np.maximum(
                thresholds, self._floors_among_long_items(vectors, depth)
            )
        norms = np.linalg.norm(vectors, axis=1)
        thresholds = (
            np.maximum(thresholds, top_scores.min(axis=1))
            - RELATIVE_ERROR * norms * self.longest
        )
        # Cauchy-Schwarz: a score cannot exceed the product of the two norms.
        search_mask[
            (thresholds / (norms + TINY_LENGTH))[:, None] > self.reaches + TINY_LENGTH
        ] = False

        candidates = [
            (zero_rows.repeat(depth), np.tile(np.arange(depth), len(zero_rows)))
        ]
        pending = 0
        for rows, items, scores in self._scan(vectors, search_mask, thresholds, depth):
            row, item = np.divmod(
                np.flatnonzero(scores >= thresholds[rows, None]), len(items)
            )
            candidates.append((rows[row], items[item]))
            pending += len(row)
            if 4 * pending > MATRIX_SIZE:
                candidates = [self._settle(vectors, depths, candidates)[:2]]
                pending = 0
        return self._settle(vectors, depths, candidates)

    def _floors_among_long_items(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        thresholds = np.empty(len(vectors))
        for idx in split_into_chunks(
            np.arange(len(vectors)), 16 * len(self.long_items)
        ):
            thresholds[idx] = np.partition(vectors[idx] @ self.long_items.T, -depth)[
                :, -depth
            ]
        return thresholds

    def _scan(
        self,
        vectors: np.ndarray,
        cell_mask: np.ndarray,
        thresholds: np.ndarray,
        depth: int,
    ):
        """Yield (query rows, items, scores) for selected cells, skipping duplicates past ``depth``.

        The bound in `BoundedCells.reachable` also holds per item. Items are scanned by descending
        upper bound on their residual score, for a query at the median distance from the mean query.
        A query stops scanning a cell once the remaining items cannot meet its threshold.
        """
        mean_query = vectors.mean(axis=0)
        query_dists = np.linalg.norm(vectors - mean_query, axis=1)
        median_dist = np.median(query_dists)
        excess = query_dists - median_dist
        error_scale = query_dists + median_dist + np.linalg.norm(mean_query)
        max_norm = self.longest + np.linalg.norm(self.cells.centres, axis=1).max()
        score_gaps = -self.cells.centres @ vectors.T
        score_gaps += thresholds - RELATIVE_ERROR * error_scale * max_norm
        for cell in np.flatnonzero(cell_mask.any(axis=0)):
            items = self.members[cell][self.earlier_copies[self.members[cell]] < depth]
            if not len(items):
                continue
            residuals = self.vectors[items] - self.cells.centres[cell]
            distances = np.sqrt(_squared_norms(residuals))
            upper_bounds = residuals @ mean_query + median_dist * distances
            slack = np.maximum(excess * distances.min(), excess * distances.max())
            active_rows = np.flatnonzero(cell_mask[:, cell])
            min_bounds = score_gaps[cell] - slack
            for batch in np.split(
                np.argsort(-upper_bounds), SHELL_ENDS[SHELL_ENDS < len(items)]
            ):
                active_rows = active_rows[
                    min_bounds[active_rows] <= upper_bounds[batch[0]]
                ]
                if not len(active_rows):
                    break
                for rows in split_into_chunks(active_rows, len(batch)):
                    yield rows, items[batch], vectors[rows] @ self.vectors[
                        items[batch]
                    ].T

    def _settle(self, vectors: np.ndarray, depths: np.ndarray, candidates: list):
        """Rescore and sort the candidate pairs, keeping each query's top ``depth`` items.

        Rounding in a matrix product depends on row position. This element-wise sum does not, so
        identical vectors get identical scores across batches and blocks.
        """
        rows, items = map(np.concatenate, zip(*candidates))
        chunks = split_into_chunks(np.arange(len(rows)), 32 * vectors.shape[1])
        scores = np.concatenate(
            [
                (vectors[rows[idx]] * self.vectors[items[idx]]).sum(axis=1) + 0.0
                for idx in chunks
            ]
        )
        order = np.lexsort((items, -scores, rows))
        top_idx = order[_positions_within_groups(rows[order]) < depths[rows[order]]]
        return rows[top_idx], items[top_idx], scores[top_idx]


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _to_ordered_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Compute ``to_matrix(vectors)[order]`` without an intermediate copy."""
    matrix = np.empty((len(order), len(vectors[0])))
    target_rows = np.argsort(order)
    for chunk in filter(len, vectors.chunks):
        matrix[target_rows[: len(chunk)]] = to_matrix(chunk)
        target_rows = target_rows[len(chunk) :]
    return matrix


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    rows = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(rows, kind="stable")
    chunks = split_into_chunks(np.arange(len(rows)), 4 * vectors.shape[1])
    is_group_start = np.concatenate(
        [rows[order[idx]] != rows[order[idx - 1]] for idx in chunks]
    )
    return _positions_within_groups(is_group_start.cumsum())[np.argsort(order)]
