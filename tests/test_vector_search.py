import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import matrices
from shelfwise.operators import vector_index, vector_search
from shelfwise.operators.factor_model import similar_by_factors
from shelfwise.operators.vector_search import top_k_matches
from shelfwise.queries import serving, similarity
from shelfwise.session import temporary_setting
from tests.helpers import assert_same_rows, make_df, rows

Vectors = dict[str, np.ndarray]


def brute_force_search(
    queries: Vectors, items: Vectors, k, is_allowed=lambda query, item: True
):
    matches = []
    for query in sorted(queries):
        scores = [
            (-float(queries[query] @ items[i]), i)
            for i in items
            if is_allowed(query, i)
        ]
        top_k = sorted(scores)[: k(query) if callable(k) else k]
        matches += [
            (query, rank, item, -score) for rank, (score, item) in enumerate(top_k, 1)
        ]
    return matches


def generate_clustered_vectors(seed: int, count: int) -> Vectors:
    """Generate clustered vectors with duplicates and a zero vector, quantized to 1/64 for exact sums."""
    centroids = np.random.default_rng(0).normal(size=(6, 8))
    rng = np.random.default_rng(seed)
    matrix = centroids[rng.integers(6, size=count)] + 0.2 * rng.normal(size=(count, 8))
    matrix[::3], matrix[1] = matrix[0], 0
    return {f"id-{i}": vector for i, vector in enumerate(np.rint(matrix * 64) / 64)}


def vectors(spark, id_col: str, vectors_by_id: Vectors):
    records = [
        (vector_id, vector.tolist()) for vector_id, vector in vectors_by_id.items()
    ]
    return make_df(spark, f"{id_col} string, vector array<double>", records)


def compute_tie_aware_recall(matches: list[tuple], exact_matches: list[tuple]) -> float:
    kth_scores = {query: score for query, _, _, score in exact_matches}
    assert [row[:2] for row in matches] == [row[:2] for row in exact_matches]
    assert len({(query, item) for query, _, item, _ in matches}) == len(matches)
    return np.mean(
        [score >= kth_scores[query] - 1e-9 for query, _, _, score in matches]
    )


@pytest.fixture(params=["broadcast", "index"])
def either_path(request, monkeypatch):
    if request.param == "index":
        monkeypatch.setattr(vector_search, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(vector_index, "CELL_ITEMS", 40)
        monkeypatch.setattr(vector_index, "BLOCK_ITEMS", 30)
        monkeypatch.setattr(vector_index, "LANE_QUERIES", 15)


small_vectors = st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=60)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(small_vectors, small_vectors, st.sampled_from([4, 1 << 21]))
def test_block_search_matches_brute_force_with_ties(query_rows, item_rows, matrix_size):
    queries = {f"q{n}": np.array(row, float) for n, row in enumerate(query_rows)}
    items = {
        f"é{n}" if n % 2 else f"z{n}": np.array(row, float)
        for n, row in enumerate(item_rows)
    }
    k_by_query = {query: 1 + n * n % 70 for n, query in enumerate(queries)}
    batch = pa.record_batch(
        {
            "query": list(queries),
            "vector": list(queries.values()),
            "wanted": list(k_by_query.values()),
            "depth": list(k_by_query.values()),
            "floor": [-np.inf] * len(queries),
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(matrices, "MATRIX_SIZE", matrix_size)
        block = matrices.ItemBlock(
            pa.table({"item": [*items], "vector": [*items.values()]})
        )
        matches = pa.Table.from_batches(block.match(batch))
    assert rows(matches, "query", "rank", "item", "score") == brute_force_search(
        queries, items, k_by_query.get
    )


def test_outliers_do_not_force_full_cell_scans(monkeypatch):
    rng = np.random.default_rng(8)
    scales = np.where(np.arange(20_000) % 50, 0.05, 0.5)[:, None]
    items = scales * rng.normal(size=(20_000, 32))
    queries = rng.normal(size=(50, 32))
    ids = [f"{i:05}" for i in range(len(items))]
    block = matrices.ItemBlock(pa.table({"item": ids, "vector": list(items)}))
    original_scan, score_counts = block._scan, []

    def scan_spy(*args):
        for chunk in original_scan(*args):
            score_counts.append(chunk[-1].size)
            yield chunk

    monkeypatch.setattr(block, "_scan", scan_spy)
    search_params = {"wanted": [5] * 50, "depth": [5] * 50, "floor": [-np.inf] * 50}
    batch = pa.record_batch(
        {"query": ids[:50], "vector": list(queries), **search_params}
    )
    matched_ids = pa.Table.from_batches(block.match(batch))["item"].to_pylist()
    assert matched_ids == [
        ids[i] for i in np.argsort(-queries @ items.T)[:, :5].ravel()
    ]
    assert sum(score_counts) < 0.25 * len(queries) * len(items)


def test_candidate_pruning_is_effective_with_skewed_item_norms(monkeypatch):
    rng = np.random.default_rng(10)
    items = rng.lognormal(0, 2, (20_000, 1)) * rng.normal(size=(20_000, 32))
    queries = rng.normal(size=(50, 32))
    ids = [f"{i:05}" for i in range(len(items))]
    block = matrices.ItemBlock(pa.table({"item": ids, "vector": list(items)}))
    original_settle = block._settle
    candidate_counts = []

    def settle_spy(query_batch, depths, candidates):
        candidate_counts.extend(len(indices) for indices, _ in candidates)
        return original_settle(query_batch, depths, candidates)

    monkeypatch.setattr(block, "_settle", settle_spy)
    search_params = {"wanted": [10] * 50, "depth": [10] * 50, "floor": [-np.inf] * 50}
    batch = pa.record_batch(
        {"query": ids[:50], "vector": list(queries), **search_params}
    )
    matched_ids = pa.Table.from_batches(block.match(batch))["item"].to_pylist()
    assert matched_ids == [
        ids[i] for i in np.argsort(-queries @ items.T)[:, :10].ravel()
    ]
    assert sum(candidate_counts) < 1.2 * len(matched_ids)


def test_block_construction_has_bounded_peak_memory():
    matrix = np.random.default_rng(9).normal(size=(60_000, 32))
    items = pa.table(
        {"item": list(map(str, range(len(matrix)))), "vector": list(matrix)}
    )
    tracemalloc.start()
    try:
        matrices.ItemBlock(items)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * matrix.nbytes


def test_index_processes_queries_one_arrow_batch_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "BLOCK_ITEMS", 30)
    queries = generate_clustered_vectors(10, 40)
    items = generate_clustered_vectors(11, 50)
    queries_df = vectors(spark, "query", queries).selectExpr(
        "*", "3L AS wanted", "3L AS depth", "double('-inf') AS floor"
    )

    class BatchLimitedBlock(matrices.ItemBlock):
        def match(self, batch):
            if len(batch) > 7:
                raise MemoryError("more than one batch of queries was held")
            return super().match(batch)

    BatchLimitedBlock.__module__ = "__main__"
    monkeypatch.setattr(vector_index, "ItemBlock", BatchLimitedBlock)
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        index = vector_index.VectorIndex(vectors(spark, "item", items), queries_df)
        matches = rows(index.matches_above_floor(queries_df), "query", "item")
    assert len(matches) == 2 * 3 * len(queries)
    assert set(matches) >= {row[::2] for row in brute_force_search(queries, items, 3)}


def test_search_returns_exact_top_k_after_exclusions(spark, either_path):
    queries = generate_clustered_vectors(1, 60)
    items = generate_clustered_vectors(2, 300)
    excluded_pairs = {row[::2] for row in brute_force_search(queries, items, 4)[::3]}
    excluded_pairs |= {("id-2", item) for item in list(items)[3:]}
    matches_df = top_k_matches(
        vectors(spark, "query", queries),
        vectors(spark, "item", items),
        5,
        excluded=make_df(spark, "query string, item string", excluded_pairs),
        skip_self=True,
    )
    expected = brute_force_search(
        queries, items, 5, lambda q, i: q != i and (q, i) not in excluded_pairs
    )
    assert rows(matches_df) == expected


def test_search_supports_per_query_k(spark, either_path):
    queries = generate_clustered_vectors(3, 12)
    items = generate_clustered_vectors(4, 200)
    k_expr = F.expr("if(query = 'id-5', 10000000000, length(query))")
    matches_df = top_k_matches(
        vectors(spark, "query", queries), vectors(spark, "item", items), k_expr
    )
    assert rows(matches_df) == brute_force_search(
        queries, items, lambda q: 200 if q == "id-5" else len(q)
    )


def test_approximate_search_meets_target_recall_on_unclustered_data(spark, either_path):
    rng = np.random.default_rng(5)
    queries, items = (
        {f"id-{i}": rng.normal(size=16) for i in range(count)} for count in (60, 400)
    )
    matches_df = top_k_matches(
        vectors(spark, "query", queries), vectors(spark, "item", items), 10, recall=0.9
    )
    assert (
        compute_tie_aware_recall(
            rows(matches_df), brute_force_search(queries, items, 10)
        )
        >= 0.9
    )


def test_approximate_search_is_independent_of_partitioning_batching_and_broadcast(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    queries, items = (
        generate_clustered_vectors(count, 9)
        | {f"x{i}": rng.normal(size=8) for i in range(count)}
        for count in (300, 400)
    )

    def search(num_partitions: int) -> list[tuple]:
        input_dfs = vectors(spark, "query", queries), vectors(spark, "item", items)
        return rows(
            top_k_matches(
                *(df.repartition(num_partitions) for df in input_dfs), 10, recall=0.7
            )
        )

    baseline = search(1)
    assert (
        0.6
        < compute_tie_aware_recall(baseline, brute_force_search(queries, items, 10))
        < 0.95
    )
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert search(5) == baseline
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_BYTES", 0)
    assert search(3) == baseline


def test_search_returns_no_matches_for_empty_queries_or_items(spark, either_path):
    for queries, items in (
        ({}, generate_clustered_vectors(6, 5)),
        (generate_clustered_vectors(6, 5), {}),
    ):
        matches_df = top_k_matches(
            vectors(spark, "query", queries), vectors(spark, "item", items), 3
        )
        assert (matches_df.columns, rows(matches_df)) == (
            ["query", "rank", "item", "score"],
            [],
        )


def test_cosine_similarity_is_scale_invariant_and_skips_zero_vectors(spark):
    embeddings = [
        ("a", [3.0, 4.0]),
        ("b", [3e200, 4e200]),
        ("c", [1e-200, 0.0]),
        ("z", [0.0, 0.0]),
    ]
    products_df = make_df(
        spark, "product_id string, embedding array<double>", embeddings
    )
    assert_same_rows(
        rows(similar_by_factors(products_df).filter("product_id != 'c'")),
        [
            ("a", 1, "b", 1.0),
            ("a", 2, "c", 0.6),
            ("b", 1, "a", 1.0),
            ("b", 2, "c", 0.6),
        ],
    )


def load_embeddings(shop_dir: str, kind: str) -> Vectors:
    records = pq.read_table(f"{shop_dir}/{kind}_embeddings.parquet").to_pylist()
    return {row[f"{kind}_id"]: np.array(row["embedding"]) for row in records}


def test_approximate_recommendations_meet_target_recall_on_sample_data(spark, shop_dir):
    users = load_embeddings(shop_dir, "user")
    products = load_embeddings(shop_dir, "product")
    matches = rows(serving.approx_recommend_all_users(spark, shop_dir))
    assert (
        compute_tie_aware_recall(matches, brute_force_search(users, products, 10))
        >= 0.9
    )
    assert all(
        score == users[user] @ products[product] for user, _, product, score in matches
    )


def test_approximate_neighbours_meet_target_recall_on_sample_data(spark, shop_dir):
    embeddings = load_embeddings(shop_dir, "product").items()
    unit_vectors = {
        product: vector / np.linalg.norm(vector)
        for product, vector in embeddings
        if vector.any()
    }
    matches = rows(similarity.approx_similar_by_factors(spark, shop_dir))
    assert (
        compute_tie_aware_recall(
            matches, brute_force_search(unit_vectors, unit_vectors, 10, str.__ne__)
        )
        >= 0.9
    )
