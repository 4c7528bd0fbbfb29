import math

import duckdb
import numpy as np
import pytest

from shelfwise.llm import queries, queries_sql
from shelfwise.llm.top_k import SCORE_LIMIT, to_fixed_point, top_k_by_inner_product
from tests.llm.corpus import add_dummy_columns


def search(spark, query_rows, candidates, k, **options):
    queries_df = spark.createDataFrame(query_rows, "query_id long, vector array<long>")
    candidates_df = spark.createDataFrame(candidates, "vec_id long, vector array<long>")
    input_dfs = (
        add_dummy_columns(df, ["score", "rank", "row", "low"])
        for df in (queries_df, candidates_df)
    )
    return sorted(top_k_by_inner_product(*input_dfs, k, **options).collect())


def brute_force_top_k(query_rows, candidates, k):
    def score(left, right):
        return max(
            min(sum(x * y for x, y in zip(left, right)), SCORE_LIMIT), -SCORE_LIMIT
        )

    rows = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-score(query, vector), n) for n, vector in candidates if n != query_id
        )
        rows += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    "options", [{}, {"bin_bits": 3, "query_block_rows": 7, "candidate_block_rows": 40}]
)
def test_search_matches_brute_force_with_many_ties(spark, options):
    vectors = np.random.default_rng(0).integers(-4, 5, (300, 6))
    vectors[::3] = 3
    candidates = list(enumerate(vectors.tolist()))
    expected = brute_force_top_k(candidates[::10], candidates, 10)
    assert search(spark, candidates[::10], candidates, 10, **options) == expected


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [-1, 2, 3]),
        (5, [2**55 + 1, 1]),
        (6, [2**62, -9]),
    ]
    rows = [
        *valid_rows,
        valid_rows[2],
        (4, [7]),
        (7, None),
        (8, [1, None]),
        (None, [9, 9]),
    ]
    assert search(spark, rows, rows, 10, bin_bits=16) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_empty_and_trivial_inputs(spark):
    zeros = [(n, [0]) for n in range(4)]
    assert search(spark, [], zeros, 3) == search(spark, zeros, [], 3) == []
    assert search(spark, [(1, [2])], [(1, [2])], 3) == []
    assert search(spark, zeros, zeros, 2) == brute_force_top_k(zeros, zeros, 2)


def test_fixed_point_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.5, -0.0001],), ([math.nan],), ([-math.inf],), ([None],), (None,)]
    fixed_point_df = spark.createDataFrame(rows, "v array<float>").select(
        to_fixed_point("v")
    )
    assert [row[0] for row in fixed_point_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]


def test_matches_reference_sql_on_sample_data(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries_sql.NEAREST_VECTORS).fetchall()
    assert sorted(queries.nearest_vectors(spark, corpus_dir).collect()) == sorted(
        expected
    )
