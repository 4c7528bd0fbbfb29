import numpy as np
import pytest

from shelfwise.operators import graph
from shelfwise.sources.schemas import CO_VISITATION
from tests.helpers import make_df, rows


def test_clusters_follow_mutual_edges_along_long_chain(spark):
    chain = [(f"p{i:03}", f"p{i + 1:03}") for i in range(150)]
    mutual_edges = [
        edge for a, b in [*chain, ("x", "y")] for edge in ((a, b, 2), (b, a, 2))
    ]
    ignored_edges = [("x", "p000", 9), ("z", "z", 9), ("z", None, 9), (None, "z", 9)]
    clusters_df = graph.product_clusters(
        make_df(spark, CO_VISITATION, mutual_edges + ignored_edges)
    )
    assert rows(clusters_df) == [
        *((f"p{i:03}", "p000", 151) for i in range(151)),
        ("x", "x", 2),
        ("y", "x", 2),
    ]


def test_centrality_matches_power_iteration_with_dangling_nodes(spark):
    edges = [("a", "b", 3), ("a", "c", 2), ("b", "a", 5), ("b", "d", 2), ("e", "a", 2)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights["abcde".index(source), "abcde".index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(6):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    pairs_df = make_df(spark, CO_VISITATION, [*edges, ("a", "a", 9), ("a", None, 9)])
    result_rows = rows(graph.product_centrality(pairs_df, iterations=6))

    assert [row[1] for row in result_rows] == pytest.approx(scores, rel=1e-12)
    assert [row[2:] for row in result_rows] == [(2, 2), (2, 1), (0, 1), (0, 1), (1, 0)]


def test_multi_hop_similarity_uses_strongest_shortest_path(spark):
    edges = [("a", "b", 9), ("a", "c", 3), ("b", "c", 8), ("b", "d", 2), ("c", "d", 7)]
    edges += [("d", "a", 5), ("d", "e", 6), ("e", "f", 9)]
    result_df = graph.similar_items_multi_hop(make_df(spark, CO_VISITATION, edges))
    assert rows(result_df.filter("product_id = 'a'").drop("product_id")) == [
        (1, "b", 1, 9),
        (2, "c", 1, 3),
        (3, "d", 2, 3),
        (4, "e", 3, 3),
    ]
