import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import queries, queries_sql
from shelfwise.llm.divide_skip import divide_skip
from shelfwise.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_jaccard_components,
    build_similarity_graph,
)
from shelfwise.llm.shingles import profile_sets
from tests.llm.corpus import make_documents_df, replace_words, prose, words

INTEGER_SETS = st.sets(st.integers(0, 19), min_size=1)


@given(
    st.lists(st.tuples(INTEGER_SETS.map(sorted), st.integers(1, 60)), max_size=12),
    st.integers(1, 300),
    INTEGER_SETS,
)
def test_divide_skip_matches_brute_force_count(posting_lists, threshold, candidate_ids):
    totals = Counter()
    for postings, weight in posting_lists:
        totals.update(dict.fromkeys(postings, weight))
    expected = [(n, totals[n]) for n in sorted(candidate_ids) if totals[n] >= threshold]
    candidate_mask = bytearray(record_id in candidate_ids for record_id in range(20))
    assert list(divide_skip(posting_lists, threshold, candidate_mask)) == expected


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_jaccard_join(rows):
    """Return the similarity of each edge and the expected (id, size, component) rows."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    labels = {doc_id: doc_id for doc_id in sets}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return edges, sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets)


@pytest.fixture(scope="module")
def tangled():
    """Build a corpus with a large sparse cluster, small ones, a chain, shared text and duplicates."""
    chain_words = words(500, 1)
    shared_passage = prose(90, 2)
    texts = [replace_words(prose(150, 3), n % 6, n) for n in range(160)]
    texts += [
        replace_words(prose(40 + 30 * (n % 25), 100 + n % 25), n % 7, n)
        for n in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [f"{shared_passage} {prose(2 + n % 25, 200 + n)}" for n in range(70)]
    texts += [prose(60, 4)] * 120 + [prose(n, 300 + n) for n in range(30)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-20))


def test_profiles_count_shared_shingles(spark, tangled):
    doc_freq = Counter(shingle for _, text in tangled for shingle in shingles(text))
    profiles_df = profile_sets(make_documents_df(spark, tangled), 5).select(
        "doc_id", "shared"
    )
    assert dict(profiles_df.collect()) == {
        doc_id: sum(doc_freq[shingle] > 1 for shingle in shingles(text))
        for doc_id, text in tangled
    }


@pytest.mark.parametrize("block_shingles", [1 << 17, 1 << 10])
def test_components_match_brute_force_at_any_block_size(spark, tangled, block_shingles):
    settings = JoinSettings(block_shingles=block_shingles)
    components_df = find_jaccard_components(make_documents_df(spark, tangled), settings)
    assert sorted(components_df.collect()) == brute_force_jaccard_join(tangled)[1]


def test_graph_contains_all_edges_between_distinct_sets(spark, tangled):
    graph = build_similarity_graph(
        make_documents_df(spark, tangled), JoinSettings(block_shingles=4096)
    )
    edges, _ = brute_force_jaccard_join(tangled)
    min_id_by_set = {
        frozenset(shingles(text)): doc_id for doc_id, text in reversed(tangled)
    }
    canonical_ids = set(min_id_by_set.values())
    degree = Counter(node for edge in edges for node in edge)
    expected = [
        (*edge, similarity)
        for edge, similarity in edges.items()
        if canonical_ids >= set(edge)
    ]
    assert sorted(graph.pairs.collect()) == sorted(expected)
    assert sorted(graph.per_document().drop("n_shingles").collect()) == [
        (doc_id, min_id_by_set[frozenset(shingles(text))], degree[doc_id])
        for doc_id, text in tangled
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = prose(60_000, 5)
    texts = [
        None,
        "",
        " \n\t",
        "one two",
        "ONE\vtwo ",
        "two one",
        "É",
        "é",
        "a\0b",
        "a\0c",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += [long_text, replace_words(long_text, 50, 1), "x " * 9, "x " * 5, "x " * 4]
    rows = list(enumerate(texts))
    extra_rows = [rows[3], (None, "one two"), (10, "one two")]
    documents_df = make_documents_df(
        spark, rows + extra_rows, ["size", "digest", "component_id", "label"]
    )
    expected = brute_force_jaccard_join(rows)[1]
    assert sorted(find_jaccard_components(documents_df).collect()) == expected
    assert (expected[11][2], expected[13][2]) == (10, 13)
    assert find_jaccard_components(documents_df.limit(0)).count() == 0


def test_deduplication_keeps_min_id_and_all_columns(spark):
    rows = [
        (7, prose(200, 1)),
        (3, replace_words(prose(200, 1), 1, 1)),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, ["component_id"])
    )
    assert sorted(deduplicated_df.collect()) == [(*row, "clutter") for row in rows[1:]]


def test_matches_reference_sql_on_sample_data(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
    components_df = queries.near_duplicate_components(spark, corpus_dir)
    assert sorted(components_df.collect()) == sorted(expected)
