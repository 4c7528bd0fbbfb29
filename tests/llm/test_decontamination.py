import math
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import queries
from shelfwise.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    join_hamming_neighbours,
    compute_window_fingerprints,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    add_dummy_columns,
    words,
)


def make_benchmark_df(spark, rows):
    return add_dummy_columns(
        spark.createDataFrame(rows, "item_id long, text string"), ["doc_id", "size"]
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_leaks_brute_force(texts, items):
    """Map each leak's (doc_id, item_id) to the (similarity, first_word) of its best window."""

    def get_shingles(tokens):
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    item_freq = Counter(shingle for item in items for shingle in get_shingles(item))
    idf = {
        shingle: round(1000 * math.log1p(len(items) / n))
        for shingle, n in item_freq.items()
    }
    leaks = {}
    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        for doc_id, text in enumerate(texts):
            starts = range(max(len(text) - len(item), 0) + 1)
            overlaps = [
                sum(map(idf.get, item_shingles & get_shingles(text[n : n + len(item)])))
                for n in starts
            ]
            if (similarity := max(overlaps) / sum(map(idf.get, item_shingles))) >= 0.8:
                leaks[doc_id, item_id] = (similarity, overlaps.index(max(overlaps)))
    return leaks


def collect_detected_leaks(spark, texts, items, **options):
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    leaks_df = find_contamination(documents_df, benchmark_df, **options)
    return {row[:2]: (row.similarity, row.first_word) for row in leaks_df.collect()}


def test_fingerprints_equal_bitwise_majority_of_word_hashes(spark):
    def compute_simhash(hashes):
        bit_counts = (
            sum(word_hash >> bit & 1 for word_hash in hashes) for bit in range(64)
        )
        return to_signed_int64(
            sum(
                (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
            )
        )

    rows = [(1, 120, ["same"] * 120), (2, 7, words(12, 1))]
    words_df = spark.createDataFrame(rows, "id int, size int, words array<string>")
    hashes_df = words_df.selectExpr(
        "id", "size", "transform(words, word -> xxhash64(word))"
    )
    expected = [
        (key, size, start, compute_simhash(hashes[start : start + size]))
        for key, size, hashes in hashes_df.collect()
        for start in range(len(hashes) - size + 1)
    ]
    assert sorted(compute_window_fingerprints(words_df, "id").collect()) == expected


def test_short_window_fingerprint_uses_actual_word_count(spark):
    rows = [(num_missing, 30 + num_missing, words(30, 1)) for num_missing in range(6)]
    words_df = spark.createDataFrame(rows, "id int, size int, words array<string>")
    assert (
        len(
            {
                row.fingerprint
                for row in compute_window_fingerprints(words_df, "id").collect()
            }
        )
        == 1
    )


def test_detects_truncated_benchmark_items(spark):
    items = [words(30 + n, n) for n in range(20)]
    texts = [item[:-num_missing] for item in items for num_missing in range(2, 6)]
    actual = collect_detected_leaks(spark, texts, items)
    assert len(actual) == len(texts)
    assert actual == find_leaks_brute_force(texts, items)


@pytest.mark.parametrize("radius", [0, 3, 11])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for item in items * 5
        for num_flips in range(14)
    ]
    probes_df, items_df = (
        spark.createDataFrame(
            [(n, 9, to_signed_int64(bits)) for n, bits in enumerate(fingerprints)],
            f"{key} int, size int, fingerprint long",
        )
        for key, fingerprints in (("probe", probes), ("item", items))
    )
    pairs_df = join_hamming_neighbours(probes_df, items_df, radius).select(
        "probe", "item", "distance"
    )
    assert sorted(pairs_df.collect()) == [
        (p, i, (probe ^ item).bit_count())
        for p, probe in enumerate(probes)
        for i, item in enumerate(items)
        if (probe ^ item).bit_count() <= radius
    ]


@pytest.mark.parametrize("broadcast_words", [1_000_000, 60])
def test_detects_injected_items_without_false_positives(spark, broadcast_words):
    item, other_item = words(50, 1), words(14, 2)
    injected_spans = {
        1: item,
        2: [f"{word.upper()},\n" for word in item],
        3: [*item[:20], "changed", *item[21:]],
        4: item[:-2],
        5: item[:25],
        6: sorted(item),
        7: [],
        8: other_item * 3,
    }
    rows = [
        (n, " ".join([*words(11 * n, 10 + n), *span, *words(30, 50)]))
        for n, span in injected_spans.items()
    ]
    benchmark_df = make_benchmark_df(
        spark, [(100, " ".join(item)), (200, " ".join(other_item))]
    )
    leaks = collect_by_id(
        find_contamination(
            make_documents_df(spark, rows),
            benchmark_df,
            broadcast_words=broadcast_words,
        )
    )
    assert sorted(leaks) == [1, 2, 3, 4, 8]
    assert [leaks[n][1:] for n in (1, 2, 8)] == [
        (100, 1, 11, 0),
        (100, 1, 22, 0),
        (200, 1, 88, 0),
    ]
    assert (leaks[3].similarity, leaks[4].similarity) == (41 / 46, 44 / 46)


@pytest.mark.parametrize("options", [{}, {"radius": 0}])
def test_partial_overlap_detection_matches_brute_force(spark, options):
    items = [words(15 + n, n) for n in range(45)]
    items += [words(6, 50) * 4, [*items[20][:-3], *words(3, 51)]]
    texts = []
    for n, item in enumerate(items):
        min_words = 4 + math.ceil(0.8 * (len(item) - 4))
        prefix = words(1 + n, 100 + n)
        suffix = words(20, 200 + n)
        texts += [
            item[:min_words] + suffix,
            prefix + item[:min_words] + suffix,
            prefix + item[-min_words:],
        ]
        texts += [
            prefix + item,
            item[: min_words - 1] + suffix,
            item[:9] + suffix + item[5:],
        ]
    expected = find_leaks_brute_force(texts, items)
    actual = collect_detected_leaks(spark, texts, items, **options)
    assert len(actual) == len(expected) > 3 * len(items)
    assert actual == expected


def test_detects_embedded_items_shorter_than_a_shingle(spark):
    items = [words(size, size) for size in (1, 2, 3, 4, 5, 20)]
    filler = words(13, 100)
    texts = [
        [*filler[:offset], *item, *filler[offset:]]
        for item in items
        for offset in (0, 7, 13)
    ]
    texts += [filler + item[:-1] for item in items[:5]] + [items[3][::-1]]
    actual = collect_detected_leaks(spark, texts, items)
    assert len(actual) == 3 * len(items)
    assert actual == find_leaks_brute_force(texts, items)


def test_template_shared_by_all_items_is_not_flagged(spark):
    template = prose(60, 1)
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{template} {prose(8, 10 + n)}") for n in range(30)]
    )
    rows = [(1, f"{template} {prose(20, 2)}"), (2, f"{template} {prose(8, 17)}")]
    leaks_df = find_contamination(make_documents_df(spark, rows), benchmark_df)
    assert leaks_df.select("doc_id", "item_id").collect() == [(2, 7)]


def test_handles_edge_case_rows(spark):
    item, long_item = prose(30, 1), prose(1000, 2)
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (2, None),
        (3, "?!"),
        (4, "Yes, sir"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(80_000, 3)} {item}"),
        (4, item),
        (4, item),
        (None, item),
    ]
    rows += [
        (5, "yes sir"),
        (6, f"yes sir {prose(9, 4)}"),
        (7, long_item),
        (8, item[:-5]),
    ]
    documents_df = make_documents_df(spark, rows, ["item_id", "words", "position"])
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_contamination(documents_df, benchmark_df).select(
        "doc_id", "item_id", "first_word"
    )
    expected = [(3, 1, 80_000), (4, 1, 0), (5, 4, 0), (6, 4, 0)]
    expected += [(7, None, 0), (8, 1, 0), (None, 1, 0)]
    assert sorted(map(tuple, leaks_df.collect()), key=str) == expected
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns and sorted(
        collect_by_id(clean_df)
    ) == [1, 2]
    assert find_contamination(documents_df.limit(0), benchmark_df).count() == 0
    assert find_contamination(documents_df, benchmark_df.limit(0)).count() == 0


def test_exact_leaks_in_sample_data_match_substring_search(
    spark, corpus_dir, sample_table
):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = [(row["item_id"], normalize_text(row)) for row in sample_table("benchmark")]
    texts = [(row["doc_id"], normalize_text(row)) for row in sample_table("documents")]
    expected = {
        (doc_id, n) for doc_id, text in texts for n, item in items if item in text
    }
    leaks = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert expected and {row[:2] for row in leaks if row.similarity == 1} == expected
