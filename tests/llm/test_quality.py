from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.quality import (
    dual_coordinate_descent,
    compute_ngram_sets,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_labels_df,
    prose,
    words,
)


def junk(count, seed):
    """Generate low-quality text: a keyword list or a single repeated word."""
    return " | ".join(words(count, seed)) if seed % 2 else f"{prose(1, seed)} " * count


@pytest.fixture(scope="module")
def model(spark):
    texts = [(junk if n < 40 else prose)(20 + n, n) for n in range(160)]
    labels = [(n, int(n >= 40)) for n in range(161)] + [(1, None)]
    documents_df = make_documents_df(spark, [*enumerate(texts), (160, None)])
    return train_quality_model(documents_df, make_labels_df(spark, labels))


def test_coordinate_descent_hinge_objective_matches_grid_search():
    features = np.random.default_rng(0).normal(size=(30, 2))
    labels = np.where(features @ [1, -2] + np.sin(9 * features[:, 0]) > 0.3, 1.0, -1.0)

    def objective(coef):
        return (
            coef @ coef / 2
            + np.maximum(1 - labels * (features @ coef[:2] + coef[2]), 0).sum()
        )

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), row) for row in features], labels, 2, 1.0
    )
    grid_min = min(
        objective(np.array(coef)) for coef in product(np.linspace(-3, 3, 31), repeat=3)
    )
    assert objective(np.append(weights, bias)) <= 1.01 * grid_min


def test_ngrams_are_binary_features_and_do_not_span_texts():
    ngram_sets = compute_ngram_sets([b"a b a b a", b"", b"a c"])
    assert [len(ngrams) for ngrams in ngram_sets] == [len(["a", "b", "ab", "ba"]), 0, 3]
    assert ngram_sets[2].tolist() == compute_ngram_sets([b"A c"])[0].tolist()


def test_low_quality_ngram_has_negative_log_count_ratio(model):
    (pipe_index,) = model.ngrams.get_indexer(compute_ngram_sets([b"|"])[0])
    assert model.ratios[pipe_index] < -2


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", prose(100_000, 1), junk(50, 301), "unseen " * 90, prose(30, 500)]
    documents_df = make_documents_df(
        spark, [(None, text) for text in texts * 2], ["score"]
    )
    scores = [row.score for row in score_quality(documents_df, model).collect()]
    assert scores[:6] == scores[6:] and 0 < scores[0] == scores[1] < 1
    assert [score >= 0.3 for score in scores[2:6]] == [True, False, False, True]
    assert score_quality(documents_df.limit(0), model).count() == 0


def test_trains_with_single_class_or_no_labels(spark):
    documents_df = make_documents_df(spark, [(n, prose(30, n)) for n in range(12)])
    assert train_quality_model(documents_df, make_labels_df(spark, [])).scores(
        [b"x"]
    ).tolist() == [0.5]
    positive_only_model = train_quality_model(
        documents_df, make_labels_df(spark, [(n, 1) for n in range(12)])
    )
    assert positive_only_model.scores([b"x"])[0] > 0.5


def test_held_out_accuracy(spark, corpus_dir, sample_table):
    predictions = collect_by_id(queries.quality_scores(spark, corpus_dir))
    labelled = [
        (predictions[row["doc_id"]], row["quality"]) for row in sample_table("labels")
    ]
    confusion_matrix = Counter(
        (row.predicted, label) for row, label in labelled if row.held_out
    )
    assert (
        confusion_matrix[0, 0] >= 9
        and confusion_matrix[0, 1] + confusion_matrix[1, 0] <= 2
    )
