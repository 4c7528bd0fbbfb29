import pytest

from shelfwise.llm import queries
from shelfwise.llm.language_id import (
    hash_subwords,
    identify_languages,
    train_language_classifier,
)
from tests.llm.corpus import collect_by_id, make_documents_df, prose

FOREIGN_CHAR_MAP = str.maketrans("bdfgaeo", "wzchyäö")
SCHEMA = "doc_id long, text string, lang string"


def make_foreign_text(count, seed):
    return prose(count, seed).translate(FOREIGN_CHAR_MAP)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(40, n), "aa") for n in range(40)]
    rows += [(n, make_foreign_text(40, n), "bb") for n in range(40, 80)]
    rows += [
        (80, None, "cc"),
        (81, "123", "cc"),
        (82, "unlabelled", None),
        (None, "x", "cc"),
    ]
    return train_language_classifier(spark.createDataFrame(rows + rows[:3], SCHEMA))


def test_subwords_respect_word_boundaries_and_ignore_case_and_punctuation():
    assert len(hash_subwords("ab")) == len([" a", "ab", "b ", " ab", "ab ", " ab "])
    assert sorted(hash_subwords("Ab, 12 CDE!")) == sorted(hash_subwords("cde ab"))


def test_unknown_scripts_are_rejected_but_assigned_a_known_language(model):
    known, unknown = model.predict(
        [prose(30, 500).encode(), "привет всему миру".encode()]
    )
    assert known[0] == "aa" and known[1] > 0.9 and not known[2]
    assert unknown[0] in ("aa", "bb") and unknown[2]


def test_handles_edge_case_rows(spark, model):
    mostly_foreign_text = f"{prose(20_000, 1)} {make_foreign_text(80_000, 2)}"
    texts = [None, "", "12 ?!", mostly_foreign_text, prose(9, 3), prose(9, 3)]
    documents_df = make_documents_df(
        spark, [(None, text) for text in texts], ["score", "lang_pred"]
    )
    rows = identify_languages(documents_df, model).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "bb", "aa", "aa"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[4] == rows[5]
    assert identify_languages(documents_df.limit(0), model).count() == 0


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = train_language_classifier(spark.createDataFrame([], SCHEMA))
    assert untrained_model.predict([b"some words"]) == [("und", 0.0, True)]


def test_held_out_accuracy_and_calibration(spark, corpus_dir, sample_table):
    predictions = collect_by_id(queries.document_languages(spark, corpus_dir))
    pairs = [
        (predictions[doc["doc_id"]], doc["lang"]) for doc in sample_table("documents")
    ]
    held_out = [
        (row.lang_pred == lang, row.score) for row, lang in pairs if row.held_out
    ]
    accuracy, confidence = (sum(values) / len(held_out) for values in zip(*held_out))
    assert len(held_out) > 150 and accuracy > 0.98 and abs(accuracy - confidence) < 0.03
