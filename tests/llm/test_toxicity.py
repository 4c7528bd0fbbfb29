from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.deobfuscation import (
    character_ngrams,
    count_character_ngrams,
    build_lattice,
)
from shelfwise.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import collect_by_id, make_documents_df, make_labels_df, prose

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "moron", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "m o r o n": "moron",
    "l.o.s.e.r": "loser",
    "stuuuupid": "stupid",
    "iiddiioott": "idiot",
    "l 0 5 3 r": "loser",
    "M0r0n!": "Moron!",
    "i d i o t!": "idiot!",
    "a l o s e r": "a loser",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(20, n)} a {INSULTS[n % 4] if n < 80 else ''} {prose(n % 50, -n)}"
        for n in range(300)
    ]
    documents_df = make_documents_df(spark, [*enumerate(texts), (300, None)])
    labels = [(n, int(n < 80)) for n in range(301)] + [(5, None), (None, 1)]
    return train_toxicity_model(documents_df, make_labels_df(spark, labels))


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_obfuscated_insults_are_restored_and_scored_as_toxic(model, disguise):
    prefix, suffix = prose(20, 900), prose(20, 901)
    clean, toxic = model.restore_and_score(
        [prefix.encode(), f"{prefix} {disguise} {suffix}".encode()]
    )
    assert (
        toxic[0] == f"{prefix} {OBFUSCATED_INSULTS[disguise]} {suffix}"
        and toxic[1] > 0.8
    )
    assert clean[0] == prefix and clean[1] < 0.1


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        "In 2024, 15 + 3 cost $40!",
        "Größe,  naïve\n\n日本語",
        "",
        "1 2 3 4",
        "wow!!! ok...",
    ]
    assert model.decoder.restore([text.encode() for text in texts]) == texts


@pytest.mark.parametrize("span", ["1d10t", "b-a-l-1", "m 0 r", "s7uuup1d", "4ll"])
def test_viterbi_finds_minimum_cost_decoding(model, span):
    costs = {}
    for path in product(*build_lattice(span)):
        text = "".join(part for part, _, _ in path)
        cost = model.decoder.surprise[character_ngrams(text)].sum() + sum(
            step[2] for step in path
        )
        costs[text] = min(cost, costs.get(text, np.inf))
    assert costs[model.decoder.read(span)] == pytest.approx(
        min(costs.values()), rel=1e-5
    )


def test_ngram_counts_include_every_document(spark):
    counts = count_character_ngrams(
        make_documents_df(spark, [(n, "Abcd!") for n in range(50)])
    )
    *_, abcd, bcd_boundary = character_ngrams("abcd")
    assert counts[abcd] == counts[bcd_boundary] == 50 and counts.sum() == 5 * 50


def test_handles_edge_case_documents_and_empty_input(spark, model):
    texts = [None, "", f"{prose(100_000, 1)} 1d10t", "x1" * 5000, "loser", "loser"]
    documents_df = make_documents_df(
        spark, [(None, text) for text in texts], ["score", "restored"]
    )
    rows = score_toxicity(documents_df, model).collect()
    assert [row.score >= 0.3 for row in rows] == [False, False, True, False, True, True]
    assert rows[0].restored == "" and rows[0].score == min(row.score for row in rows)
    assert score_toxicity(documents_df.limit(0), model).count() == 0
    untrained_model = train_toxicity_model(
        documents_df.limit(0), make_labels_df(spark, [])
    )
    assert untrained_model.scores([b"1d10t", b""]).tolist() == [0.5, 0.5]


def test_held_out_accuracy(spark, corpus_dir, sample_table):
    scores_by_id = collect_by_id(queries.toxicity_scores(spark, corpus_dir))
    labelled = [
        (scores_by_id[row["doc_id"]], row["toxic"]) for row in sample_table("labels")
    ]
    confusion_matrix = Counter(
        (row.predicted, toxic) for row, toxic in labelled if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 10
        and confusion_matrix[0, 1] + confusion_matrix[1, 0] <= 2
    )
    assert len(scores_by_id) == len(sample_table("documents"))
