from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm.sampling import SampleBound, fit_on_sample
from shelfwise.llm.tokens import WHITE_SPACE, build_byte_class_table, split_tokens
from tests.llm.corpus import make_documents_df, make_labels_df, prose

TEXTS = st.lists(st.text("aAbé\0 \n", max_size=40).map(str.encode), max_size=6)


@given(TEXTS)
def test_token_hashes_match_iff_words_match(texts):
    tokens = split_tokens(texts, build_byte_class_table(WHITE_SPACE))
    expected = [
        (n, word) for n, text in enumerate(texts) for word in text.lower().split()
    ]
    assert tokens.owners().tolist() == [text_index for text_index, _ in expected]
    hash_word_pairs = set(
        zip(tokens.hashes().tolist(), (word for _, word in expected), strict=True)
    )
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len({word for _, word in expected})
    )


def draw_sample(documents_df, labels_df, bound):
    return fit_on_sample(documents_df, labels_df, bound, fit=lambda sample: sample)


def test_sample_respects_size_limits_and_keeps_all_minority_class_rows(spark):
    rows = [(n, prose(10, min(n, 200))) for n in range(400)] + [
        (400, None),
        (None, "stray"),
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n < 5)) for n in range(401)] + [(3, 1), (7, None)]
    )
    documents_df = make_documents_df(spark, rows, ["label", "size", "draw"])
    sample = draw_sample(documents_df, labels_df, SampleBound(rows=40))
    assert (len(set(sample.texts)), sample.labels.sum()) == (40, 5)
    assert round(sample.weights[sample.labels == 1].sum() / 40 * 201) == 5
    assert (
        draw_sample(documents_df.repartition(3), labels_df, SampleBound(40)).texts
        == sample.texts
    )
    byte_limited_sample = draw_sample(
        documents_df, labels_df, SampleBound(40, text_bytes=500)
    )
    assert 400 < sum(map(len, byte_limited_sample.texts)) <= 500
