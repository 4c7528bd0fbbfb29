import gc
import math
import struct
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import queries
from shelfwise.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from shelfwise.llm.tokenizing import Encoder, tokenize_into_pieces
from shelfwise.llm.workers import map_to_rows
from tests.llm.corpus import make_documents_df, prose, add_dummy_columns

FRAGMENTS = [
    *"aB1~' \n\t\0\x1c\x85İΣé日😀",
    "e\N{COMBINING ACUTE ACCENT}",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = (
        Path(queries.resolve_tokenizer_path()).with_name(request.param).read_text()
    )
    return Encoder(tokenizer_json, remembered_words=50), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@given(st.lists(st.integers(0, 20)), st.integers(1, 5))
def test_bitset_packer_matches_naive_best_fit(lengths, max_open_bins):
    packer, free_space, num_bins = BestFitPacker(20, max_open_bins), [], 0
    for length in lengths:
        remaining = min(
            (space for space in free_space if space >= length), default=None
        )
        if remaining is None:
            remaining, num_bins = 20, num_bins + 1
            if length < 20 and len(free_space) == max_open_bins:
                free_space.remove(min(free_space))
        else:
            free_space.remove(remaining)
        free_space += [remaining - length] * (remaining > length)
        sequence_id, offset = packer.place(length)
        assert offset == 20 - remaining and sequence_id < num_bins


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_contiguous_sequences(rows, capacity) -> int:
    rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(chunks) for _, chunks in groupby(rows, lambda row: row.sequence_id)
    ]
    for chunks in sequences:
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    return len(sequences)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, prose(20_000, 1)),
    ]
    rows += [(6, "twice"), (6, "twice")]
    documents_df = make_documents_df(spark, rows, ["length", "ids", "offset"])
    packed_df = pack_documents(
        documents_df, queries.resolve_tokenizer_path(), end_id=1, capacity=64
    )
    chunks = packed_df.collect()
    assert Counter(row[:5] for row in chunks) == Counter(
        compute_expected_chunks(rows, 64)
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(sequences) == count_contiguous_sequences(chunks, 64)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in chunks
    )
    assert (
        pack_documents(
            documents_df.limit(0), queries.resolve_tokenizer_path(), 1
        ).count()
        == 0
    )


def test_workers_release_encoder_after_task(spark):
    def inspect_worker_memory(_):
        num_encoders = sum(type(obj) is Encoder for obj in gc.get_objects())
        yield num_encoders, pa.default_memory_pool().backend_name

    documents_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS doc_id", "'a few words' AS text"
    )
    assert (
        tokenize_into_pieces(documents_df, queries.resolve_tokenizer_path(), 1).count()
        == 8
    )
    actual = map_to_rows(
        documents_df, inspect_worker_memory, "encoders long, allocator string"
    ).collect()
    assert set(actual) == {(0, "system")}


def test_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 97 + 1 AS length"
    )
    chunks_df = add_dummy_columns(chunks_df, ["offset", "sequence_id", "odd name"])
    baseline, repartitioned = (
        sorted(pack_pieces(chunks_df.repartition(n), 3, 128).collect()) for n in (1, 7)
    )
    assert baseline == repartitioned and baseline[0]["odd name"] == "clutter"
    assert (
        count_contiguous_sequences(baseline, 128)
        < 1.04 * sum(row.length for row in baseline) / 128
    )


def test_sample_data_sequence_count_is_near_lower_bound(
    spark, corpus_dir, sample_table
):
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    texts = [(row["doc_id"], row["text"]) for row in sample_table("documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(texts, 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lower_bound = math.ceil(sum(row.length for row in rows) / 4096)
    assert count_contiguous_sequences(rows, 4096) <= 1.02 * lower_bound
