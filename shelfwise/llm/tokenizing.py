"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.tokens import expand_ranges
from shelfwise.llm.workers import map_batches, release_memory, iter_slices

SEQUENCE_TOKENS = 4096
TOKEN_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_500_000

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_TEXT = "It's  a probe,\n\tof 2 lines. "


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return (doc_id, piece, start, length, ids).

    Documents longer than ``max_tokens`` are split, and only the last piece can be shorter than
    that. ``ids`` contains little-endian uint32 values. A null text is treated as empty and yields
    only the end token. Each row is a separate document regardless of its id, and other columns are
    ignored. ``tokenizer_path`` is a ``tokenizers`` JSON file and need not exist on the executors.
    """
    if max_tokens < 1:
        raise ValueError(f"a piece needs room for a token, got {max_tokens}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    )
    tokenize = partial(_tokenize_partition, definition, end_id, max_tokens)
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    Other tokenizers encode whole texts. Both paths produce the same ids.
    """

    def __init__(self, definition: str, remembered_words: int = MAX_CACHED_WORDS):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._separator, full_text_ids, *per_word_ids = self._ids(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._by_word = len(self._separator) == 1 and full_text_ids == list(
            chain(*per_word_ids)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of token ids for each text."""
        if not self._by_word:
            return pa.concat_arrays(
                [self._each(texts[rows].to_pylist()) for rows in iter_slices(texts)]
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        The cache stays chunked, so it is never copied as a whole.
        """
        if sum(map(len, self._words)) > self._remembered_words:
            self._forget()
        # Build the hash table from the requested words, which are far fewer than the cached ones.
        matches = pc.index_in(pa.chunked_array(self._words, pa.string()), words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        miss_batches = np.split(
            misses, range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL)
        )
        encoded = [
            self._in_one_call(words.take(batch).to_pylist()) for batch in miss_batches
        ]
        new_ids = pa.concat_arrays(encoded)
        cached_ids = pa.chunked_array(self._word_ids, new_ids.type).filter(
            matches.is_valid()
        )
        if len(misses):
            self._words.append(words.take(misses))
            self._word_ids.append(new_ids)
        input_order = np.argsort(np.append(hits, misses))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)

    def _in_one_call(self, words: list[str]) -> pa.ListArray:
        """Encode the words as one delimited string, which is far cheaper than one at a time."""
        ids = np.array(self._ids([f" {_SEPARATOR} ".join(words)])[0], np.uint32)
        is_separator = ids == self._separator[0]
        boundaries = np.flatnonzero(is_separator)
        if len(boundaries) != len(words) - 1:
            return self._each(words)
        offsets = np.concatenate(
            [[0], boundaries - np.arange(len(boundaries)), [len(ids) - len(boundaries)]]
        )
        return pa.ListArray.from_arrays(offsets, ids[~is_separator])

    def _each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._ids(texts), pa.list_(pa.uint32()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _forget(self) -> None:
        self._words: list[pa.Array] = []
        self._word_ids: list[pa.ListArray] = []


def _tokenize_partition(
    definition: str, end_id: int, max_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition with a task-scoped encoder, so idle workers retain no word cache."""
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition)
        release_memory()
        doc_ids, texts = batch.columns
        for rows in iter_slices(texts):
            yield _split_into_pieces(
                doc_ids[rows], encoder.encode(texts[rows]), end_id, max_tokens
            )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, max_tokens: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        TOKEN_TYPE, copy=False
    )
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(token_counts), piece_counts)
    piece_lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": [
                piece.tobytes()
                for piece in np.split(ids, np.cumsum(piece_lengths[:-1]))
            ],
        }
    )
