"""Compute each document's shingle set and count the shingles it shares with other documents."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.parcels import (
    shuffle_by_bucket,
    serialize_buckets,
    deserialize_buckets,
)
from shelfwise.llm.tokens import (
    WHITE_SPACE,
    build_byte_class_table,
    hash_ngrams,
    mix64,
    sorted_distinct,
    split_tokens,
)
from shelfwise.llm.workers import map_batches, iter_slices, to_utf8_bytes

# Target bytes of input text per bucket, which is about a million shingles.
BUCKET_TEXT_BYTES = 8 << 20

_BATCH_BYTES = 4 << 20
_WORD_BYTE_CLASSES = build_byte_class_table(WHITE_SPACE)
_KEY_BUCKET_SCHEMA = "bucket long, keys binary, holders binary, runs binary, repeated binary, sets binary"
_SHARED_COUNTS_SCHEMA = "bucket long, holders binary, shared binary, sets binary"
_PROFILE_SCHEMA = "doc_id long, size long, digest binary, shared long"
_SET_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("size", "<i8"), ("shared", "<i8"), ("digest", "V16")]
)


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, ignoring ASCII case.

    Words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words produces a
    single shingle, and a text with no words produces none.
    """
    tokens = split_tokens(texts, _WORD_BYTE_CLASSES)
    word_hashes = tokens.hashes()
    shingle_hashes = hash_ngrams(word_hashes, shingle_words)
    return [
        (
            sorted_distinct(shingle_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else hash_ngrams(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(tokens.bounds.tolist())
    ]


def with_shingles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return (doc_id, size, digest, shingles) for each row with a non-null id."""
    return map_batches(
        _prepare_texts(documents),
        partial(_shingle_partition, shingle_words),
        "doc_id long, size long, digest binary, shingles array<long>",
    )


def profile_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return (doc_id, size, digest, shared) for each shingle set, using a 128-bit digest.

    ``shared`` is an upper bound on the number of the set's shingles that occur in another document.
    Shingles are shuffled as 32-bit keys, packed into one row per batch and hash bucket. A key that
    repeats within a batch is counted map-side and sent only once, so common phrases cause no skew.
    The counts are then shuffled the same way, bucketed by document id.
    """
    texts = _prepare_texts(documents)
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(math.ceil(text_bytes / BUCKET_TEXT_BYTES), num_partitions)
    bucketed_keys = map_batches(
        texts, partial(_bucket_shingle_keys, shingle_words, buckets), _KEY_BUCKET_SCHEMA
    )
    shared_counts = map_batches(
        shuffle_by_bucket(bucketed_keys),
        partial(_count_shared_keys, buckets),
        _SHARED_COUNTS_SCHEMA,
    )
    return map_batches(
        shuffle_by_bucket(shared_counts), _build_profiles, _PROFILE_SCHEMA
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )


def _iter_shingled_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for rows in iter_slices(batch["text"], _BATCH_BYTES):
            texts = batch["text"][rows]
            set_chunks = (
                compute_shingle_sets(texts[chunk].to_pylist(), shingle_words)
                for chunk in iter_slices(texts)
            )
            yield batch["doc_id"][rows].to_numpy(), [
                shingles for chunk in set_chunks for shingles in chunk
            ]


def _shingle_partition(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, shingle_sets in _iter_shingled_batches(shingle_words, batches):
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [xxhash.xxh128_digest(shingles) for shingles in shingle_sets],
                "shingles": pa.array(
                    [shingles.view(np.int64) for shingles in shingle_sets],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _bucket_shingle_keys(
    shingle_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket each batch's singleton keys, with run-length encoded doc ids, and its duplicate keys.

    The batch's partial set profiles are attached to one bucket to avoid a second scan.
    """
    for doc_ids, shingle_sets in _iter_shingled_batches(shingle_words, batches):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        # The upper 32 bits of a key are its bucket; only the lower 32 bits are serialized.
        keys = ((hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
        is_duplicate = _duplicate_mask(keys)
        singleton_keys = keys[~is_duplicate]
        duplicate_keys = sorted_distinct(keys[is_duplicate])
        run_keys, run_lengths = np.unique(
            singleton_keys >> 32 << 32 | doc_indices[~is_duplicate], return_counts=True
        )

        profiles = np.empty(len(shingle_sets), _SET_DTYPE)
        profiles["doc_id"], profiles["size"] = doc_ids, sizes
        profiles["shared"] = np.bincount(
            doc_indices[is_duplicate], minlength=len(shingle_sets)
        )
        profiles["digest"] = [
            xxhash.xxh128_digest(shingles) for shingles in shingle_sets
        ]
        yield serialize_buckets(
            keys=(singleton_keys >> 32, singleton_keys.astype("<u4")),
            holders=(run_keys >> 32, doc_ids[run_keys & 0xFFFFFFFF].astype("<i8")),
            runs=(run_keys >> 32, run_lengths.astype("<u4")),
            repeated=(duplicate_keys >> 32, duplicate_keys.astype("<u4")),
            sets=(
                np.full(
                    len(shingle_sets),
                    xxhash.xxh64_intdigest(profiles.tobytes()) % buckets,
                ),
                profiles,
            ),
        )


def _count_shared_keys(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count shared keys per document, then rebucket the counts and partial profiles by doc id."""

    def assign_buckets(doc_ids: np.ndarray) -> np.ndarray:
        return (mix64(doc_ids.view(np.uint64)) % buckets).view(np.int64)

    bucket_arrays = deserialize_buckets(batches, "<u4", "<i8", "<u4", "<u4", _SET_DTYPE)
    for keys, run_doc_ids, run_lengths, duplicate_keys, profiles in bucket_arrays:
        is_shared = _duplicate_mask(
            np.concatenate([keys, sorted_distinct(duplicate_keys)])
        )[: len(keys)]
        doc_ids, shared_counts = np.unique(
            np.repeat(run_doc_ids, run_lengths)[is_shared], return_counts=True
        )
        profiles = _select_largest_set_per_id(profiles)
        yield serialize_buckets(
            holders=(assign_buckets(doc_ids), doc_ids),
            shared=(assign_buckets(doc_ids), shared_counts.astype("<u4")),
            sets=(assign_buckets(profiles["doc_id"]), profiles),
        )


def _build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, shared_counts, partial_profiles in deserialize_buckets(
        batches, "<i8", "<u4", _SET_DTYPE
    ):
        profiles = _select_largest_set_per_id(partial_profiles)
        np.add.at(
            profiles["shared"],
            np.searchsorted(profiles["doc_id"], doc_ids),
            shared_counts.astype(np.int64),
        )
        columns = (
            profiles["doc_id"],
            profiles["size"],
            profiles["digest"].tolist(),
            profiles["shared"],
        )
        yield pa.record_batch(
            list(columns), names=["doc_id", "size", "digest", "shared"]
        )


def _select_largest_set_per_id(profiles: np.ndarray) -> np.ndarray:
    """Keep the largest set per id, sorted by id, with ``shared`` summed over all that id's sets."""
    profiles = np.sort(profiles, order=["doc_id", "size", "digest"])
    _, starts, counts = np.unique(
        profiles["doc_id"], return_index=True, return_counts=True
    )
    largest = profiles[starts + counts - 1]
    largest["shared"] = np.add.reduceat(profiles["shared"], starts)
    return largest


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
