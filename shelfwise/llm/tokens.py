"""Vectorized tokenization and token hashing of UTF-8 texts, with no per-token Python loop."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
_CHUNK_BYTES = 8
_LOW_BYTES = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)
# Constants from the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def build_byte_class_table(separators: bytes, *groups: bytes) -> bytes:
    """Build a `split_tokens` lookup table: separators map to 0, groups to 2, 3, ..., others to 1."""
    classes = dict.fromkeys(separators, 0)
    for class_id, group in enumerate(groups, start=2):
        classes |= dict.fromkeys(group, class_id)
    return bytes(classes.get(byte, 1) for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``ngram_size`` hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        combined *= _GOLDEN
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers, this is far faster than hash-based ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class Tokens:
    """Token byte ranges in ``data``. Text ``i`` spans the tokens ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, ignoring ASCII case."""
        chunks = self._chunks()
        hashes = (
            chunks[self.starts] & _LOW_BYTES[np.minimum(self.lengths, _CHUNK_BYTES)]
        )
        hashes += self.lengths.view(np.uint64) * _GOLDEN
        long_indices = np.flatnonzero(self.lengths > _CHUNK_BYTES)
        if len(long_indices):
            tail_counts = (self.lengths[long_indices] - 1) // _CHUNK_BYTES
            token_indices = np.repeat(long_indices, tail_counts)
            offsets = (
                expand_ranges(np.ones_like(tail_counts), tail_counts) * _CHUNK_BYTES
            )
            tails = chunks[self.starts[token_indices] + offsets]
            tails &= _LOW_BYTES[
                np.minimum(self.lengths[token_indices] - offsets, _CHUNK_BYTES)
            ]
            tails = mix64(tails + offsets.view(np.uint64) * _GOLDEN)
            hashes[long_indices] += np.add.reduceat(
                tails, np.cumsum(tail_counts) - tail_counts
            )
        return mix64(hashes)

    def stems(self, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return token indices and integer-encoded prefixes for each prefix size (at most 8 bytes).

        For each size, tokens shorter than that size are skipped.
        """
        first_chunks = self._chunks()[self.starts]
        token_indices = [np.flatnonzero(self.lengths >= size) for size in sizes]
        prefixes = [
            first_chunks[rows] & _LOW_BYTES[size]
            for rows, size in zip(token_indices, sizes, strict=True)
        ]
        return np.concatenate(token_indices), np.concatenate(prefixes)

    def _chunks(self) -> np.ndarray:
        """Return the eight lowercased bytes starting at each offset, as one uint64 per offset."""
        return np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data.lower(), strides=(1,)
        )


def split_tokens(texts: Sequence[bytes], class_table: bytes) -> Tokens:
    """Split texts into maximal runs of bytes of the same nonzero class. Space must be class 0."""
    data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = byte_classes[1:] != byte_classes[:-1]
    starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0)) + 1
    ends = np.flatnonzero(is_boundary & (byte_classes[:-1] != 0)) + 1
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Tokens(data, starts, ends - starts, np.searchsorted(starts, text_starts))
