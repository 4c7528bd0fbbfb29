"""Restore obfuscated words, such as "1d10t", "i d i o t" and "idiooot", with a noisy channel model.

Each suspicious span is expanded into a lattice: a symbol may be literal or replace a letter, a
separator may be a word boundary or inserted noise, and a letter may have extra repetitions. The
Viterbi algorithm finds the decoding that minimizes channel cost plus surprisal under a character
n-gram language model trained on the whole corpus. All costs are in nats.
"""

import string
import sys
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.workers import map_batches, iter_slices, to_utf8_bytes

# Common leetspeak symbols, mapped to the letters they can replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "€": "e",
}
# Punctuation and zero-width characters that may be inserted between the letters of a word.
FILLERS = ".-_*~\u00ad\u200b\u200c\u200d\u2060"

SUBSTITUTION_COST = 2.0
STRAY_SYMBOL_COST = 8.0
INSERTED_GAP_COST = 0.5
# Separators in spelt-out text are rarely word boundaries, but the first may follow the word "a".
REAL_GAP_COST = 3.0
REAL_FIRST_SPACE_COST = 1.0
# A double letter is usually the correct spelling, while a longer run usually is not.
REPETITION_COST = 4.0
UNUSUAL_DOUBLE_COST = 6.0

NGRAM_ORDER = 4
BACKOFF_WEIGHT = 5.0
# Model alphabet: 0 for a word boundary, 1 to 26 for a to z, 27 for other letters.
GAP, OTHER_LETTER, ALPHABET = 0, 27, 28
_NUM_CONTEXTS = ALPHABET ** (NGRAM_ORDER - 1)
_CACHED_SPANS, _CACHED_SPAN_CHARS = 1 << 16, 40
_SUBSTITUTE, _FILLER, _SPACE = range(ALPHABET, ALPHABET + 3)

DecodingCandidate = tuple[str, bytes, float]


def count_character_ngrams(documents: DataFrame) -> np.ndarray:
    """Count character 4-grams across all documents, returning all zeros for an empty corpus.

    Counts are pre-aggregated per partition, and the alphabet bounds the result to 28 ** 4 entries.
    """
    texts = documents.select(to_utf8_bytes("text"))
    partial_counts = map_batches(
        texts, _count_partition_ngrams, "ngram long, occurrences long"
    )
    ngrams, totals = (
        partial_counts.groupBy("ngram").sum("occurrences").toArrow().columns
    )
    counts = np.zeros(ALPHABET**NGRAM_ORDER, np.int64)
    counts[ngrams.to_numpy()] = totals.to_numpy()
    return counts


def character_ngrams(text: str) -> np.ndarray:
    """Encode n-grams as base-28 integers, collapsing each run of non-letters to one boundary."""
    symbols = _to_symbols(_to_code_points(f" {text} "))
    symbols = symbols[1:][(symbols[1:] != GAP) | (symbols[:-1] != GAP)]
    padded = np.concatenate([np.zeros(NGRAM_ORDER - 1, np.uint8), symbols])
    ngrams = np.zeros(len(symbols), np.int32)
    for shift in range(NGRAM_ORDER):
        ngrams *= ALPHABET
        ngrams += padded[shift : shift + len(symbols)]
    return ngrams


class Deobfuscator:
    """Decodes obfuscated text using a language model built from the given n-gram counts."""

    def __init__(self, ngram_counts: np.ndarray):
        self.surprise = _build_surprisal_table(ngram_counts)

    def restore(self, texts: list[bytes]) -> list[str]:
        """Decode the suspicious spans in each UTF-8 text, leaving everything else unchanged."""
        decoded = [text.decode(errors="replace") for text in texts]
        joined = "\n".join(decoded)
        starts, ends = self._suspicious_spans(joined)
        text_ends = np.cumsum([len(text) + 1 for text in decoded]) - 1
        spans = zip(
            np.searchsorted(text_ends, starts).tolist(), starts, ends, strict=True
        )
        for text_idx, text_spans in groupby(spans, key=lambda span: span[0]):
            parts = []
            cursor = text_ends[text_idx] - len(decoded[text_idx])
            for _, start, end in text_spans:
                decode = (
                    _read_cached
                    if end - start <= _CACHED_SPAN_CHARS
                    else Deobfuscator.read
                )
                parts += joined[cursor:start], decode(self, joined[start:end])
                cursor = end
            decoded[text_idx] = "".join([*parts, joined[cursor : text_ends[text_idx]]])
        return decoded

    def read(self, span: str) -> str:
        """Viterbi-decode a span between word boundaries. Spans without letters are unchanged."""
        if not any(map(str.isalpha, span)):
            return span
        surprisal = memoryview(self.surprise)
        # Best path to each context: its cost and a linked list of (text, backpointer) pairs.
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in [*build_lattice(span), [("", bytes([GAP]), 0.0)]]:
            next_paths = {}
            for prev_context, (path_cost, path) in paths.items():
                for text, symbols, cost in candidates:
                    context, cost = prev_context, cost + path_cost
                    for symbol in symbols:
                        ngram = context * ALPHABET + symbol
                        cost += surprisal[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (text, path)
            paths = next_paths
        parts, path = [], paths[0][1]
        while path:
            text, path = path
            parts.append(text)
        return "".join(reversed(parts))

    def _suspicious_spans(self, text: str) -> tuple[list[int], list[int]]:
        """Return start and end offsets of words with symbols, separators or unusual repeats."""
        padding = "\n" * NGRAM_ORDER
        code_points = _to_code_points(padding + text + padding)
        char_classes = _build_character_class_table().take(code_points)
        is_letter = (char_classes != GAP) & (char_classes < ALPHABET)
        is_substitute = char_classes == _SUBSTITUTE
        is_filler = char_classes == _FILLER
        is_word_char = is_letter | is_substitute
        case_folded = code_points | 0x20
        is_repeat = case_folded == _shift_array(case_folded, -1)

        is_isolated = (
            is_word_char
            & ~_shift_array(is_word_char, -1)
            & ~_shift_array(is_word_char, 1)
        )
        is_separator = (
            ((char_classes == _SPACE) | is_filler)
            & _shift_array(is_isolated, -1)
            & _shift_array(is_isolated, 1)
        )
        is_inserted = is_separator & (
            _shift_array(is_separator, -2) | _shift_array(is_separator, 2)
        )
        # The last letter of a spelt-out word may be directly followed by an exclamation mark.
        is_inserted |= (
            _shift_array(is_inserted, -2)
            & (char_classes == _SPACE)
            & _shift_array(code_points == ord("!"), 2)
        )
        is_inserted |= (
            is_filler & _shift_array(is_word_char, -1) & _shift_array(is_word_char, 1)
        )
        is_emphasis = (code_points == ord("!")) | (
            _shift_array(is_repeat, 1) & _shift_array(is_repeat, 2)
        )
        is_suspicious = is_inserted | is_substitute & (
            _shift_array(is_letter, 1) | _shift_array(is_letter, -1) & ~is_emphasis
        )

        repeat_idx = np.flatnonzero(is_letter & is_repeat)
        ngrams = np.zeros(len(repeat_idx), np.int64)
        for lag in reversed(range(NGRAM_ORDER)):
            ngrams = (ngrams * ALPHABET + char_classes[repeat_idx - lag]) * is_letter[
                repeat_idx - lag
            ]
        is_suspicious[repeat_idx] |= is_repeat[repeat_idx - 1] | (
            self.surprise[ngrams] > UNUSUAL_DOUBLE_COST
        )

        boundaries = np.flatnonzero(~(is_word_char | is_inserted))
        end_idx = np.unique(np.searchsorted(boundaries, np.flatnonzero(is_suspicious)))
        return (boundaries[end_idx - 1] + 1 - NGRAM_ORDER).tolist(), (
            boundaries[end_idx] - NGRAM_ORDER
        ).tolist()


def build_lattice(span: str) -> list[list[DecodingCandidate]]:
    """Return (text, model symbols, channel cost) candidates for each run of the same character."""
    runs = ["".join(run) for _, run in groupby(span, key=str.lower)]
    is_spelt_out = sum(run[0] in f" {FILLERS}" for run in runs) > len(runs) / 3
    gap_costs = [REAL_GAP_COST if is_spelt_out else 0.0] * len(runs)
    if runs[1:2] == [" "]:
        gap_costs[1] = REAL_FIRST_SPACE_COST
    return [
        _generate_candidates(run, n == len(runs) - 1, gap_costs[n])
        for n, run in enumerate(runs)
    ]


_read_cached = lru_cache(_CACHED_SPANS)(Deobfuscator.read)


def _generate_candidates(
    run: str, is_last: bool, real_gap_cost: float
) -> list[DecodingCandidate]:
    char_class = int(_build_character_class_table()[ord(run[0])])
    count = len(run)
    if char_class in (_FILLER, _SPACE):
        return [(run, bytes([GAP]), real_gap_cost), ("", b"", INSERTED_GAP_COST)]
    length_costs = (
        {count: REPETITION_COST, 2: 0, 1: 0}
        if count > 2
        else {1: REPETITION_COST, count: 0}
    )
    if char_class != _SUBSTITUTE:
        return [
            (run[:length], bytes([char_class]) * length, cost)
            for length, cost in length_costs.items()
        ]
    literal_cost = 0.0 if is_last and run[0] == "!" else STRAY_SYMBOL_COST
    return [(run, bytes([GAP]), literal_cost)] + [
        (
            letter * length,
            bytes([ord(letter) - ord("a") + 1]) * length,
            cost + SUBSTITUTION_COST,
        )
        for letter in LEETSPEAK[run[0]]
        for length, cost in length_costs.items()
    ]


def _build_surprisal_table(ngram_counts: np.ndarray) -> np.ndarray:
    """Compute the surprisal of each symbol in each context, interpolating with shorter contexts.

    Contexts never cross a word boundary, so words are modelled independently.
    """
    counts = ngram_counts.reshape((ALPHABET,) * NGRAM_ORDER)
    probs = np.full(ALPHABET, 1 / ALPHABET)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        backoff_probs = probs
        totals = order_counts.sum(axis=-1, keepdims=True)
        probs = (order_counts + BACKOFF_WEIGHT * backoff_probs) / (
            totals + BACKOFF_WEIGHT
        )
        for gap_axis in range(1, order - 1):
            leading_slices = (slice(None),) * (gap_axis - 1)
            probs[(slice(None), *leading_slices, GAP)] = backoff_probs[
                (*leading_slices, GAP)
            ]
    probs[..., GAP, GAP] = 1
    return -np.log(probs).astype(np.float32).ravel()


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET**NGRAM_ORDER, np.int64)
    for batch in batches:
        texts = batch.column(0)
        for row_slice in iter_slices(texts):
            text = b" ".join(texts[row_slice].to_pylist()).decode(errors="replace")
            counts += np.bincount(character_ngrams(text), minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch(
        {"ngram": observed_ngrams, "occurrences": counts[observed_ngrams]}
    )


def _shift_array(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift the array circularly so that position ``i`` holds ``values[i + offset]``."""
    return np.roll(values, -offset)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    char_classes = _build_character_class_table().take(code_points)
    return char_classes * (char_classes < ALPHABET)


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to model symbol or obfuscation character class."""
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.strings.isalpha(all_chars) * np.uint8(OTHER_LETTER)
    char_classes[_to_code_points(string.ascii_letters)] = np.tile(
        np.arange(1, OTHER_LETTER), 2
    )
    char_classes[_to_code_points("".join(LEETSPEAK))] = _SUBSTITUTE
    char_classes[_to_code_points(FILLERS)] = _FILLER
    char_classes[ord(" ")] = _SPACE
    return char_classes
