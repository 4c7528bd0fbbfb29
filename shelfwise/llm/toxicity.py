"""Toxicity scoring on deobfuscated text.

Texts are deobfuscated by `shelfwise.llm.deobfuscation` and then scored by a sparse logistic
regression over words and word stems. There is no built-in word list: terms are learned from the
labels, in any language. Weights are non-negative, so polite words cannot cancel out toxic ones.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from shelfwise.llm.deobfuscation import Deobfuscator, count_character_ngrams
from shelfwise.llm.logistic import sigmoid
from shelfwise.llm.sampling import DEFAULT_BOUND, Sample, SampleBound, fit_on_sample
from shelfwise.llm.tokens import (
    WHITE_SPACE,
    build_byte_class_table,
    mix64,
    sorted_distinct,
    split_tokens,
)
from shelfwise.llm.workers import iter_list_slices, apply_text_udf

STEM_BYTES = (4, 5, 6, 7)
CANDIDATE_TERMS = 2_000
L1_PENALTY = 1.0
L2_PENALTY = 0.05
SWEEPS = 30
# Density is occurrences per this many words. Also added to each text's word count for smoothing.
DENSITY_WORDS = 100

_SEPARATORS = build_byte_class_table(
    WHITE_SPACE + (string.punctuation + string.digits).encode()
)
# Non-ASCII punctuation that commonly appears adjacent to a word.
_TYPOGRAPHIC_MARKS = "\u00a0¡¿«»–—‘’“”„…"
_BUCKET_BITS = 22

SparseColumn = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator and a logistic model with a presence weight and a density weight per term."""

    decoder: Deobfuscator
    terms: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self._score_restored(self.decoder.restore(texts))

    def restore_and_score(self, texts: list[bytes]) -> list[tuple[str, float]]:
        restored = self.decoder.restore(texts)
        return list(zip(restored, self._score_restored(restored).tolist(), strict=True))

    def _score_restored(self, texts: list[str]) -> np.ndarray:
        rows, term_indices, values = _extract_features(
            [_normalize_text(text) for text in texts], self.terms
        )
        contributions = (values * self.weights[term_indices]).sum(axis=1)
        return sigmoid(self.bias + np.bincount(rows, contributions, len(texts)))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, bound: SampleBound = DEFAULT_BOUND
) -> ToxicityModel:
    """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is toxic.

    The language model uses n-gram counts from all documents. The classifier is fitted on a labelled
    sample limited by ``bound``. Null labels and texts do not contribute to training. With no
    labels, every text scores 0.5.
    """
    decoder = Deobfuscator(count_character_ngrams(documents))
    return fit_on_sample(documents, labels, bound, partial(fit_toxicity_model, decoder))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Null and empty texts get the minimum."""
    return apply_text_udf(model.scores, text, "double")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the ``restored`` (deobfuscated text) and ``score`` columns."""
    result = apply_text_udf(
        model.restore_and_score, "text", "restored string, score double"
    )
    return documents.withColumns(
        {"restored": result["restored"], "score": result["score"]}
    )


def fit_toxicity_model(decoder: Deobfuscator, sample: Sample) -> ToxicityModel:
    """Run lasso feature selection on the terms most associated with toxicity, then refit."""
    batches = [
        (
            row_slice,
            [
                _normalize_text(text)
                for text in decoder.restore(sample.texts[row_slice])
            ],
        )
        for row_slice in iter_list_slices(sample.texts)
    ] or [(slice(0, 0), [])]
    is_toxic = sample.labels == 1
    terms = _select_candidate_terms(batches, is_toxic)
    columns = _build_feature_columns(batches, terms)
    weights, _ = _fit_non_negative(
        columns, is_toxic, np.ones(len(is_toxic)), L1_PENALTY
    )
    selected = np.flatnonzero(weights)
    weights[selected], bias = _fit_non_negative(
        [columns[i] for i in selected], is_toxic, sample.weights, 0
    )
    weights = weights.reshape(-1, 2)
    is_active = weights.any(axis=1)
    return ToxicityModel(decoder, terms[is_active], weights[is_active], bias)


def _normalize_text(text: str) -> bytes:
    for mark in _TYPOGRAPHIC_MARKS:
        text = text.replace(mark, " ")
    return text.lower().encode()


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count of each text."""
    tokens = split_tokens(texts, _SEPARATORS)
    text_indices, (token_indices, stems) = tokens.owners(), tokens.stems(STEM_BYTES)
    hashes = np.concatenate([tokens.hashes(), mix64(stems)])
    return (
        np.concatenate([text_indices, text_indices[token_indices]]),
        hashes,
        np.diff(tokens.bounds),
    )


def _extract_features(
    texts: list[bytes], vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, vocabulary indices and (presence, density) per (text, term) pair."""
    text_indices, hashes, word_counts = _extract_terms(texts)
    term_indices = vocabulary.get_indexer(hashes)
    matched = np.flatnonzero(term_indices >= 0)
    pairs, counts = np.unique(
        text_indices[matched] << 32 | term_indices[matched], return_counts=True
    )
    rows = pairs >> 32
    density = counts * DENSITY_WORDS / (word_counts[rows] + DENSITY_WORDS)
    return rows, pairs & 0xFFFFFFFF, np.column_stack([np.ones(len(rows)), density])


def _select_candidate_terms(
    batches: Sequence[tuple[slice, list[bytes]]], is_toxic: np.ndarray
) -> pd.Index:
    """Select the terms most overrepresented in toxic texts, by log-likelihood ratio.

    Document frequencies are counted per hash bucket, so memory is independent of vocabulary size.
    """

    def iter_bucketed_terms() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for row_slice, texts in batches:
            text_indices, hashes, _ = _extract_terms(texts)
            yield text_indices + row_slice.start, hashes, (
                hashes >> (64 - _BUCKET_BITS)
            ).view(np.int64)

    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for text_indices, _, buckets in iter_bucketed_terms():
        pairs = sorted_distinct(buckets << 32 | text_indices)
        keys, text_counts = np.unique(
            pairs >> 32 << 1 | is_toxic[pairs & 0xFFFFFFFF], return_counts=True
        )
        counts[keys & 1, keys >> 1] += text_counts
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    frequent_buckets = np.flatnonzero(counts[1] > 1)
    clean_counts, toxic_counts = counts[:, frequent_buckets]
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    log_ratio = toxic_counts * np.log(toxic_rate / base_rate)
    log_ratio += clean_counts * np.log(
        np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate)
    )
    ranked = np.argsort(-log_ratio, kind="stable")
    is_candidate = np.zeros(1 << _BUCKET_BITS, bool)
    is_candidate[
        frequent_buckets[ranked[toxic_rate[ranked] > base_rate][:CANDIDATE_TERMS]]
    ] = True
    candidates = [
        sorted_distinct(hashes[is_candidate[buckets]])
        for _, hashes, buckets in iter_bucketed_terms()
    ]
    return pd.Index(sorted_distinct(np.concatenate(candidates)))


def _build_feature_columns(
    batches: Sequence[tuple[slice, list[bytes]]], vocabulary: pd.Index
) -> list[SparseColumn]:
    """Build two sparse (text indices, values) columns per term: presence, then density."""
    batch_features = []
    for row_slice, texts in batches:
        rows, term_indices, values = _extract_features(texts, vocabulary)
        batch_features.append((rows + row_slice.start, term_indices, values))
    rows, term_indices, values = map(np.concatenate, zip(*batch_features, strict=True))
    order = np.argsort(term_indices, kind="stable")
    groups = np.split(
        order, np.searchsorted(term_indices[order], np.arange(len(vocabulary)))
    )[1:]
    return [
        (rows[group], values[group, feature]) for group in groups for feature in (0, 1)
    ]


def _fit_non_negative(
    columns: Sequence[SparseColumn],
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression by coordinate descent with damped Newton steps."""
    weights = np.zeros(len(columns))
    bias = np.log(
        (sample_weights[is_toxic].sum() + 0.5) / (sample_weights[~is_toxic].sum() + 0.5)
    )
    margins = np.full(len(is_toxic), bias)
    probs = sigmoid(margins)
    feature_order = np.argsort(
        [-values @ (is_toxic - probs)[rows] for rows, values in columns]
    )
    for sweep in range(SWEEPS):
        # Revisit zero-weight features only on every tenth sweep.
        active_set = (
            feature_order[weights[feature_order] > 0] if sweep % 10 else feature_order
        )
        for feature in active_set:
            rows, values = columns[feature]
            probs, weighted_values = (
                sigmoid(margins[rows]),
                values * sample_weights[rows],
            )
            gradient = (
                weighted_values @ (probs - is_toxic[rows])
                + l1_penalty
                + L2_PENALTY * weights[feature]
            )
            hessian = weighted_values @ (values * probs * (1 - probs)) + L2_PENALTY
            step = max(min(-gradient / hessian, 1.0), -1.0, -weights[feature])
            weights[feature] += step
            margins[rows] += step * values
        probs = sigmoid(margins)
        # A featureless pseudo-observation of weight 0.5 per class keeps the bias finite.
        gradient = sample_weights @ (probs - is_toxic) + sigmoid(bias) - 0.5
        step = np.clip(
            -gradient / (sample_weights @ (probs * (1 - probs)) + 0.25), -1, 1
        )
        bias, margins = bias + step, margins + step
    return weights, float(bias)
