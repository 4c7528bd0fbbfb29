"""Text quality classification with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of n-grams: token unigrams, token bigrams and token shape
n-grams. The binary features are scaled by the log-count ratio of the two classes and L2-normalized,
and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
Training uses a bounded sample; scoring reads every text in full and needs no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from shelfwise.llm.logistic import fit_platt, sigmoid
from shelfwise.llm.sampling import DEFAULT_BOUND, Sample, SampleBound, fit_on_sample
from shelfwise.llm.tokens import (
    WHITE_SPACE,
    Tokens,
    build_byte_class_table,
    hash_ngrams,
    sorted_distinct,
    split_tokens,
)
from shelfwise.llm.workers import iter_list_slices, apply_text_udf

SVM_COST = 1.0
SMOOTHING = 1.0
SHAPE_NGRAM_SIZE = 6
MIN_DOC_FREQUENCY = 4
MIN_DOC_FRACTION = 0.005
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 50
TOLERANCE = 0.05

_CLASSES = build_byte_class_table(
    WHITE_SPACE, string.digits.encode(), string.punctuation.encode()
)
_BYTE_SHAPES = np.frombuffer(
    build_byte_class_table(
        WHITE_SPACE,
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        string.punctuation.encode(),
        b".,;:'\"()-",
    ),
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """A vocabulary of n-gram hashes, with the log-count ratio and weight of each."""

    ngrams: pd.Index
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def vector(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's normalized sparse feature vector as (indices, values)."""
        indices = self.ngrams.get_indexer(ngrams)
        indices = indices[indices >= 0]
        values = self.ratios[indices]
        return indices, values / (np.sqrt(values @ values) or 1)

    def margins(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        vectors = map(self.vector, ngram_sets)
        return (
            np.array([self.weights[indices] @ values for indices, values in vectors])
            + self.bias
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.margins(compute_ngram_sets(texts)))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleBound = DEFAULT_BOUND,
    cost: float = SVM_COST,
) -> QualityModel:
    """Train on a sample of ``documents`` (doc_id, text) with ``labels`` (doc_id, label).

    ``bound`` limits the sample size. Label 1 means high quality. Null labels and texts are ignored.
    With only one class, every score leans towards that class; with no labels, every score is 0.5.
    """
    return fit_on_sample(
        documents, labels, bound, partial(fit_quality_model, cost=cost)
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that a text is high quality.

    Null is treated as empty text, so its score depends only on the bias.
    """
    return apply_text_udf(model.scores, text, "double")


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, keeping all rows, including duplicates."""
    return documents.withColumn("score", quality_score("text", model))


def fit_quality_model(sample: Sample, cost: float = SVM_COST) -> QualityModel:
    """Fit the classifier and calibrate it with Platt scaling on cross-validated margins."""
    ngram_sets = [
        ngrams
        for rows in iter_list_slices(sample.texts)
        for ngrams in compute_ngram_sets(sample.texts[rows])
    ]
    is_positive = sample.labels == 1
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % CALIBRATION_FOLDS
    )
    margins = np.zeros(len(ngram_sets))
    for fold in range(CALIBRATION_FOLDS):
        train_rows, val_rows = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        fold_model = _fit_svm(
            [ngram_sets[row] for row in train_rows], is_positive[train_rows], cost
        )
        margins[val_rows] = fold_model.margins([ngram_sets[row] for row in val_rows])
    slope, intercept = fit_platt(margins, is_positive, sample.weights)
    model = _fit_svm(ngram_sets, is_positive, cost)
    if slope <= 0:
        # Too few texts to cross-validate, so fall back to the uncalibrated margins.
        return model
    return replace(
        model, weights=slope * model.weights, bias=slope * model.bias + intercept
    )


def compute_ngram_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Return the distinct 32-bit n-gram hashes of each text."""
    tokens = split_tokens(texts, _CLASSES)
    hashes = tokens.hashes()
    text_ids = tokens.owners().view(np.uint64)
    keys = []
    for features, length in (
        (hashes, 1),
        (hashes, 2),
        (_compute_token_shapes(tokens, hashes), SHAPE_NGRAM_SIZE),
    ):
        ngrams = hash_ngrams(features, length)
        start_text_ids = text_ids[: len(ngrams)]
        keys.append(
            (start_text_ids << 32 | ngrams >> 32)[
                start_text_ids == text_ids[length - 1 :]
            ]
        )
    distinct_keys = sorted_distinct(np.concatenate(keys))
    boundaries = np.searchsorted(
        distinct_keys, np.arange(1, len(texts), dtype=np.uint64) << 32
    )
    return np.split(distinct_keys.astype(np.uint32), boundaries)


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimize half the squared L2 norm of the weights and bias plus ``cost`` times the hinge loss.

    Each step solves exactly for the Lagrange multiplier of one sparse (indices, values) vector.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = np.zeros(len(vectors))
    hessian_diag = [values @ values + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(vectors)):
            indices, values = vectors[row]
            gradient = signs[row] * (weights[indices] @ values + bias) - 1
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_alpha != alphas[row]:
                step = (new_alpha - alphas[row]) * signs[row]
                weights[indices] += step * values
                bias += step
                alphas[row], max_violation = new_alpha, max(
                    max_violation, abs(gradient)
                )
        if max_violation < TOLERANCE:
            break
    return weights, float(bias)


def _fit_svm(
    ngram_sets: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    ngrams, doc_freqs = np.unique(
        np.concatenate([np.empty(0, np.uint32), *ngram_sets]), return_counts=True
    )
    # Drop rare n-grams, whose ratios only memorize the labels of the few texts containing them.
    vocab = pd.Index(
        ngrams[doc_freqs >= max(MIN_DOC_FREQUENCY, MIN_DOC_FRACTION * len(ngram_sets))]
    )
    counts = np.full((2, len(vocab)), SMOOTHING)
    for ngram_set, label in zip(ngram_sets, is_positive, strict=True):
        indices = vocab.get_indexer(ngram_set)
        counts[int(label), indices[indices >= 0]] += 1
    log_prob_neg, log_prob_pos = np.log(counts / counts.sum(axis=1, keepdims=True))
    model = QualityModel(vocab, log_prob_pos - log_prob_neg, np.zeros(len(vocab)), 0.0)
    vectors = [model.vector(ngram_set) for ngram_set in ngram_sets]
    weights, bias = dual_coordinate_descent(
        vectors, np.where(is_positive, 1.0, -1.0), len(vocab), cost
    )
    return replace(model, weights=weights, bias=bias)


def _compute_token_shapes(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Encode each token's shape from the classes of its first and last bytes.

    A token that repeats either of the previous two tokens in its text gets shape 0.
    """
    data = np.frombuffer(tokens.data, np.uint8)
    first_bytes = data[tokens.starts]
    last_bytes = data[tokens.starts + tokens.lengths - 1]
    shapes = _BYTE_SHAPES[first_bytes] * 8 + _BYTE_SHAPES[last_bytes]
    token_keys = hashes + tokens.owners().view(np.uint64)
    for lag in (1, 2):
        shapes[lag:][token_keys[lag:] == token_keys[:-lag]] = 0
    return shapes.astype(np.uint64)
