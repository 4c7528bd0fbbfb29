"""Language identification using averaged subword embeddings (Joulin et al., 2017).

Character n-grams within words are hashed to rows of an embedding table. Their average feeds a
linear softmax layer, and both layers are trained by stochastic gradient descent on a bounded
sample. A holdout set is then used to calibrate confidence and choose the rejection threshold.
Prediction reads each text in full and requires no shuffle.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfwise.llm.sampling import DEFAULT_BOUND, Sample, SampleBound, fit_on_sample
from shelfwise.llm.workers import apply_text_udf

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
DIMENSIONS = 16
LEARNING_RATE = 0.5
STEPS = 16_000
MAX_EPOCHS = 100
EXCERPT_CHARS = (8, 120)
HOLDOUT_MODULUS = 5
TARGET_PRECISION = 0.99
MIN_CONFIDENCE_THRESHOLD = 0.5

_HASH_FACTOR = np.uint32(0x9E3779B1)
_ROWS_PER_SUM = 1 << 16


@dataclass(frozen=True)
class LanguageClassifier:
    """Embedding table (buckets x dimensions), output layer and calibration parameters.

    Logits are multiplied by ``sharpness * n / (n + half_evidence)`` for a text of n subwords, so
    that very short texts get lower confidence than long ones.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = MIN_CONFIDENCE_THRESHOLD

    def logits(self, subwords: np.ndarray) -> np.ndarray:
        total = np.zeros(self.embeddings.shape[1], np.float32)
        for start in range(0, len(subwords), _ROWS_PER_SUM):
            rows = self.embeddings.take(subwords[start : start + _ROWS_PER_SUM], axis=0)
            total += np.ones(len(rows), np.float32) @ rows
        return (total / len(subwords)) @ self.output

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray | int
    ) -> np.ndarray:
        length_factor = subword_counts / (subword_counts + self.half_evidence)
        return _softmax(logits.astype(float) * self.sharpness * length_factor)

    def predict(self, texts: list[bytes]) -> list[tuple[str, float, bool]]:
        return [self._predict_one(text.decode(errors="replace")) for text in texts]

    def _predict_one(self, text: str) -> tuple[str, float, bool]:
        subwords = hash_subwords(text)
        if not len(subwords) or not self.languages:
            return UNDETERMINED, 0.0, True
        probs = self.probabilities(self.logits(subwords), len(subwords))
        best = int(probs.argmax())
        return (
            self.languages[best],
            float(probs[best]),
            bool(probs[best] <= self.threshold),
        )


def train_language_classifier(
    documents: DataFrame,
    bound: SampleBound = DEFAULT_BOUND,
    precision: float = TARGET_PRECISION,
    steps: int = STEPS,
) -> LanguageClassifier:
    """Train a classifier on a sample of ``documents`` (doc_id, text, lang) limited by ``bound``.

    ``precision`` is the target precision of accepted predictions. Rows with no language or no
    letters are skipped; if none remain, the model predicts every text as undetermined.
    """
    labels = documents.selectExpr("doc_id", "lang AS label")
    fit_fn = partial(fit_language_classifier, precision=precision, steps=steps)
    return fit_on_sample(documents, labels, bound, fit_fn)


def predict_language(text: Column | str, model: LanguageClassifier) -> Column:
    """Return a struct of the most likely language, its probability and a low-confidence flag.

    Ties are broken alphabetically. Text that is null or has no letters is predicted as ``und``
    with a score of 0 and is rejected.
    """
    return apply_text_udf(
        model.predict, text, "lang_pred string, score double, rejected boolean"
    )


def identify_languages(documents: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add the `predict_language` fields as columns, overwriting any with the same names."""
    prediction = predict_language("text", model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def hash_subwords(text: str) -> np.ndarray:
    """Return hash buckets for character 2- to 4-grams of lowercased words, including boundaries."""
    is_letter, word_characters = _build_character_tables()
    code_points = word_characters.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    if not is_letter[code_points.max()] and not is_letter.take(code_points).any():
        return np.empty(0, np.uint32)
    in_word = code_points != 0
    hashes, buckets = code_points * _HASH_FACTOR, []
    is_valid = in_word[:-1] | in_word[1:]
    for length in range(2, MAX_SUBWORD_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_FACTOR
        buckets.append(hashes[is_valid])
        is_valid = is_valid[:-1] & in_word[length - 1 : -1]
    return np.concatenate(buckets) >> (32 - BUCKET_BITS)


def fit_language_classifier(
    sample: Sample, precision: float = TARGET_PRECISION, steps: int = STEPS
) -> LanguageClassifier:
    texts_by_language: dict[str, list[str]] = {}
    for raw_text, language in zip(sample.texts, sample.labels.tolist(), strict=True):
        text = raw_text.decode(errors="replace")
        if any(map(str.isalpha, text)):
            texts_by_language.setdefault(language, []).append(text)
    languages = tuple(sorted(texts_by_language))
    training, holdout = [], []
    for label, language in enumerate(languages):
        for position, text in enumerate(texts_by_language[language], start=1):
            (training if position % HOLDOUT_MODULUS else holdout).append((text, label))
    rng = np.random.default_rng(0)
    model = LanguageClassifier(
        languages, *_fit_sgd(training, len(languages), steps, rng)
    )
    excerpts = [(_sample_excerpt(text, rng), label) for text, label in holdout]
    return _calibrate(model, holdout + excerpts, precision) if holdout else model


def _fit_sgd(
    examples: Sequence[tuple[str, int]],
    num_classes: int,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run SGD with one random excerpt per step, so the model is also trained on short texts.

    Embeddings are zero-initialized, so unseen subwords (e.g. an unknown script) favour no language.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.standard_normal((DIMENSIONS, num_classes), np.float32)
    steps = min(steps, MAX_EPOCHS * len(examples))
    for step, example_index in enumerate(
        np.resize(rng.permutation(len(examples)), steps)
    ):
        text, label = examples[example_index]
        subwords = hash_subwords(_sample_excerpt(text, rng))
        if not len(subwords):
            continue
        buckets, counts = np.unique(subwords, return_counts=True)
        frequencies = (counts / len(subwords)).astype(np.float32)
        hidden = frequencies @ embeddings[buckets]
        error = _softmax(hidden @ output)
        error[label] -= 1
        error *= LEARNING_RATE * (1 - step / steps)
        embeddings[buckets] -= np.outer(frequencies, output @ error)
        output -= np.outer(hidden, error)
    return embeddings, output


def _calibrate(
    model: LanguageClassifier, examples: Sequence[tuple[str, int]], precision: float
) -> LanguageClassifier:
    """Scale logits to minimize log loss, then pick the lowest threshold meeting ``precision``."""
    scored_examples = [
        (model.logits(subwords), [len(subwords)], label)
        for text, label in examples
        if len(subwords := hash_subwords(text))
    ]
    logits, subword_counts, labels = map(np.array, zip(*scored_examples, strict=True))
    # Label smoothing prevents overconfidence when the model makes no errors on the holdout set.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )
    param_grid = product(np.geomspace(0.1, 10, 21).tolist(), (0, 5, 15, 50, 150))
    model = min(
        (
            replace(model, sharpness=scale, half_evidence=half_evidence)
            for scale, half_evidence in param_grid
        ),
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(logits, subword_counts) + 1e-300)
        ).sum(),
    )
    confidence = model.probabilities(logits, subword_counts).max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    cumulative_correct = np.cumsum((logits.argmax(axis=1) == labels)[order])
    num_accepted = (
        np.flatnonzero(
            cumulative_correct >= precision * np.arange(1, len(order) + 1)
        ).max(initial=-1)
        + 1
    )
    rejected_scores = confidence[order[num_accepted:]]
    return replace(
        model, threshold=float(rejected_scores.max(initial=MIN_CONFIDENCE_THRESHOLD))
    )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    length = rng.integers(*EXCERPT_CHARS)
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point.

    The first flags letters. The second maps letters and marks to themselves and the rest to 0.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    is_word_char = is_letter.copy()
    is_word_char[
        [
            code_point
            for code_point in range(0x10000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = 1
    return is_letter, code_points * is_word_char
