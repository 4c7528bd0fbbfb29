"""Size-bounded, stratified sampling of labelled texts for classifier training."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfwise.llm.workers import map_to_rows, iter_rows, to_utf8_bytes
from shelfwise.sources.scratch import store

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleBound:
    """The maximum number of rows and text bytes that training may load into one process."""

    rows: int = 8_000
    text_bytes: int = 24 << 20


DEFAULT_BOUND = SampleBound()


@dataclass(frozen=True)
class Sample:
    """Untruncated UTF-8 texts with labels, and weights that restore the true class distribution."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleBound,
    fit: Callable[[Sample], Model],
) -> Model:
    """Sample ``documents`` (doc_id, text) with ``labels`` (doc_id, label); run ``fit`` in one task.

    The sample is class-balanced, so a rare label keeps all its texts. Texts are deduplicated and
    sampled by content hash, so the result is independent of ids and partitioning. Rows with a null
    id, label or text are skipped, as is any text that would take the sample over ``bound``.
    """
    hashed_docs = documents.filter(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("draw"), to_utf8_bytes("text").alias("text")
    )
    sampled_rows = _select_stratified_sample(hashed_docs, labels, bound)
    if not sampled_rows:
        return fit(Sample([], np.empty(0), np.empty(0)))
    text_hashes = [row["draw"] for row in sampled_rows]
    classes = np.array([row["label"] for row in sampled_rows])
    _, class_indices, sample_counts = np.unique(
        classes, return_inverse=True, return_counts=True
    )
    weights = (
        np.array([row["count"] for row in sampled_rows]) / sample_counts[class_indices]
    )
    weights /= weights.mean()

    def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        text_by_hash = dict(iter_rows(batches))
        yield (
            pickle.dumps(
                fit(
                    Sample(
                        [text_by_hash[text_hash] for text_hash in text_hashes],
                        classes,
                        weights,
                    )
                )
            ),
        )

    id_array = F.from_json(
        F.lit(str([row["doc_id"] for row in sampled_rows])), "array<bigint>"
    )
    sampled_ids = documents.sparkSession.range(1).select(
        F.explode(id_array).alias("doc_id")
    )
    texts = (
        hashed_docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select("draw", "text")
        .distinct()
    )
    ((pickled_model,),) = map_to_rows(
        texts.repartition(1), fit_in_task, "model binary"
    ).collect()
    return pickle.loads(pickled_model)


def _select_stratified_sample(
    hashed_docs: DataFrame, labels: DataFrame, bound: SampleBound
) -> list[Row]:
    """Return each sampled text's id, hash (``draw``), label and total class size (``count``)."""
    population = store(
        hashed_docs.select("doc_id", "draw", F.length("text").alias("size"))
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    candidates = (
        population.join(store(population.groupBy("label").count()), "label")
        .orderBy((F.col("draw") / 2.0**64 + 0.5) * F.col("count"), "draw", "label")
        .limit(bound.rows)
    )
    sampled_rows = []
    remaining_bytes = bound.text_bytes
    for row in candidates.collect():
        if row["size"] <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row["size"]
    return sampled_rows
