"""Entry points that run each operator over whole tables, as ``query(spark, data_dir)``.

``data_dir`` contains documents (doc_id, text, lang), labels (doc_id, quality, toxic), benchmark
(item_id, text), pages (page_id, url, html) and embeddings (vec_id, embedding) as
``<name>.parquet``, and is never modified. Classifiers exclude a holdout fold of ids from training
and flag it in their output, so their accuracy can be evaluated.
"""

import os
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import find_contamination
from shelfwise.llm.html_extraction import extract_main_text
from shelfwise.llm.jaccard_join import find_jaccard_components
from shelfwise.llm.language_id import identify_languages, train_language_classifier
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.packing import pack_pieces, compute_shard_count
from shelfwise.llm.quality import QualityModel, quality_score, train_quality_model
from shelfwise.llm.tokenizing import tokenize_into_pieces
from shelfwise.llm.top_k import to_fixed_point, top_k_by_inner_product
from shelfwise.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity_model
from shelfwise.llm.warc import read_archives, resolve_revisits, write_archives
from shelfwise.llm.workers import configure_for_text
from shelfwise.sources.scratch import new_scratch_path

DECISION_THRESHOLD = 0.3
NEIGHBOURS = 10
QUERY_STRIDE = 100
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


class Fold(NamedTuple):
    """The documents for which the CRC-32 of the id string, modulo ``modulus``, is ``remainder``."""

    modulus: int
    remainder: int

    def holds_document(self) -> Column:
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus == self.remainder).alias("held_out")


LANGUAGE_HOLDOUT = Fold(5, 0)
TOXICITY_HOLDOUT = Fold(4, 2)
QUALITY_HOLDOUT = Fold(5, 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its probability and a low-confidence flag."""
    documents = read_table(spark, data_dir, "documents")
    held_out = LANGUAGE_HOLDOUT.holds_document()
    predictions = identify_languages(
        documents, train_language_classifier(documents.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by fixed-point inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", to_fixed_point("embedding").alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0).toDF(
        "query_id", "vector"
    )
    return top_k_by_inner_product(queries, vectors, NEIGHBOURS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document contains the item."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    score = toxicity_score("text", build_toxicity_model(spark, data_dir))
    return _predict_labels(
        read_table(spark, data_dir, "documents"), score, TOXICITY_HOLDOUT
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files in shared scratch storage and read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return resolve_revisits(
        read_archives(spark, archive_dir).drop("payload", "url")
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT
    )
    summaries = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(summaries, compute_shard_count(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = quality_score("text", build_quality_model(spark, data_dir))
    return _predict_labels(
        read_table(spark, data_dir, "documents"), score, QUALITY_HOLDOUT
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Also configure the session, since every query calls this first."""
    return configure_for_text(spark).read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: Fold
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~holdout.holds_document())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predict_labels(documents: DataFrame, score: Column, holdout: Fold) -> DataFrame:
    scored = documents.select("doc_id", holdout.holds_document(), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
