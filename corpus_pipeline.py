"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic and low-quality documents, keeps one document per group of near duplicates, and
drops documents that contain a benchmark item. The remaining documents are tokenized and packed.

Each stage takes the session, the previous stage's output, and the directory with the ``documents``,
``labels`` and ``benchmark`` tables. Both classifiers are trained on that directory rather than on
the stage input, so upstream filtering does not affect their predictions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import queries
from shelfwise.llm.decontamination import drop_contaminated
from shelfwise.llm.jaccard_join import drop_near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality import quality_score
from shelfwise.llm.toxicity import toxicity_score
from shelfwise.sources.scratch import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    score = toxicity_score("text", queries.build_toxicity_model(spark, sf_dir))
    return docs.filter(score < queries.DECISION_THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    score = quality_score("text", queries.build_quality_model(spark, sf_dir))
    return docs.filter(score >= queries.DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, checksum and sequence position."""
    chunks = pack_documents(
        docs, queries.resolve_tokenizer_path(), queries.END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
