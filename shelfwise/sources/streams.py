"""Streaming sources. Each message source yields (message_id, publish_ts, payload) rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.files import FileSystem
from shelfwise.sources.schemas import RAW_MESSAGES, TableSpec

# Approximate limits on micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 16 << 30
MAX_BATCH_RECORDS = 50_000_000


def parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec = RAW_MESSAGES
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream.

    Spark ignores files modified more than a week before the newest one it has seen, so do not
    preserve modification times when copying in old files.
    """
    if not path:
        raise ValueError("a stream needs the path of its source")
    if FileSystem(spark, path).is_file(path):
        # Spark treats a plain path as a directory, but accepts a glob that matches one file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(spec.ddl).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Read a Kafka topic as a stream. Requires the Spark Kafka connector on the classpath."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", MAX_BATCH_RECORDS)
        .load()
    )
    return kafka_messages(records)


def kafka_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing the partition and a 48-bit offset into the ID."""
    return records.select(
        F.expr("shiftleft(bigint(partition), 48) + offset AS message_id"),
        F.col("timestamp").alias("publish_ts"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )
