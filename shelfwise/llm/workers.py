"""Helpers for running this package's functions in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import shelfwise
from shelfwise.session import configure
from shelfwise.sources.files import FileSystem
from shelfwise.sources.scratch import new_scratch_path

INPUT_BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
OUTPUT_BATCH_BYTES = 4 << 20
OUTPUT_BATCH_ROWS = 10_000
_ARCHIVE_NAME = "shelfwise-code"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply `configure` to a session and limit its Arrow batch size.

    A running task holds several off-heap copies of its batch, and Spark's default allows a batch
    of texts to reach 64 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", INPUT_BATCH_BYTES)
    return configure(spark)


def distribute_library(spark: SparkSession) -> None:
    """Ship the package to executors as a zip file, via the shared scratch directory."""
    package_dir = Path(shelfwise.__file__).parent
    sc = spark.sparkContext
    already_zipped = not package_dir.is_dir()
    if already_zipped or any(_ARCHIVE_NAME in name for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, _ARCHIVE_NAME)}.zip"
    FileSystem(spark, path).create_bytes(path, buffer.getvalue())
    sc.addPyFile(path)


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks.

    Arrow's default allocator retains some freed memory indefinitely, so this also switches the
    worker to the system allocator.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    pool.release_unused()


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so invalid UTF-8 can be passed to Python. Null becomes empty bytes."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices, each limited to ``max_bytes`` plus at most one extra text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_list_slices(texts: Sequence[bytes]) -> Iterator[slice]:
    return iter_slices(pa.array(texts, pa.large_binary()))


def apply_text_udf(
    batch_fn: Callable[[list[bytes]], Sequence], text: Column | str, result_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF, passing it UTF-8 encoded texts one slice at a time."""
    distribute_library(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        release_memory()
        chunks = [
            pa.array(batch_fn(texts[row_slice].to_pylist()), arrow_type)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(to_utf8_bytes(text))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow``, shipping this package to executors and releasing unused worker memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from transform(batches)
        release_memory()

    distribute_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_to_rows(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``transform``, which yields tuples of ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return map_batches(
        df, lambda batches: _to_record_batches(transform(batches), arrow_schema), schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if buffered_bytes >= OUTPUT_BATCH_BYTES or len(buffer) == OUTPUT_BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
