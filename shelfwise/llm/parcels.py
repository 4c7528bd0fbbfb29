"""Shuffle large volumes of small numbers as packed arrays, with one row per batch and bucket.

One row per number would take several times the space and be far slower.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.tokens import sorted_distinct


def serialize_buckets(**columns: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Serialize each (buckets, values) column to binary, with one row per non-empty ``bucket``."""
    bucket_ids = sorted_distinct(
        np.concatenate([buckets for buckets, _ in columns.values()])
    )
    # NumPy uses a linear-time radix sort for narrow integer types.
    sort_dtype = np.min_scalar_type(bucket_ids.max(initial=0))
    packed = {"bucket": bucket_ids}
    for name, (buckets, values) in columns.items():
        order = np.argsort(buckets.astype(sort_dtype), kind="stable")
        offsets = (
            np.append(np.searchsorted(buckets[order], bucket_ids), len(values))
            * values.itemsize
        )
        buffers = [
            None,
            *map(pa.py_buffer, (offsets.astype(np.int32), values[order].tobytes())),
        ]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)
    return pa.record_batch(packed)


def shuffle_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition and sort so each bucket's rows are adjacent, as `deserialize_buckets` needs."""
    return df.repartition("bucket").sortWithinPartitions("bucket")


def deserialize_buckets(
    batches: Iterator[pa.RecordBatch], *dtypes: np.dtype | str
) -> Iterator[list[np.ndarray]]:
    """Yield all values of each bucket, as one NumPy array per column."""
    for _, bucket_batches in groupby(
        _split_batches_by_bucket(batches), key=lambda batch: batch["bucket"][0].as_py()
    ):
        columns = zip(*(batch.columns[1:] for batch in bucket_batches), strict=True)
        yield [
            np.frombuffer(b"".join(map(_get_data_buffer, chunks)), dtype)
            for chunks, dtype in zip(columns, dtypes, strict=True)
        ]


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch at bucket boundaries."""
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["bucket"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def _get_data_buffer(values: pa.BinaryArray) -> pa.Buffer:
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)
    return data[bounds[values.offset] : bounds[values.offset + len(values)]]
