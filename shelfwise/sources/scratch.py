"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is stored on an executor alone, so losing one never loses an intermediate result.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.files import FileSystem, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "folder of short-lived results", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint dir if unset.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfwise-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _scoped_scratch_dir.get() or get_shared_dir(spark).rstrip("/")
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Write this block's intermediate results to a new scratch directory, deleted on exit."""
    path = new_scratch_path(spark, "batch")
    scratch_dir = OwnedFolder(FileSystem(spark, path), path)
    token = _scoped_scratch_dir.set(path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate ``df`` and truncate its lineage with a reliable checkpoint."""
    if _scoped_scratch_dir.get():
        # Use Parquet here because Spark controls the location and cleanup of checkpoints.
        return store(df)
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like `materialize`, but write to Parquet so the optimizer gets accurate size statistics.

    A small result can then be broadcast before the large side of a join is shuffled.
    A checkpoint only retains its plan's size estimate, and in iterative joins these estimates
    compound until planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
