"""Schema-enforced Parquet tables that preserve partitioning and clustering on every write.

Parquet directories are not transactional, so writes to one or more tables are staged first and
then committed by a single marker file in the warehouse's ``_commits`` directory:

* A replacement writes to the inactive one of two directories under ``<table>.versions``. Readers
  of the current version are unaffected, and that version stays active if the write fails.
* An append is staged under ``<table>.changes`` and its files are moved into the table. A change ID
  makes retries idempotent.

Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parallelism import estimate_partition_count
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.files import FileSystem, OwnedFolder
from shelfwise.sources.schemas import TableSpec

SCHEMA_FILE = "_schema.json"
# This marker distinguishes an empty table from an empty directory, so it must always be written.
SUCCESS_FILE = "_SUCCESS"
WRITE_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Distribution = Callable[[DataFrame], DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or stored files do not match the table's declared schema."""


def is_one_of(column: str, values: list[str | None]) -> Column:
    """Check whether a column, cast to string, is in ``values``. None matches null.

    Partition values are passed as strings because Spark supports a wider date range than Python.
    """
    matches = (
        F.col(column)
        .cast("string")
        .isin([value for value in values if value is not None])
    )
    return matches | F.col(column).isNull() if None in values else matches


class Table:
    """A Parquet table defined by ``spec`` and identified by its base path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        commits_dir: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._home = path.rstrip("/")
        self._changes = f"{self._home}.changes"
        self._versions = f"{self._home}.versions"
        self._commits = (
            commits_dir or f"{self._home.rpartition('/')[0] or '.'}/_commits"
        )

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self._home)

    @property
    def path(self) -> str:
        """The path of the active version."""
        slot, _ = self._in_service()
        return f"{self._versions}/{slot}" if slot else self._home

    def note(self) -> dict:
        """Return the commit metadata of the active version."""
        _, commit_path = self._in_service()
        return json.loads(self._files.read_text(commit_path)) if commit_path else {}

    def recent(self) -> "Table":
        """Return the active version's side table of incremental appends, reset on replacement."""
        return _AppendDistribution(
            self.spark, f"{self.path}/_recent/rows", self.spec, self._commits
        )

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def size_in_bytes(self) -> int:
        return self._files.size(self.path)

    def verify(self) -> "Table":
        """Validate that the table exists and exactly matches the declared schema."""
        path = self.path
        if not self._files.exists(path):
            raise FileNotFoundError(f"table {self.spec.name} does not exist at {path}")
        if self._files.exists(f"{path}/{SCHEMA_FILE}"):
            self._check_types(
                json.loads(self._files.read_text(f"{path}/{SCHEMA_FILE}"))
            )
            return self
        try:
            self._check_types(dict(self.spark.read.parquet(path).dtypes))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # A table replaced with an empty DataFrame has no file to infer a schema from.
            if not self._files.exists(f"{path}/{SUCCESS_FILE}"):
                raise FileNotFoundError(
                    f"{path} is an empty folder, not a table"
                ) from error
        return self

    def open_for_changes(self) -> "Table":
        """Recover any interrupted change, then `verify` the table and its partitioning."""
        self.finish_interrupted_change()
        partition_col = self.verify().spec.partition_by
        names = self._files.names(self.path)
        if partition_col and not all(
            name.startswith(f"{partition_col}=") for name in names
        ):
            raise SchemaMismatchError(
                f"{self.spec.name} is not partitioned by {partition_col}"
            )
        return self

    def read(self) -> DataFrame:
        return self._read(self.path)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``."""
        return self.read_partitions(self.partitions_of(df))

    def read_partitions(self, values: list[str | None]) -> DataFrame:
        """Read the partitions with the given values. None selects the null partition."""
        return self.read().filter(is_one_of(self.spec.partition_by, values))

    def read_with_file(self) -> DataFrame:
        """Read the table with each row's source file path in a ``file`` column."""
        return self.read().selectExpr("*", "_metadata.file_path AS file")

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        values = df.selectExpr(f"string({self.spec.partition_by})").distinct()
        return [value for (value,) in values.collect()]

    def file_names(self, partition: str) -> list[str]:
        return self._files.names(self._partition_path(partition))

    def as_sql(self) -> str:
        """Return a SQL query with the declared schema that re-lists the files on every run."""
        if not self._files.names(self.path):
            # SQL cannot specify a schema for a path, so write an empty file to infer it from.
            self.verify()._write_no_rows(NULL_PARTITION, "append")
        columns = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.types.items()
        )
        return (
            f"SELECT {', '.join(columns)} FROM parquet.`{self.path.replace('`', '``')}`"
        )

    def create(self, df: DataFrame | None = None) -> "Table":
        """Create the table, optionally populated from ``df``. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(
                f"table {self.spec.name} already exists at {self.path}"
            )
        if df is not None:
            self._writer(df, self._spread_out).parquet(self.path)
        return self._record_schema(self.path)

    def ensure(self) -> "Table":
        """Call `open_for_changes`, or create an empty table, even after an interrupted attempt."""
        try:
            return self.open_for_changes()
        except FileNotFoundError:
            return self._record_schema(self.path)

    def replace(self, df: DataFrame) -> "Table":
        """Replace the table's contents without downtime. ``df`` may be derived from the table."""
        replace_atomically({self: df}, self.note())
        return self

    def overwrite(self, df: DataFrame) -> "Table":
        """Overwrite the table in place. Intended for tables that are not serving reads."""
        self._overwrite(df, self.path, "static", self._spread_out)
        return self

    def replace_partitions(self, df: DataFrame, also: Iterable[str] = ()) -> "Table":
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``also``.

        Spark stages the output first, so a failure during staging leaves the table unchanged.
        """
        self.finish_interrupted_change()
        files_before = {partition: self.file_names(partition) for partition in also}
        self._overwrite(df, self.path, "dynamic", self._spread_out)
        for partition, names in files_before.items():
            if names and names == self.file_names(partition):
                self._write_no_rows(partition, "overwrite")
        return self

    def append(self, df: DataFrame) -> "Table":
        """Append ``df`` as new files, each covering a sorted range of the clustering keys."""
        self.finish_interrupted_change()
        self._writer(df, self.by_key_range).mode("append").parquet(self.path)
        return self

    def append_once(self, df: DataFrame, change_id: str) -> "Table":
        append_atomically({self: df}, change_id)
        return self

    def rewrite_partitions(
        self, df: DataFrame, distribute: Distribution | None = None
    ) -> None:
        """Overwrite partitions with a ``df`` that is derived from them and cannot be recomputed.

        A full copy is staged before any existing file is deleted, so the rewrite can recover from
        an interruption at any point.
        """
        _apply_idempotent_change(
            {self: lambda: self._conform(df).write}, uuid4().hex, "rewrite", distribute
        )

    def finish_interrupted_change(self) -> None:
        """Roll forward a change that was committed but not fully applied. Call before writing."""
        for name in self._files.names(f"{self._changes}/staged"):
            change_key, _, attempt_id = name.rsplit(".", 2)
            is_applied = self._files.exists(f"{self._changes}/staged/{name}/_applied")
            if not is_applied and self._committed_attempt(change_key) == attempt_id:
                self._apply(f"{self._changes}/staged/{name}")

    def by_key_range(
        self, df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Range-partition ``df`` by the table's sort keys so that lookups can skip files.

        Skewed keys are split further by input partition ID. If ``num_partitions`` is omitted,
        Spark coalesces small adjacent partitions.
        """
        if not self.spec.cluster_by:
            return (
                df.repartition(num_partitions)
                if num_partitions
                else df.hint("rebalance")
            )
        range_args = [*filter(None, [num_partitions]), *self.spec.sort_order, "_origin"]
        salted_df = df.withColumn("_origin", F.spark_partition_id())
        return salted_df.repartitionByRange(*range_args).drop("_origin")

    def _spread_out(self, df: DataFrame) -> DataFrame:
        """Range-partition a full write, without coalescing if tasks write a file per partition."""
        if not self.spec.cluster_by:
            return df
        return self.by_key_range(
            df, estimate_partition_count(self.spark) if self.spec.partition_by else None
        )

    def _record_schema(self, path: str) -> "Table":
        self._files.create_text(
            f"{path}/{SCHEMA_FILE}", json.dumps(dict(self.spec.types))
        )
        return self

    def _in_service(self) -> tuple[str | None, str | None]:
        """Return the directory name and commit file path of the latest committed version."""
        for slot, release_id in self._files.entries_from_last(
            f"{self._versions}/pointers"
        ):
            if self._files.exists(f"{self._commits}/releases/{release_id}"):
                return slot, f"{self._commits}/releases/{release_id}"
        return None, None

    def _prepare_replacement(self, df: DataFrame, release_id: str) -> None:
        self.finish_interrupted_change()
        inactive_slot = "b" if self._in_service()[0] == "a" else "a"
        self._overwrite(
            df, f"{self._versions}/{inactive_slot}", "static", self._spread_out
        )
        self._record_schema(f"{self._versions}/{inactive_slot}")
        self._files.add_entry(f"{self._versions}/pointers", [inactive_slot, release_id])

    def _committed_attempt(self, change_key: str) -> str | None:
        commit_path = f"{self._commits}/changes/{change_key}"
        return (
            self._files.read_text(commit_path)
            if self._files.exists(commit_path)
            else None
        )

    def _apply(self, staging_dir: str, distribute: Distribution | None = None) -> None:
        """Apply a staged change to the table. Full and partial retries are idempotent."""
        path = self.path
        if staging_dir.rsplit(".", 2)[1] == "rewrite":
            self._overwrite(
                self._read(staging_dir),
                path,
                "dynamic",
                distribute or self.by_key_range,
            )
        else:
            for partition in (
                self._files.names(staging_dir) if self.spec.partition_by else ["."]
            ):
                self._files.make_folder(f"{path}/{partition}")
                for name in self._files.names(f"{staging_dir}/{partition}"):
                    self._files.move(
                        f"{staging_dir}/{partition}/{name}",
                        f"{path}/{partition}/{name}",
                    )
        self._files.create_text(f"{staging_dir}/_applied", "")

    def _write_no_rows(self, partition: str, mode: str) -> None:
        empty_df = self.spark.range(0, numPartitions=1).select(
            F.lit(None).cast(f"struct<{self.spec.ddl}>").alias("row")
        )
        output_df = empty_df.select("row.*").drop(
            *filter(None, [self.spec.partition_by])
        )
        output_df.write.mode(mode).parquet(self._partition_path(partition))

    def _partition_path(self, value: str) -> str:
        partition_col = self.spec.partition_by
        return f"{self.path}/{partition_col}={value}" if partition_col else self.path

    def _overwrite(
        self, df: DataFrame, path: str, mode: str, distribute: Distribution
    ) -> None:
        writer = self._writer(df, distribute).option("partitionOverwriteMode", mode)
        writer.mode("overwrite").parquet(path)

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.spec.ddl)
            .parquet(path)
            .selectExpr(*self.spec.columns)
        )

    def _writer(self, df: DataFrame, distribute: Distribution) -> DataFrameWriter:
        df = distribute(self._conform(df))
        if self.spec.cluster_by:
            df = df.sortWithinPartitions(*self.spec.sort_order)
        writer = df.write.options(**WRITE_SUCCESS_FILE)
        return (
            writer.partitionBy(self.spec.partition_by)
            if self.spec.partition_by
            else writer
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        self._check_types(dict(df.dtypes))
        return df.selectExpr(*self.spec.columns)

    def _check_types(self, actual_types: dict[str, str]) -> None:
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, "
            f"expected {self.spec.types.get(column, 'no such column')}"
            for column in {**self.spec.types, **actual_types}
            if actual_types.get(column) != self.spec.types.get(column)
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.spec.name}: {'; '.join(mismatches)}")


class _AppendDistribution(Table):
    """Increments aggregated on read. Range partitioning only serves to limit files per partition."""

    def _writer(self, df: DataFrame, distribute: Distribution) -> DataFrameWriter:
        if self.spec.partition_by:
            return super()._writer(df, distribute)
        return self._conform(df).write.options(**WRITE_SUCCESS_FILE)


def replace_atomically(
    table_dfs: Mapping[Table, DataFrame], metadata: Mapping | None = None
) -> None:
    """Write new versions of tables in one warehouse and publish them in a single atomic commit."""
    first_table = next(iter(table_dfs))
    release_id = uuid4().hex
    run_concurrently(
        first_table.spark,
        lambda table: table._prepare_replacement(table_dfs[table], release_id),
        table_dfs,
    )
    first_table._files.create_text(
        f"{first_table._commits}/releases/{release_id}", json.dumps(metadata or {})
    )


def append_atomically(table_dfs: Mapping[Table, DataFrame], change_id: str) -> None:
    """Append to tables in one warehouse atomically and idempotently.

    Retrying a committed change only moves the remaining staged files, so values generated in the
    original attempt are preserved.
    """
    writers = {
        table: partial(table._writer, df, table.by_key_range)
        for table, df in table_dfs.items()
    }
    _apply_idempotent_change(writers, change_id, "append")


def _apply_idempotent_change(
    writers: Mapping[Table, Callable[[], DataFrameWriter]],
    change_id: str,
    operation: str,
    distribute: Distribution | None = None,
) -> None:
    """Stage, commit and apply a change. Staging directory names encode the operation to apply."""
    first_table = next(iter(writers))
    attempt_id = uuid4().hex
    change_key = f"{first_table.spec.name}.{change_id}"
    for table in writers:
        table.finish_interrupted_change()
    if first_table._committed_attempt(change_key):
        return

    def stage(table: Table) -> OwnedFolder:
        staging_dir = OwnedFolder(
            table._files,
            f"{table._changes}/staged/{change_key}.{operation}.{attempt_id}",
        )
        writers[table]().mode("append").parquet(staging_dir.path)
        return staging_dir

    staging_dirs = run_concurrently(first_table.spark, stage, writers)
    first_table._files.create_text(
        f"{first_table._commits}/changes/{change_key}", attempt_id
    )
    for table, staging_dir in zip(writers, staging_dirs, strict=True):
        table._apply(staging_dir.path, distribute)
        staging_dir.remove()
