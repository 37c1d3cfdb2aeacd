"""Tables stored as zstd Parquet folders, with recoverable rewrites by one writer at a time."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, collect_set
from pyspark.sql.types import StructType

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.functions.rows import union_all
from axlewatch.sources.files import Folder, TemporaryFolder, escape_glob_path
from axlewatch.sources.scratch import scratch_writer
from axlewatch.sources.write_limits import write_limits

# Parquet readers skip names that start with an underscore, so a table stays a plain dataset.
_COMPLETE = "_COMPLETE"
_SCHEMAS_DIR = "_schemas"
_PENDING_DIR = "_pending"
_READY = "_READY"
_SWAPPED = "_SWAPPED"
_APPLIED = "_APPLIED"
_CARRIED_OVER = "carried"

# If this column is present, each partition is written as one file per distinct value.
FILE_NUMBER_COLUMN = "lot AS file"

# At this many keys, the broadcast hash table takes roughly 100 MB.
_MAX_BROADCAST_KEYS = 1_000_000

# A value of a table's first partition column.
Partition = date | int


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing or only partially written."""


@dataclass(frozen=True)
class PendingWrite:
    """New ``rows`` for some ``partitions`` of a table, staged in ``folder`` until committed."""

    folder: TemporaryFolder
    rows: DataFrame
    partitions: list[Partition]


def get_partition_values(rows: DataFrame, column: str) -> list[Partition]:
    """Collect the sorted distinct values of a low-cardinality partition column."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


def get_distinct_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted distinct values of the ``date`` column."""
    return get_partition_values(rows, "date")


class StoredTable:
    """A Parquet table with a recorded schema, which keeps it readable when it has no rows.

    With ``rebalance``, rows are shuffled before they are written, so that a small partition gets
    one file and a large one is split over many tasks. Pass ``grouped`` to skip the shuffle for rows
    already clustered by partition: each task then writes one file per partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = tuple(partition_by)
        self._sort_by = tuple(sort_by)
        self._rebalance = rebalance
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return self._folder.has(_COMPLETE)

    def require(self) -> None:
        """Raise :class:`MissingTableError` unless the table exists."""
        if not self.exists():
            raise MissingTableError(
                f"no complete table at {self.path}; run the job that writes it"
            )

    def schema(self) -> StructType | None:
        """Return the latest recorded schema, or ``None`` before the first write."""
        versions = self._schema_versions()
        if not versions:
            return None
        return StructType.fromJson(
            json.loads(self._folder.read_text(f"{_SCHEMAS_DIR}/{versions[-1]}"))
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read all or the given partitions. Fails if the table is missing or partially written."""
        self.require()
        if self._interrupted():
            raise MissingTableError(
                f"an update of {self.path} was stopped midway; run it again"
            )
        return self.read_as_is(partitions)

    def read_as_is(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read without completeness checks, for writers resuming after an interrupted run."""
        reader = self.spark.read.schema(self.schema()).option("basePath", self.path)
        return reader.parquet(*self._paths(partitions))

    def data_files(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """List the ``path`` and ``length`` of the table's Parquet files without opening them."""
        options = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}
        files = self.spark.read.load(self._paths(partitions), "binaryFile", **options)
        return files.select("path", "length")

    def partition_count(self) -> int:
        """Count the top-level partition directories."""
        return sum("=" in name for name in self._folder.names_in("."))

    def group(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so that each table partition spans as few tasks as its size allows."""
        return rows.hint("rebalance", *self._partition_by)

    def without(self, existing_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join this table's rows with staged ``keys``, keeping them clustered by partition."""
        return self.joined(existing_df, keys, keys.columns, "left_anti")

    def joined(
        self, existing_df: DataFrame, keys: DataFrame, on: Column | list[str], how: str
    ) -> DataFrame:
        """Join this table's rows with staged ``keys``, keeping them clustered by partition."""
        if keys.count() <= _MAX_BROADCAST_KEYS:
            return existing_df.join(broadcast(keys), on, how)
        return self.group(existing_df.join(keys, on, how))

    def overwrite(self, rows: DataFrame, grouped: bool = False) -> DataFrame:
        """Replace the whole table and return its stored rows."""
        self._save(rows, "overwrite", "static", grouped)
        self._record_schema(rows.schema)
        self._mark_complete()
        return self.read_as_is()

    def append(self, rows: DataFrame, grouped: bool = False) -> None:
        self._record_schema(rows.schema)
        self._save(rows, "append", grouped=grouped)
        self._mark_complete()

    def overwrite_partitions(
        self,
        rows: DataFrame,
        may_empty: Sequence[Partition] = (),
        grouped: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, which must not be read from this table.

        Partitions in ``may_empty`` are cleared even if they receive no new rows.
        """
        self._record_schema(rows.schema)
        partitions_to_clear = set(map(str, may_empty))
        if partitions_to_clear and len(self._partition_by) == 1:
            partitions_to_clear -= set(
                map(str, get_partition_values(rows, *self._partition_by))
            )
        for value in partitions_to_clear:
            self._empty_partition(rows, value)
        self._save(rows, "overwrite", grouped=grouped)
        self._mark_complete()

    def rewrite_partitions(
        self,
        rows: DataFrame,
        may_empty: Sequence[Partition] = (),
        grouped: bool = False,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite partitions with ``rows`` that were partly read from those partitions.

        Spark deletes the old partition before it moves the new one in, so a failure in between
        would lose the retained rows. The rows are therefore staged first, which lets
        :meth:`recover` finish an interrupted commit.

        Unchanged rows may be passed separately as ``carried``, if they are clustered by partition
        and each of their partitions appears in ``rows`` or ``may_empty``. They are staged as final
        data files, which the commit moves into place to avoid writing them twice.
        """
        if not self.exists():
            rows = rows if carried is None else union_all([rows, carried])
            self.overwrite_partitions(rows, grouped=grouped)
            return
        self._record_schema(rows.schema)
        pending = TemporaryFolder(self.spark, f"{self.path}/{_PENDING_DIR}", "rewrite")
        save_rows = partial(scratch_writer(rows).parquet, f"{pending.path}/rows")
        with write_limits(rows.sparkSession):
            if carried is None:
                save_rows()
            else:
                run_concurrently(
                    self.spark, save_rows, partial(self._set_aside, carried, pending)
                )
        pending.add_file(_READY, " ".join(map(str, may_empty)))
        self._publish(pending, grouped)
        pending.remove(marker=_READY)

    @contextmanager
    def draft(self, rows: DataFrame) -> Iterator[PendingWrite]:
        """Stage the new rows of a rewrite so that the caller can read them before :meth:`swap_in`.

        This avoids a second staged copy. The pending write is discarded if its commit has not
        started when the block exits.
        """
        rows = rows.unionByName(self.read([]).limit(0))
        pending = TemporaryFolder(self.spark, f"{self.path}/{_PENDING_DIR}", "rewrite")
        path = f"{pending.path}/rows"
        observation = Observation()
        partitions = collect_set(self._partition_by[0])
        try:
            with write_limits(rows.sparkSession):
                scratch_writer(
                    rows.observe(observation, partitions.alias("partitions"))
                ).parquet(path)
            staged_df = self.spark.read.schema(rows.schema).parquet(
                escape_glob_path(path)
            )
            yield PendingWrite(
                pending, staged_df, sorted(observation.get["partitions"])
            )
        finally:
            if not pending.has(_READY):
                pending.remove()

    def swap_in(
        self,
        pending_write: PendingWrite,
        may_empty: Sequence[Partition],
        grouped: bool,
        carried: DataFrame,
    ) -> None:
        """Commit rows already staged by :meth:`draft`. See :meth:`rewrite_partitions`."""
        self._record_schema(pending_write.rows.schema)
        self._set_aside(
            pending_write.rows.limit(0).unionByName(carried), pending_write.folder
        )
        pending_write.folder.add_file(_READY, " ".join(map(str, may_empty)))
        self._publish(pending_write.folder, grouped)
        pending_write.folder.remove(marker=_READY)

    def replace(
        self, keys: DataFrame, rows: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Within ``partitions``, delete the stored rows that match ``keys`` and insert ``rows``."""
        self.recover()
        if self.schema() is not None:
            unchanged_df = self.read_as_is(partitions).join(
                keys, keys.columns, "left_anti"
            )
            rows = rows.unionByName(unchanged_df)
        self.rewrite_partitions(rows, may_empty=partitions)

    def recover(self) -> None:
        """Complete any interrupted rewrites. Writers call this before reading the table."""
        for pending in self._interrupted():
            self._publish(pending)
            pending.add_file(_APPLIED)

    def _interrupted(self) -> list[Folder]:
        folders = (
            Folder(self.spark, f"{self.path}/{_PENDING_DIR}/{name}")
            for name in self._folder.names_in(_PENDING_DIR)
        )
        return [
            folder
            for folder in folders
            if folder.has(_READY) and not folder.has(_APPLIED)
        ]

    def _set_aside(self, carried: DataFrame, pending: Folder) -> None:
        path = f"{pending.path}/{_CARRIED_OVER}"
        staging_table = StoredTable(self.spark, path, self._partition_by, self._sort_by)
        staging_table._save(carried, "append", grouped=True)

    def _publish(self, pending: Folder, grouped: bool = False) -> None:
        # Repeating the overwrite on recovery would delete any carried-over files already moved in.
        if not pending.has(_SWAPPED):
            rows = self.spark.read.parquet(escape_glob_path(f"{pending.path}/rows"))
            self.overwrite_partitions(rows, pending.read_text(_READY).split(), grouped)
            pending.add_file(_SWAPPED)
        self._move_in(f"{pending.path.removeprefix(f'{self.path}/')}/{_CARRIED_OVER}")

    def _move_in(self, source_dir: str, partition_prefix: str = "") -> None:
        """Move data files into the table from a subfolder with the same partition layout."""
        for name in self._folder.names_in(f"{source_dir}/{partition_prefix}"):
            relative_path = f"{partition_prefix}{name}"
            if "=" in name:
                self._move_in(source_dir, f"{relative_path}/")
            elif name.endswith(".parquet") and not self._folder.has(relative_path):
                self._folder.move(f"{source_dir}/{relative_path}", relative_path)

    def _paths(self, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return [escape_glob_path(self.path)]
        names = sorted({f"{self._partition_by[0]}={value}" for value in partitions})
        return [
            escape_glob_path(f"{self.path}/{name}")
            for name in names
            if self._folder.has(name)
        ]

    def _empty_partition(self, rows: DataFrame, value: str) -> None:
        first_column, *other_columns = self._partition_by
        writer = (
            rows.drop(first_column)
            .limit(0)
            .write.option("partitionOverwriteMode", "static")
        )
        writer.parquet(
            f"{self.path}/{first_column}={value}", "overwrite", other_columns
        )

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str = "dynamic",
        grouped: bool = False,
    ) -> None:
        sort_columns = [*self._partition_by, *self._sort_by]
        if FILE_NUMBER_COLUMN in rows.columns:
            rows = rows.repartition(*self._partition_by, FILE_NUMBER_COLUMN).drop(
                FILE_NUMBER_COLUMN
            )
            rows = rows.sortWithinPartitions(*sort_columns)
        elif self._partition_by and self._rebalance:
            rows = (rows if grouped else self.group(rows)).sortWithinPartitions(
                *sort_columns
            )
        writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
        with write_limits(rows.sparkSession):
            writer.parquet(
                self.path, mode, list(self._partition_by), compression="zstd"
            )

    def _schema_versions(self) -> list[str]:
        return [
            name
            for name in self._folder.names_in(_SCHEMAS_DIR)
            if name.endswith(".json")
        ]

    def _record_schema(self, schema: StructType) -> None:
        schema = StructType(
            [field for field in schema if field.name != FILE_NUMBER_COLUMN]
        )
        current_schema = self.schema()
        if (
            current_schema is None
            or current_schema.simpleString() != schema.simpleString()
        ):
            version = len(self._schema_versions())
            self._folder.add_file(f"{_SCHEMAS_DIR}/{version:06d}.json", schema.json())

    def _mark_complete(self) -> None:
        if not self.exists():
            self._folder.add_file(_COMPLETE)


def bucket_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a table of rows per unit and time bucket, laid out for date and unit filters."""
    return StoredTable(spark, path, partition_by=["date"], sort_by=["locoid", "ts"])
