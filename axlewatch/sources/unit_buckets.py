"""A date-partitioned table with optional Spark bucketing by unit.

All rows of a unit share one bucket ID. A full table scan reads each unit's history in a single
task, so window functions and aggregations by unit need no shuffle.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from axlewatch.sources.tables import Partition, StoredTable

_BUCKET_COUNT_FILE = "_UNIT_BUCKETS"


class UnitBucketedTable(StoredTable):
    """Rows per ``locoid`` and ``ts``, which :meth:`overwrite` hashes into ``num_buckets`` buckets.

    Without a bucket count, it writes an unbucketed table. Reads and partial rewrites follow the
    existing layout. Spark keeps bucketing metadata only in its catalog, so a bucketed folder is
    registered as an external table on each use. It stays readable as plain Parquet.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int | None = None
    ) -> None:
        super().__init__(spark, path, partition_by=["date"], sort_by=["locoid", "ts"])
        self._wanted_buckets = num_buckets

    def buckets(self) -> int | None:
        """Return the stored bucket count, or ``None`` if the table is not bucketed."""
        is_bucketed = self._folder.has(_BUCKET_COUNT_FILE)
        return int(self._folder.read_text(_BUCKET_COUNT_FILE)) if is_bucketed else None

    def read_as_is(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        num_buckets = self.buckets()
        if partitions is not None or not num_buckets:
            return super().read_as_is(partitions)
        table_name = self._vacant_name()
        uri = self._folder.uri()
        location = uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema().toNullable().toDDL()}) USING parquet
            PARTITIONED BY (date) CLUSTERED BY (locoid) SORTED BY (locoid, ts)
            INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        self.spark.catalog.recoverPartitions(table_name)
        return self.spark.table(table_name)

    def rewrite_partitions(
        self,
        rows: DataFrame,
        may_empty: Sequence[Partition] = (),
        grouped: bool = False,
        carried: DataFrame | None = None,
    ) -> None:
        # Staged files have no bucket ID in their names, so they cannot move into a bucketed table.
        if carried is not None and self.buckets():
            rows, carried = rows.unionByName(carried), None
        super().rewrite_partitions(rows, may_empty, grouped, carried)

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str = "dynamic",
        grouped: bool = False,
    ) -> None:
        is_full_overwrite = overwrite_mode == "static"
        num_buckets = self._wanted_buckets if is_full_overwrite else self.buckets()
        if not num_buckets:
            super()._save(rows, mode, overwrite_mode, grouped)
            return
        # Repartitioning and bucketing use the same hash, so each date gets one file per bucket.
        writer = rows.repartition(num_buckets, "locoid").write.bucketBy(
            num_buckets, "locoid"
        )
        writer.sortBy(*self._sort_by).saveAsTable(
            self._vacant_name(),
            "parquet",
            mode,
            list(self._partition_by),
            path=self._folder.uri(),
            compression="zstd",
            partitionOverwriteMode=overwrite_mode,
        )
        if is_full_overwrite:
            self._folder.add_file(_BUCKET_COUNT_FILE, str(num_buckets))

    def _empty_partition(self, rows: DataFrame, value: str) -> None:
        # Partition the empty write so it creates no data file, as every file needs a bucket ID.
        writer = (
            rows.drop("date").limit(0).write.option("partitionOverwriteMode", "static")
        )
        writer.parquet(f"{self.path}/date={value}", "overwrite", ["locoid"])

    def _vacant_name(self) -> str:
        """Drop any catalog entry for this folder and return its table name. Files are untouched."""
        table_name = f"axlewatch_{sha256(self._folder.uri().encode()).hexdigest()[:24]}"
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        return table_name
