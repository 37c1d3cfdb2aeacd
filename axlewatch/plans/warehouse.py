"""Storage layout of the tables used by the batch jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.settings import DEFAULT_FEATURES, FeatureSettings
from axlewatch.sources.ledger import DeliveryLedger
from axlewatch.sources.sample_store import SampleStore
from axlewatch.sources.scratch import scratch_folder
from axlewatch.sources.tables import StoredTable, bucket_table
from axlewatch.sources.unit_buckets import UnitBucketedTable


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables under one output folder."""

    spark: SparkSession
    path: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def samples(self) -> SampleStore:
        return SampleStore(self.spark, f"{self.path}/samples")

    def ledger(self) -> DeliveryLedger:
        return DeliveryLedger(self.spark, f"{self.path}/ingest")

    def repeated_samples(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/repeated_samples", ["date"])

    def features(
        self, settings: FeatureSettings = DEFAULT_FEATURES
    ) -> UnitBucketedTable:
        path = f"{self.path}/features_{settings.width_minutes}min"
        return UnitBucketedTable(self.spark, path, settings.unit_buckets)

    def scored(self) -> StoredTable:
        return bucket_table(self.spark, f"{self.path}/scored")

    def table(self, name: str) -> StoredTable:
        """Return an unpartitioned table by name."""
        return StoredTable(self.spark, f"{self.path}/{name}")

    def publish(
        self, folder: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write each DataFrame to ``<folder>/<name>`` and return the stored results by name."""
        writes = {self.table(f"{folder}/{name}"): df for name, df in tables.items()}
        return dict(zip(tables, self.overwrite_all(writes), strict=True))

    def overwrite_all(self, writes: Mapping[StoredTable, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return the stored results."""
        actions = (partial(table.overwrite, df) for table, df in writes.items())
        return run_concurrently(self.spark, *actions)
