"""Audit trail of each CSV log's ingestion result, across all deliveries to a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from axlewatch.sources.tables import StoredTable, get_partition_values


class DeliveryLedger:
    """Per-file results of all deliveries, and quarantined lines from each log's latest version.

    Both tables are partitioned by ``delivery``, an increasing sequence number.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._verdicts = StoredTable(spark, f"{path}/files", ["delivery"])
        self._quarantine = StoredTable(spark, f"{path}/quarantine", ["delivery"])

    def verdicts(self) -> DataFrame:
        """Return the ingestion results, one row per delivery and file."""
        return self._verdicts.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines that have not been corrected yet."""
        return self._quarantine.read()

    def record(
        self, identity: str, files: DataFrame, rejected_lines: DataFrame
    ) -> None:
        """Record a delivery, overwriting the latest one if it has the same ``identity``."""
        delivery_number = lit(self._number_for(identity))
        entries = files.withColumns(
            {"identity": lit(identity), "delivery": delivery_number}
        )
        self._verdicts.overwrite_partitions(entries)

        lines = rejected_lines.withColumn("delivery", delivery_number)
        file_paths = files.select("file_path")
        self._quarantine.recover()
        if self._quarantine.exists():
            stale_lines = self.quarantine().join(file_paths, "file_path", "left_semi")
            self._quarantine.replace(
                file_paths, lines, get_partition_values(stale_lines, "delivery")
            )
        else:
            self._quarantine.overwrite_partitions(lines)

    def _number_for(self, identity: str) -> int:
        if not self._verdicts.exists():
            return 1
        aggregations = [F.max("delivery"), max_by("identity", "delivery")]
        latest_number, latest_identity = self.verdicts().agg(*aggregations).first()
        return (
            latest_number if latest_identity == identity else (latest_number or 0) + 1
        )
