"""Watch the drop folder and ingest each CSV log as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from axlewatch.functions.rows import union_all
from axlewatch.plans.ingest import validate_delivery
from axlewatch.plans.warehouse import Warehouse
from axlewatch.sources.csv_logs import LogFolder, parse_records, materialize_lines
from axlewatch.sources.log_lines import stream_folder_lines, read_skipped_log_lines
from axlewatch.streaming.job import BatchLog, StreamJob

SPARE_FILES = 16


class LogIngestStream(StreamJob):
    """Ingests a log folder into a warehouse's sample store, with the batch job's validation.

    Each file name is processed once, so files must be complete when moved into the folder, and a
    corrected file with the same name must go through the batch job. A replayed batch replaces the
    samples previously stored from its files. A date partition is compacted once it has more than
    ``spare_files`` excess files, so compaction works the same for many short runs or one long run.

    Spark's file source skips empty and hidden files. To ingest them too, the stream includes a
    heartbeat row on every trigger, and each batch scans the folder for them.
    """

    def __init__(
        self, logs: LogFolder, warehouse: Warehouse, spare_files: int = SPARE_FILES
    ) -> None:
        super().__init__(warehouse.spark, f"{warehouse.path}/watch")
        self._logs = logs
        self._spare_files = spare_files
        self._store = warehouse.samples()
        self._files = BatchLog(self.spark, f"{self.folder}/files")
        self._quarantine = BatchLog(self.spark, f"{self.folder}/quarantine")

    def watch(
        self, every: str | None = None, files_per_batch: int = 100_000
    ) -> StreamingQuery:
        """Start streaming from the configured log folder."""
        log_lines = stream_folder_lines(self._logs.folder(), files_per_batch)
        self._store.create()
        heartbeat = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        return self.start(
            union_all([log_lines, heartbeat.select(col("value").alias("tick"))]), every
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize_lines(
            union_all([batch.filter("tick IS NULL"), self._swept(batch_id)])
        )
        if batch_id > 0 and lines.isEmpty():
            return
        delivery = validate_delivery(parse_records(lines, self._logs.time_formats))
        self._store.merge(delivery.samples, delivery.records_by_date)
        self._files.write(delivery.files, batch_id)
        self._quarantine.write(delivery.rejected_lines, batch_id)
        self._store.compact(
            dates=delivery.records_by_date, spare_files=self._spare_files
        )

    def _swept(self, batch_id: int) -> DataFrame:
        """Read the lines of logs that the file source skips and no earlier batch has processed."""
        processed_files = (
            self.files().filter(f"batch_id < {batch_id}") if batch_id else None
        )
        return read_skipped_log_lines(self._logs.folder(), processed_files)

    def read(self) -> DataFrame:
        return self._store.read()

    def files(self) -> DataFrame:
        """Return the validation result of every file processed so far."""
        return self._files.read()

    def rejected_lines(self) -> DataFrame:
        """Return the quarantined lines that caused files to be rejected."""
        return self._quarantine.read()
