"""Shared streaming components: a sample source, a checkpointed job and idempotent batch logs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from axlewatch.operators.cleaning import clean_samples
from axlewatch.sources.files import escape_glob_path
from axlewatch.sources.scratch import scratch_scope
from axlewatch.sources.tables import StoredTable
from axlewatch.sources.write_limits import open_stream_with_limits, write_limits


def read_sample_stream(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Stream raw samples from Parquet files that are moved into ``folder`` or its subfolders.

    If ``schema`` is omitted, it is inferred from the existing files.
    """
    path = escape_glob_path(folder)
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    schema = schema or spark.read.options(**options).parquet(path).schema
    return open_stream_with_limits(
        spark,
        lambda session: session.readStream.schema(schema)
        .options(**options)
        .parquet(path),
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one folder.

    ``input_columns`` are the columns that the job reads from its source; ``None`` means all.
    """

    input_columns: Sequence[str] | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is a trigger interval such as ``"1 minute"``. If it is omitted, the query
        processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(source.select(*self.input_columns or ["*"]))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with write_limits(source.sparkSession):
            return writer.start()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), write_limits(self.spark):
            self.process(batch, batch_id)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, clean the samples."""
        return clean_samples(source)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Must be idempotent, as a restart may replay it.

        Tables that it stages are removed when it returns.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the batch that writes the rows."""
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))


class BatchLog:
    """A table partitioned by ``partition_by`` and then by ``batch_id``.

    A replayed batch overwrites only its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self._table = StoredTable(
            spark, path, [*partition_by, "batch_id"], rebalance=rebalance
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._table.overwrite_partitions(with_batch_id(rows, batch_id))

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        return self._table.read(dates)
