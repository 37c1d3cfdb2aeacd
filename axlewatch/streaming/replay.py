"""Backfill a streaming job's tables by replaying stored samples or logs in arrival order."""

from bisect import bisect
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from axlewatch.functions.clock import get_bucket_start, timestamp_literal
from axlewatch.functions.numeric import indicator
from axlewatch.plans.warehouse import Warehouse
from axlewatch.sources.archive import restore_logs
from axlewatch.sources.csv_logs import LogFolder
from axlewatch.sources.files import Folder
from axlewatch.sources.scratch import scratch_folder, scratch_scope, scratch_writer
from axlewatch.sources.write_limits import write_limits
from axlewatch.streaming.job import StreamJob, read_sample_stream
from axlewatch.streaming.log_watch import LogIngestStream

DEFAULT_NUM_DELIVERIES = 3


@scratch_scope()
def replay_samples(
    raw: DataFrame, job: StreamJob, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay all raw samples through a new job in ``received_at`` order and return its result."""
    columns = job.input_columns or raw.columns
    samples_df = _with_delivery(raw, "received_at", deliveries).select(
        *columns, "delivery"
    )
    folder = Folder(job.spark, scratch_folder(job.spark, "replay"))
    with write_limits(samples_df.sparkSession):
        scratch_writer(samples_df).partitionBy("delivery").parquet(
            f"{folder.path}/waiting"
        )

    # Seed the input directory with an empty file so the job creates its tables even without samples.
    empty_df = samples_df.drop("delivery").limit(0)
    input_path = f"{folder.path}/inbox"
    empty_df.write.parquet(input_path)

    def publish_delivery(delivery_id: int) -> None:
        if folder.has(f"waiting/delivery={delivery_id}"):
            folder.move(f"waiting/delivery={delivery_id}", f"inbox/{delivery_id}")

    publish_delivery(0)
    query = job.start(
        read_sample_stream(job.spark, input_path, empty_df.schema), every="0 seconds"
    )
    try:
        for delivery_id in range(1, deliveries):
            query.processAllAvailable()
            publish_delivery(delivery_id)
        query.processAllAvailable()
    finally:
        query.stop()
    return job.read()


@scratch_scope()
def replay_logs(
    archive: DataFrame, warehouse: Warehouse, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay archived logs into a watched folder by ``modified_at`` and return the ingested data.

    The job restarts for each delivery so that it never reads a partially restored file.
    """
    logs = LogFolder(warehouse.spark, scratch_folder(warehouse.spark, "logs"))
    job = LogIngestStream(logs, warehouse)
    files_df = _with_delivery(archive, "modified_at", deliveries)
    for delivery_id in range(deliveries):
        restore_logs(files_df.filter(col("delivery") == delivery_id), logs.path)
        job.watch().awaitTermination()
    return job.read()


def _with_delivery(df: DataFrame, arrival_col: str, deliveries: int) -> DataFrame:
    """Add a zero-based ``delivery`` index over arrival-hour ranges with similar row counts."""
    counts = dict(
        sorted(df.groupBy(get_bucket_start(arrival_col, 60)).count().collect())
    )
    hours = list(counts)
    cum_counts = list(accumulate(counts.values()))
    splits = range(1, deliveries if hours else 1)
    boundaries = (
        hours[bisect(cum_counts, cum_counts[-1] * i / deliveries)] for i in splits
    )
    boundary_flags = (
        indicator(col(arrival_col) >= timestamp_literal(ts)) for ts in boundaries
    )
    return df.withColumn("delivery", sum(boundary_flags, lit(0)))
