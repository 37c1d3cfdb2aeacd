"""Route incoming samples by arrival lag so that late data can be reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, to_date, when

from axlewatch.functions.clock import seconds_between
from axlewatch.streaming.job import BatchLog, StreamJob


class LateSampleRouter(StreamJob):
    """Write every raw sample, unchanged, to exactly one of three tables.

    The tables are the Parquet partitions ``routes/route=on_time``, ``route=late`` and
    ``route=no_time``. The last one quarantines samples with a null event time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_seconds: float = 86_400
    ) -> None:
        super().__init__(spark, folder)
        self._late_after_seconds = late_after_seconds
        # Samples in a batch share an arrival date, so the partitioned write needs no shuffle.
        partition_by = ["route", "received_date"]
        self._routes = BatchLog(
            spark, f"{folder}/routes", partition_by, rebalance=False
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        lag = seconds_between(col("devicetime"), col("received_at"))
        route = (
            when(isnull("devicetime"), "no_time")
            .when(lag > self._late_after_seconds, "late")
            .otherwise("on_time")
        )
        return source.withColumns(
            {
                "lag_seconds": lag,
                "route": route,
                "received_date": to_date("received_at"),
            }
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._routes.write(batch, batch_id)

    def read(self) -> DataFrame:
        """Return samples from all routes. Filtering on ``route`` prunes the other partitions."""
        return self._routes.read().drop("batch_id")


def route_summary(routed_df: DataFrame) -> DataFrame:
    """Return the sample count and min/max lag for each arrival date and route."""
    return routed_df.groupBy("received_date", "route").agg(
        count("*").alias("samples"),
        F.min("lag_seconds").alias("min_lag_seconds"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )
