"""Maintain a table of each unit's latest position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, when

from axlewatch.operators.cleaning import clean_samples
from axlewatch.sources.scratch import staged
from axlewatch.sources.tables import StoredTable
from axlewatch.streaming.job import StreamJob

_NUM_SHARDS = 8


class PositionStream(StreamJob):
    """Upserts each unit's latest GPS fix by event time, so late samples cannot replace a newer fix.

    State is bounded at one row per unit, so Spark's state store needs no watermark.
    """

    input_columns = ("locoid", "devicetime", "latitude", "longitude")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = StoredTable(
            spark, f"{folder}/table", ["shard"], sort_by=["locoid"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        gps_fix = when(
            expr("latitude IS NOT NULL AND longitude IS NOT NULL"),
            struct(col("devicetime").alias("fix_time"), "latitude", "longitude"),
        )
        return (
            clean_samples(source)
            .groupBy("locoid")
            .agg(
                F.max(gps_fix).alias("fix"),
                F.max("devicetime").alias("last_seen"),
                count("*").alias("samples"),
            )
            .filter("fix IS NOT NULL")
            .select("locoid", "fix.*", "last_seen", "samples")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.recover()
        positions = staged(
            batch.withColumn("shard", pmod(F.hash("locoid"), lit(_NUM_SHARDS))), "fixes"
        )
        if self._table.exists():
            unchanged_df = (
                self._table.read()
                .join(positions.select("shard").distinct(), "shard", "left_semi")
                .join(positions, "locoid", "left_anti")
            )
            positions = positions.unionByName(unchanged_df)
        self._table.rewrite_partitions(positions)

    def read(self) -> DataFrame:
        return self._table.read().drop("shard")
