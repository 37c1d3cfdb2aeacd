"""Sessionize each unit's samples into periods of continuous reporting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, sequence, to_date

from axlewatch.functions.clock import get_bucket_start, add_minutes, timestamp_literal
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.runs import group_into_runs
from axlewatch.settings import DEFAULT_FEATURES
from axlewatch.sources.scratch import staged
from axlewatch.sources.tables import StoredTable, get_distinct_dates
from axlewatch.streaming.job import StreamJob, with_batch_id

_COUNT_COLUMNS = ("samples", "moving_samples", "fault_samples")


class SessionStream(StreamJob):
    """Maintain each unit's sessions, including open ones, split at gaps over ``max_gap_minutes``.

    The session table holds the state, so a late sample can extend a session or merge two at any
    time. The table is partitioned by session end date. Each batch merges only the sessions within
    the maximum gap of its samples and rewrites only the affected partitions.
    """

    input_columns = ("locoid", "devicetime", "gpsspeed", "faultnum")

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_minutes: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self._max_gap_minutes = max_gap_minutes
        self._table = StoredTable(
            spark, f"{folder}/table", ["date"], ["locoid", "start_time"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.recover()
        new_df = staged(self._merge(self._spans(batch)), "sessions")

        def with_metadata(sessions_df: DataFrame) -> DataFrame:
            return with_date(with_batch_id(sessions_df, batch_id), "end_time")

        if not self._table.exists():
            self._table.overwrite_partitions(with_metadata(new_df))
            return
        (min_start_time,) = new_df.agg(F.min("start_time")).first()
        if min_start_time is None:
            return
        matched_df = staged(self._within_reach(new_df, min_start_time), "joined")
        # Rewrites are atomic, so any row with this batch ID means the batch was already applied.
        if matched_df.filter(col("batch_id") == batch_id).isEmpty():
            merged_df = with_metadata(
                self._merge(new_df.unionByName(matched_df.select(*new_df.columns)))
            )
            dates = get_distinct_dates(merged_df.unionByName(matched_df))
            self._table.replace(
                matched_df.select("locoid", "start_time"), merged_df, dates
            )

    def _within_reach(self, new_df: DataFrame, min_start_time: datetime) -> DataFrame:
        """Return stored sessions within ``max_gap_minutes`` of a new session for the same unit."""
        gap = self._max_gap_minutes

        def explode_dates(start_col: str, end_col: str) -> Column:
            return explode(sequence(to_date(start_col), to_date(end_col)))

        padded_ranges_df = new_df.select(
            col("locoid").alias("unit"),
            add_minutes(col("start_time"), -gap).alias("since"),
            add_minutes(col("end_time"), gap).alias("until"),
        ).withColumn("reached", explode_dates("since", "until"))
        overlaps = "locoid = unit AND day = reached AND end_time >= since AND start_time <= until"
        return (
            self._table.read()
            .filter(
                col("date")
                >= to_date(add_minutes(timestamp_literal(min_start_time), -gap))
            )
            .withColumn("day", explode_dates("start_time", "end_time"))
            .join(padded_ranges_df, expr(overlaps), "left_semi")
            .drop("day")
            .distinct()
        )

    def _spans(self, samples_df: DataFrame) -> DataFrame:
        """Pre-aggregate samples into time buckets too short to span two sessions."""
        time_bucket = get_bucket_start("devicetime", self._max_gap_minutes).alias(
            "slice"
        )
        is_moving = col("gpsspeed") > DEFAULT_FEATURES.moving_speed
        return (
            samples_df.groupBy("locoid", time_bucket)
            .agg(
                F.min("devicetime").alias("start_time"),
                F.max("devicetime").alias("end_time"),
                count("*").alias("samples"),
                count_if(is_moving).alias("moving_samples"),
                count_if(col("faultnum") > 0).alias("fault_samples"),
            )
            .drop("slice")
        )

    def _merge(self, spans_df: DataFrame) -> DataFrame:
        runs = group_into_runs(
            spans_df, ["locoid"], self._max_gap_minutes, "start_time", "end_time"
        )
        return runs.agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        ).drop("run")

    def read(self) -> DataFrame:
        return self._table.read().drop("date", "batch_id")
