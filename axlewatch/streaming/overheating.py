"""Match overheating minutes with the fault codes that follow them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest

from axlewatch.functions.clock import get_bucket_start, add_minutes
from axlewatch.functions.rows import null_as_false
from axlewatch.operators.cleaning import clean_samples, with_date
from axlewatch.settings import DEFAULT_LIMITS, RuleLimits
from axlewatch.sources.scratch import staged
from axlewatch.sources.tables import get_distinct_dates
from axlewatch.streaming.job import BatchLog, StreamJob

MAX_LAG_MINUTES = 10


class OverheatFaultStream(StreamJob):
    """Joins overheating minutes to faults that follow within ``MAX_LAG_MINUTES``.

    The output has one row per unit, overheating minute, fault minute and fault code. Either event
    may arrive first and arbitrarily late, so both are logged at minute granularity. Each pair is
    appended once, by the first batch in which both events are available.
    """

    input_columns = ("locoid", "devicetime", "xtempmotor1_1", "faultnum")

    def __init__(
        self, spark: SparkSession, folder: str, limits: RuleLimits = DEFAULT_LIMITS
    ) -> None:
        super().__init__(spark, folder)
        self._limits = limits
        self._events = BatchLog(spark, f"{folder}/events", ["date"])
        self._pairs = BatchLog(spark, f"{folder}/pairs")

    def prepare(self, source: DataFrame) -> DataFrame:
        is_hot = null_as_false(
            col("xtempmotor1_1") > self._limits.temp_motor_max
        ).alias("is_hot")
        return (
            clean_samples(source)
            .select(
                "locoid", get_bucket_start("devicetime").alias("ts"), is_hot, "faultnum"
            )
            .filter("is_hot OR faultnum > 0")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_events = staged(with_date(batch.distinct()), "events")
        self._events.write(batch_events, batch_id)
        time_bounds = [
            add_minutes(col("ts"), lag) for lag in (-MAX_LAG_MINUTES, MAX_LAG_MINUTES)
        ]
        dates = get_distinct_dates(
            with_date(batch_events.select(explode(array(*time_bounds)).alias("ts")))
        )
        units = batch_events.select("locoid").distinct()
        events = self._events.read(dates).join(units, "locoid", "left_semi")
        self._pairs.write(_join_pairs_for_batch(events, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read().drop("batch_id")


def _join_pairs_for_batch(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the overheating and fault pairs first completed by this batch.

    Each overheating minute is exploded over the allowed lags, then equi-joined on unit and minute.
    """
    overheats = (
        events.filter("is_hot")
        .groupBy("locoid", col("ts").alias("hot_ts"))
        .agg(F.min("batch_id").alias("hot_batch"))
        .selectExpr("*", f"explode(sequence(0L, {MAX_LAG_MINUTES})) AS lag_minutes")
        .withColumn("fault_ts", add_minutes(col("hot_ts"), col("lag_minutes")))
    )
    faults = (
        events.filter("faultnum > 0")
        .groupBy("locoid", col("ts").alias("fault_ts"), "faultnum")
        .agg(F.min("batch_id").alias("fault_batch"))
    )
    return (
        overheats.join(faults, ["locoid", "fault_ts"])
        .filter(greatest("hot_batch", "fault_batch") == batch_id)
        .select("locoid", "hot_ts", "fault_ts", "faultnum", "lag_minutes")
    )
