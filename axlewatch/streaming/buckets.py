"""Streams that maintain time-bucketed aggregates and update them when late samples arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode

from axlewatch.functions.clock import add_minutes
from axlewatch.functions.numeric import indicator
from axlewatch.functions.rows import any_of
from axlewatch.operators import baselines, features, measures
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.settings import (
    DEFAULT_FEATURES,
    DEFAULT_MAD,
    FeatureSettings,
    MadSettings,
)
from axlewatch.sources.scratch import stage_with_aggregate
from axlewatch.sources.tables import StoredTable
from axlewatch.streaming.job import StreamJob
from axlewatch.streaming.running_totals import RunningTotals

# Short column names for the z-scores of the default features.
_Z_SCORE_COLUMNS = {
    "temp_motor1_1_mean": "z_temp",
    "current_u_mean": "z_current",
    "pressure_tr1_mean": "z_pressure",
}


class BucketStream(StreamJob):
    """Upserts the given measures per unit and time bucket into ``table``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        measure_specs: Sequence[measures.Measure],
        settings: FeatureSettings = DEFAULT_FEATURES,
    ) -> None:
        super().__init__(spark, folder)
        self.input_columns = measures.required_columns(measure_specs)
        self.measured = measure_specs
        self.settings = settings
        self.table = RunningTotals(
            spark, f"{folder}/table", measure_specs, self.describe
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = with_date(self.totals(batch))
        dates = None
        if not self.table.is_new():
            batch_totals, dates = stage_with_aggregate(
                batch_totals, "totals", collect_set("date")
            )
        self.table.add(batch_totals, batch_id, dates)

    def totals(self, samples: DataFrame) -> DataFrame:
        """Compute a batch's partial aggregates for each bucket."""
        return features.bucket_totals(samples, self.measured, self.settings)

    def describe(self, totals: DataFrame) -> DataFrame:
        """Add the derived output columns to the totals of updated buckets."""
        return totals.selectExpr("*", *(measure.sql for measure in self.measured))


class FeatureStream(BucketStream):
    """Maintains the feature table, except the temperature rate, which depends on other buckets."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings = DEFAULT_FEATURES,
    ) -> None:
        super().__init__(
            spark, folder, measures.select_measures(settings.measures), settings
        )

    def describe(self, totals: DataFrame) -> DataFrame:
        return features.with_energy_efficiency(super().describe(totals), self.settings)

    def read(self) -> DataFrame:
        total_columns = (
            total.name for total in measures.required_totals(self.measured)
        )
        return self.table.read().drop(*total_columns, "date", "batch_id", "replaces")


class MadScoreStream(BucketStream):
    """Computes per-minute robust z-scores against baselines previously stored by :meth:`learn`."""

    def __init__(
        self, spark: SparkSession, folder: str, mad: MadSettings = DEFAULT_MAD
    ) -> None:
        super().__init__(spark, folder, measures.select_measures(mad.features))
        self._mad = mad
        self._z_names = {
            name: _Z_SCORE_COLUMNS.get(name, f"z_{name}") for name in mad.features
        }
        self._baselines = StoredTable(spark, f"{folder}/baselines")

    def has_baselines(self) -> bool:
        return self._baselines.exists()

    def learn(self, history: DataFrame) -> None:
        """Store each unit's historical feature medians and MADs. The stream never updates them."""
        self._baselines.overwrite(baselines.unit_baselines(history, self._mad.features))

    def describe(self, totals: DataFrame) -> DataFrame:
        scores = {
            alias: baselines.z_score(name, self._mad)
            for name, alias in self._z_names.items()
        }
        is_outlier = any_of(score > self._mad.threshold for score in scores.values())
        minute_features = super().describe(totals)
        return (
            minute_features.join(self._baselines.read(), "locoid", "left")
            .withColumns(scores)
            .select(
                *minute_features.columns,
                *scores,
                indicator(is_outlier).alias("anomaly_mad"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *BUCKET_KEY, *self._z_names.values(), "anomaly_mad"
        )


class FaultWindowStream(BucketStream):
    """Counts each unit's fault samples over sliding windows.

    Fault-free windows are stored, since a late sample may add a fault, but filtered out on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length_minutes: int = 15,
        slide_minutes: int = 5,
    ) -> None:
        if length_minutes % slide_minutes:
            raise ValueError("the window length must be a multiple of the slide")
        measure_specs = (*measures.SAMPLE_COUNT, *measures.FAULT)
        super().__init__(spark, folder, measure_specs, FeatureSettings(slide_minutes))
        self._offsets = range(0, length_minutes, slide_minutes)

    def totals(self, samples: DataFrame) -> DataFrame:
        """Aggregate each slide interval once, then merge it into every window that contains it."""
        window_starts = array(
            *(add_minutes(col("ts"), -offset) for offset in self._offsets)
        )
        exploded_totals = (
            super().totals(samples).withColumn("ts", explode(window_starts))
        )
        return features.merge_totals(exploded_totals, self.measured)

    def read(self) -> DataFrame:
        fault_windows = self.table.read().filter("fault_count > 0")
        return fault_windows.selectExpr(
            "locoid",
            "ts AS window_start",
            "sample_count AS samples",
            "fault_count AS fault_samples",
            "fault_count / sample_count AS fault_share",
            "max_faultnum",
        )
