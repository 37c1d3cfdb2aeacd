"""Shared query inputs: cleaned samples, per-minute features and anomaly scores."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from axlewatch.functions.clock import timestamp_literal
from axlewatch.operators import features
from axlewatch.operators.cleaning import clean_samples
from axlewatch.operators.measures import select_measures
from axlewatch.operators.scoring import detect_anomalies, required_measures
from axlewatch.settings import DEFAULT_DETECTOR, DETECTOR_WITHOUT_FOREST
from axlewatch.sources.files import escape_glob_path
from axlewatch.sources.scratch import staged

# Models and baselines are fitted on data before this date and applied to data on or after it.
HOLDOUT_START_DATE = date(2024, 4, 22)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def samples(spark: SparkSession, data_dir: str, name: str = "telemetry") -> DataFrame:
    """Read a telemetry table and return its cleaned samples."""
    return clean_samples(table(spark, data_dir, name))


def split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split raw ``telemetry`` into training and holdout sets at ``HOLDOUT_START_DATE``."""
    raw_df = table(spark, data_dir, "telemetry")
    is_training = col("devicetime") < timestamp_literal(HOLDOUT_START_DATE)
    return raw_df.filter(is_training), raw_df.filter(~is_training)


def minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute features from ``telemetry``. Spark prunes any that a query does not use."""
    return features.build_features(samples(spark, data_dir))


def alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute with the rule and MAD layers, which alone determine ``is_anomaly``."""
    return detect_anomalies(minutes(spark, data_dir), DETECTOR_WITHOUT_FOREST)


def scored(
    spark: SparkSession, data_dir: str, extra_measures: Iterable[str] = ()
) -> DataFrame:
    """Score each minute with all three layers, computing their measures plus ``extra_measures``.

    The isolation forest needs a second pass, so aggregates are staged to avoid rescanning samples.
    """
    measures = select_measures([*required_measures(DEFAULT_DETECTOR), *extra_measures])
    aggregated_df = staged(
        features.measure_buckets(samples(spark, data_dir), measures), "minutes"
    )
    return detect_anomalies(
        features.with_derived_features(aggregated_df), DEFAULT_DETECTOR
    )
