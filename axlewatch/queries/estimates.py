"""Approximate queries that accept a bounded error to keep memory use bounded."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators import estimates
from axlewatch.queries import inputs


def approx_temperature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each unit's motor temperature."""
    return estimates.temperature_quartiles(inputs.minutes(spark, data_dir))


def approx_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and MAD baselines per unit, and the resulting outliers."""
    return estimates.median_mad(inputs.minutes(spark, data_dir))


def approx_channel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the central and tail percentiles of each channel to help set alarm thresholds."""
    return estimates.channel_percentiles(inputs.samples(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct units and unit-minutes, and distinct units in the trailing week."""
    return estimates.distinct_coverage(inputs.table(spark, data_dir, "telemetry"))
