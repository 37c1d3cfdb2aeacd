"""Queries that build the full feature table or a single feature family."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from axlewatch.functions.rows import union_all
from axlewatch.operators import features, measures
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.operators.rules import with_speed_change
from axlewatch.plans import derived_tables
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import (
    MINUTES_SQL,
    SAMPLES_SQL,
    SCORED_SQL,
    features_sql,
)
from axlewatch.queries.samples import build_sample_warehouse
from axlewatch.settings import FeatureSettings

# Time bucket widths: five minutes, one hour, one day and one week.
OTHER_WIDTHS_MINUTES = (5, 60, 1440, 10080)


def build_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse containing only the ``telemetry`` feature table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.features().overwrite(with_date(inputs.minutes(spark, data_dir)))
    return warehouse


def build_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples, aggregate them into the 58-column feature table and return it."""
    return derived_tables.write_features(build_sample_warehouse(spark, data_dir))


BUILD_MINUTE_FEATURES_SQL = f"WITH {MINUTES_SQL} FROM minutes"


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table partitioned by ``date`` and bucketed by unit, and read it back."""
    settings = FeatureSettings(unit_buckets=spark.sparkContext.defaultParallelism)
    table = Warehouse.temporary(spark).features(settings)
    return table.overwrite(with_date(inputs.minutes(spark, data_dir)))


STAGE_TABLE_ROUNDTRIP_SQL = (
    f"WITH {MINUTES_SQL} SELECT *, ts::DATE AS date FROM minutes"
)


def features_at_other_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute, hourly, daily and weekly feature tables, and return their union."""
    features_by_width = derived_tables.write_features_at_widths(
        inputs.samples(spark, data_dir),
        Warehouse.temporary(spark),
        OTHER_WIDTHS_MINUTES,
    )
    return union_all(
        df.select(lit(width).alias("width_minutes"), "*")
        for width, df in features_by_width.items()
    )


FEATURES_AT_OTHER_WIDTHS_SQL = f"WITH {SAMPLES_SQL} " + " UNION ALL ".join(
    f"SELECT {width} AS width_minutes, * FROM ({features_sql(width)})"
    for width in OTHER_WIDTHS_MINUTES
)


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, unit count and time range of the feature table."""
    return features.feature_table_summary(time_bucket_counts(spark, data_dir))


FEATURE_TABLE_SUMMARY_SQL = f"""
WITH {MINUTES_SQL}
SELECT count(*) AS total_rows, count(DISTINCT locoid) AS unique_locos, min(ts) AS start_time,
    max(ts) AS end_time
FROM minutes"""


def _aggregate_feature_family(
    spark: SparkSession, data_dir: str, family: Sequence[measures.Measure]
) -> DataFrame:
    return features.measure_buckets(inputs.samples(spark, data_dir), family)


def _columns_sql(pattern: str) -> str:
    return f"WITH {MINUTES_SQL} SELECT locoid, ts, COLUMNS('{pattern}') FROM minutes"


def time_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.SAMPLE_COUNT)


TIME_BUCKET_COUNTS_SQL = _columns_sql("sample_count")


def movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GPS speed, wheel speed and the share of samples in motion per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.MOVEMENT)


MOVEMENT_FEATURES_SQL = _columns_sql("speed|moving")


def position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean position and the share of samples with a GPS fix per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.POSITION)


POSITION_FEATURES_SQL = _columns_sql("avg_lat|avg_lon|gps")


def motor_temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six motor temperature channels per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.MOTOR_TEMPERATURE)


MOTOR_TEMPERATURE_FEATURES_SQL = _columns_sql("temp_motor.*(mean|max|std)")


def transformer_temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four transformer oil temperature channels per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.TRANSFORMER_TEMPERATURE)


TRANSFORMER_TEMPERATURE_FEATURES_SQL = _columns_sql("temp_trans")


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three electrical current channels per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.CURRENT)


CURRENT_FEATURES_SQL = _columns_sql("current")


def pressure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the seven pressure channels per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.PRESSURE)


PRESSURE_FEATURES_SQL = _columns_sql("pressure")


def counter_delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy consumption and distance travelled per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.COUNTER_DELTA)


COUNTER_DELTA_FEATURES_SQL = _columns_sql("consumption|distance")


def battery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate battery voltage and the signed drive channel per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.BATTERY)


BATTERY_FEATURES_SQL = _columns_sql("battery|be_loco")


def fault_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fault sample count and maximum fault code per unit and minute."""
    return _aggregate_feature_family(spark, data_dir, measures.FAULT)


FAULT_FEATURES_SQL = _columns_sql("fault")


def energy_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy consumption per kilometre for each unit and minute."""
    return features.with_energy_efficiency(counter_delta_features(spark, data_dir))


ENERGY_EFFICIENCY_SQL = _columns_sql("energy|distance")


def temperature_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in motor temperature since the unit's previous minute."""
    features_df = inputs.minutes(spark, data_dir)
    return features_df.select(*BUCKET_KEY, "temp_motor1_1_mean", "temp_motor1_1_rate")


TEMPERATURE_RATE_SQL = _columns_sql("temp_motor1_1_(mean|rate)")


def speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute change in speed since the unit's previous minute."""
    features_df = with_speed_change(movement_features(spark, data_dir))
    return features_df.select(*BUCKET_KEY, "avg_speed", "speed_change")


SPEED_CHANGE_SQL = (
    f"WITH {SCORED_SQL} SELECT locoid, ts, avg_speed, speed_change FROM changes"
)
