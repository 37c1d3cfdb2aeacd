"""Queries for the six fleet reports, individually and combined."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators import reports
from axlewatch.operators.features import build_features
from axlewatch.plans import derived_tables
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import MINUTES_SQL, SAMPLES_SQL
from axlewatch.queries.features import build_feature_warehouse


def _build_unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unit_summary(inputs.minutes(spark, data_dir))


def _per_unit_sql(
    exact_sql: str, rounded_metrics: dict[str, str], condition: str = "true"
) -> str:
    """Build a per-unit query on ``minutes`` with exact columns and metrics rounded for display."""
    rounded_sql = ", ".join(
        f"round(({expr})::DOUBLE, {3 if 'efficiency' in alias else 1}) AS {alias}"
        for alias, expr in rounded_metrics.items()
    )
    return f"WITH {MINUTES_SQL} SELECT {exact_sql}, {rounded_sql} FROM minutes WHERE {condition} GROUP BY 1"


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's record count, time range and GPS availability."""
    return reports.coverage_report(_build_unit_summary(spark, data_dir))


COVERAGE_REPORT_SQL = _per_unit_sql(
    "locoid, count(ts) AS total_records, min(ts) AS first_seen, max(ts) AS last_seen",
    {
        "avg_samples_per_min": "sum(sample_count) / count(ts)",
        "gps_availability_pct": "100 * avg(gps_availability)",
    },
)


def sensor_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fleet-wide minimum, mean and maximum of six key sensors."""
    return reports.sensor_range_report(inputs.minutes(spark, data_dir))


SENSOR_RANGE_REPORT_SQL = f"""
WITH {MINUTES_SQL},
ranges AS (
    SELECT name, min(value) AS lowest, avg(value) AS mean, max(value) AS highest
    FROM (UNPIVOT (SELECT COLUMNS('speed|_mean|_min|_max')::DOUBLE FROM minutes) ON COLUMNS(*))
    GROUP BY name
),
sensors(sensor, unit, decimals, centre, low, high) AS (
    VALUES ('Motor Temp 1-1', '°C', 1, 'temp_motor1_1_mean', NULL, 'temp_motor1_1_max'),
        ('Motor Temp 2-1', '°C', 1, 'temp_motor2_1_mean', NULL, 'temp_motor2_1_max'),
        ('Current U', 'A', 1, 'current_u_mean', NULL, 'current_u_max'),
        ('Pressure TR1', 'bar', 2, 'pressure_tr1_mean', 'pressure_tr1_min', NULL),
        ('Battery Voltage', 'V', 1, 'battery_volt_mean', 'battery_volt_min', NULL),
        ('Speed', 'km/h', 1, 'avg_speed', NULL, 'max_speed')
)
SELECT sensor,
    round((SELECT lowest FROM ranges WHERE name = coalesce(low, centre)), decimals) AS min_val,
    round((SELECT mean FROM ranges WHERE name = centre), decimals) AS avg_val,
    round((SELECT highest FROM ranges WHERE name = coalesce(high, centre)), decimals) AS max_val,
    unit
FROM sensors"""


def fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fault count, affected minutes and highest fault code for each unit with faults."""
    faults_df = inputs.samples(spark, data_dir).filter("faultnum > 0")
    return reports.fault_report(reports.unit_summary(build_features(faults_df)))


FAULT_REPORT_SQL = f"""
WITH {SAMPLES_SQL}
SELECT locoid, count(*) AS total_faults,
    count(DISTINCT date_trunc('minute', devicetime)) AS intervals_with_faults,
    max(faultnum) AS highest_fault_code
FROM samples WHERE faultnum > 0 GROUP BY 1 ORDER BY 2 DESC, 1"""


def operating_regime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's time spent moving, speeds, energy, distance and efficiency."""
    return reports.operating_regime_report(_build_unit_summary(spark, data_dir))


OPERATING_REGIME_REPORT_SQL = _per_unit_sql(
    "locoid, count(ts) AS total_intervals",
    {
        "pct_time_moving": "100 * avg((pct_moving > 0.5)::DOUBLE)",
        "avg_speed_overall": "avg(avg_speed)",
        "avg_speed_when_moving": "avg(avg_speed) FILTER (pct_moving > 0.5)",
        "total_energy_kwh": "sum(energy_consumption)",
        "total_distance_km": "sum(distance_km)",
        "avg_energy_efficiency": "avg(energy_efficiency)",
    },
)


def temperature_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's motor temperature range, exact quartiles and standard deviation."""
    return reports.temperature_distribution_report(_build_unit_summary(spark, data_dir))


TEMPERATURE_DISTRIBUTION_REPORT_SQL = _per_unit_sql(
    "locoid",
    {
        "min_temp": "min(temp_motor1_1_mean)",
        "q25_temp": "quantile_cont(temp_motor1_1_mean, 0.25)",
        "median_temp": "median(temp_motor1_1_mean)",
        "q75_temp": "quantile_cont(temp_motor1_1_mean, 0.75)",
        "max_temp": "max(temp_motor1_1_max)",
        "std_temp": "stddev_samp(temp_motor1_1_mean)",
    },
    "temp_motor1_1_mean IS NOT NULL",
)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's null rates for temperature, current and pressure, and GPS availability."""
    return reports.data_quality_report(_build_unit_summary(spark, data_dir))


DATA_QUALITY_REPORT_SQL = _per_unit_sql(
    "locoid, count(ts) AS total_records",
    {
        "pct_missing_temp": "100 * avg((temp_motor1_1_mean IS NULL)::DOUBLE)",
        "pct_missing_current": "100 * avg((current_u_mean IS NULL)::DOUBLE)",
        "pct_missing_pressure": "100 * avg((pressure_tr1_mean IS NULL)::DOUBLE)",
        "avg_gps_availability": "100 * avg(gps_availability)",
    },
)


def descriptive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six reports from stored features and return the combined per-unit summary."""
    warehouse = build_feature_warehouse(spark, data_dir)
    derived_tables.write_reports(warehouse)
    return warehouse.table(derived_tables.UNIT_SUMMARY_TABLE).read()


DESCRIPTIVE_REPORTS_SQL = f"""
SELECT * EXCLUDE (total_intervals, avg_gps_availability)
FROM ({COVERAGE_REPORT_SQL})
LEFT JOIN ({FAULT_REPORT_SQL}) USING (locoid)
JOIN ({OPERATING_REGIME_REPORT_SQL}) USING (locoid)
LEFT JOIN ({TEMPERATURE_DISTRIBUTION_REPORT_SQL}) USING (locoid)
JOIN ({DATA_QUALITY_REPORT_SQL}) USING (locoid, total_records)"""
