"""Build the six fleet reports from the feature table.

Means are unweighted averages of bucket values: every bucket counts equally, regardless of its
sample count.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    percentile,
    stddev_samp,
    struct,
    when,
)

from axlewatch.functions.numeric import rounded, share
from axlewatch.functions.rows import unpivot_structs
from axlewatch.operators.features import is_moving


class SensorRange(NamedTuple):
    """A row of the sensor range report and the feature columns used for its min, mean and max."""

    sensor: str
    unit: str
    decimals: int
    low: str
    mean: str
    high: str


SENSOR_RANGES = (
    SensorRange(
        "Motor Temp 1-1",
        "°C",
        1,
        "temp_motor1_1_mean",
        "temp_motor1_1_mean",
        "temp_motor1_1_max",
    ),
    SensorRange(
        "Motor Temp 2-1",
        "°C",
        1,
        "temp_motor2_1_mean",
        "temp_motor2_1_mean",
        "temp_motor2_1_max",
    ),
    SensorRange(
        "Current U", "A", 1, "current_u_mean", "current_u_mean", "current_u_max"
    ),
    SensorRange(
        "Pressure TR1",
        "bar",
        2,
        "pressure_tr1_min",
        "pressure_tr1_mean",
        "pressure_tr1_mean",
    ),
    SensorRange(
        "Battery Voltage",
        "V",
        1,
        "battery_volt_min",
        "battery_volt_mean",
        "battery_volt_mean",
    ),
    SensorRange("Speed", "km/h", 1, "avg_speed", "avg_speed", "max_speed"),
)


def _coverage_aggs() -> dict[str, Column]:
    return {
        "total_records": count("*"),
        "first_seen": F.min("ts"),
        "last_seen": F.max("ts"),
        "avg_samples_per_min": rounded(avg("sample_count")),
        "gps_availability_pct": rounded(avg("gps_availability") * 100),
    }


def _fault_aggs() -> dict[str, Column]:
    faults = F.sum("fault_count")
    return {
        "total_faults": when(faults > 0, faults),
        "intervals_with_faults": when(faults > 0, count_if(col("fault_count") > 0)),
        "highest_fault_code": when(faults > 0, F.max("max_faultnum")),
    }


def _operating_regime_aggs() -> dict[str, Column]:
    return {
        "pct_time_moving": rounded(share(is_moving()) * 100),
        "avg_speed_overall": rounded(avg("avg_speed")),
        "avg_speed_when_moving": rounded(avg(when(is_moving(), col("avg_speed")))),
        "total_energy_kwh": rounded(F.sum("energy_consumption")),
        "total_distance_km": rounded(F.sum("distance_km")),
        "avg_energy_efficiency": rounded(avg("energy_efficiency"), 3),
    }


def _temperature_aggs() -> dict[str, Column]:
    quartiles = percentile("temp_motor1_1_mean", [0.25, 0.5, 0.75])
    return {
        "min_temp": rounded(F.min("temp_motor1_1_mean")),
        "q25_temp": rounded(quartiles[0]),
        "median_temp": rounded(quartiles[1]),
        "q75_temp": rounded(quartiles[2]),
        "max_temp": rounded(F.max("temp_motor1_1_max")),
        "std_temp": rounded(stddev_samp("temp_motor1_1_mean")),
    }


def _missing_data_aggs() -> dict[str, Column]:
    return {
        "pct_missing_temp": rounded(share(isnull("temp_motor1_1_mean")) * 100),
        "pct_missing_current": rounded(share(isnull("current_u_mean")) * 100),
        "pct_missing_pressure": rounded(share(isnull("pressure_tr1_mean")) * 100),
    }


def unit_summary(features: DataFrame) -> DataFrame:
    """Compute the metrics for all five per-unit reports in a single aggregation.

    The reports below select from this. When one runs alone, column pruning skips unused metrics.
    """
    metrics = (
        _coverage_aggs()
        | _fault_aggs()
        | _operating_regime_aggs()
        | _temperature_aggs()
        | _missing_data_aggs()
    )
    return features.groupBy("locoid").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )


def coverage_report(summary: DataFrame) -> DataFrame:
    """Report each unit's data volume, time range and GPS availability."""
    return summary.select(
        "locoid",
        "total_records",
        "first_seen",
        "last_seen",
        "avg_samples_per_min",
        "gps_availability_pct",
    ).orderBy("locoid")


def fault_report(summary: DataFrame) -> DataFrame:
    """Report the units that logged faults, in descending order of fault sample count."""
    return (
        summary.filter("total_faults > 0")
        .select("locoid", "total_faults", "intervals_with_faults", "highest_fault_code")
        .orderBy(desc("total_faults"), "locoid")
    )


def operating_regime_report(summary: DataFrame) -> DataFrame:
    """Report each unit's time spent moving, speeds, energy and distance.

    Totals sum each counter's range within a bucket, so they miss increases between buckets and
    count resets as increases. ``sample_steps.daily_counters`` has neither limitation.
    """
    return summary.selectExpr(
        "locoid",
        "total_records AS total_intervals",
        "pct_time_moving",
        "avg_speed_overall",
        "avg_speed_when_moving",
        "total_energy_kwh",
        "total_distance_km",
        "avg_energy_efficiency",
    ).orderBy("locoid")


def temperature_distribution_report(summary: DataFrame) -> DataFrame:
    """Report motor temperature range, exact quartiles and standard deviation per unit with data."""
    return (
        summary.filter("min_temp IS NOT NULL")
        .select(
            "locoid",
            "min_temp",
            "q25_temp",
            "median_temp",
            "q75_temp",
            "max_temp",
            "std_temp",
        )
        .orderBy("locoid")
    )


def data_quality_report(summary: DataFrame) -> DataFrame:
    """Report each unit's GPS availability and null rates for temperature, current and pressure."""
    return summary.selectExpr(
        "locoid",
        "total_records",
        "pct_missing_temp",
        "pct_missing_current",
        "pct_missing_pressure",
        "gps_availability_pct AS avg_gps_availability",
    ).orderBy("locoid")


def sensor_range_report(features: DataFrame) -> DataFrame:
    """Compute the fleet-wide minimum, mean and maximum of six key sensors in a single scan."""
    ranges = features.agg(
        *(
            struct(
                rounded(F.min(spec.low), spec.decimals).alias("min_val"),
                rounded(avg(spec.mean), spec.decimals).alias("avg_val"),
                rounded(F.max(spec.high), spec.decimals).alias("max_val"),
                lit(spec.unit).alias("unit"),
            ).alias(spec.sensor)
            for spec in SENSOR_RANGES
        )
    )
    return unpivot_structs(ranges, [], "sensor")
