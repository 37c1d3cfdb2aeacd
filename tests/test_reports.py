"""Tests for the six reports and the feature summary, on a fleet small enough to verify by hand."""

import pytest

from axlewatch.operators import features, reports
from tests.builders import (
    at,
    make_feature_df,
    minute,
    make_minute_df,
    sample,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def fleet(spark):
    def make_motor_features(mean_temp: float) -> dict:
        return {"temp_motor1_1_mean": mean_temp, "temp_motor1_1_max": mean_temp + 1}

    def make_trip_features(speed: float, energy: float, distance: float) -> dict:
        usage_features = {"energy_consumption": energy, "distance_km": distance}
        speed_features = {"pct_moving": 1, "avg_speed": speed, "max_speed": speed + 5}
        return {
            **usage_features,
            **speed_features,
            "energy_efficiency": energy / distance,
        }

    pressure_features = {"pressure_tr1_mean": 5.125, "pressure_tr1_min": 4.5}
    rows = [
        minute(
            0,
            **make_motor_features(60),
            **make_trip_features(30, 10, 0.5),
            sample_count=2,
            gps_availability=1
        ),
        minute(
            1,
            **make_motor_features(70),
            **make_trip_features(60, 5, 1.5),
            sample_count=3,
            gps_availability=0.5
        ),
        minute(
            2,
            **make_motor_features(80),
            **pressure_features,
            pct_moving=0.5,
            avg_speed=3,
            gps_availability=0
        ),
        minute(
            9,
            **make_motor_features(110),
            fault_count=2,
            max_faultnum=7,
            gps_availability=0
        ),
        minute(3, locoid=3, fault_count=2, max_faultnum=4, gps_availability=1),
        minute(4, locoid=2, fault_count=1, max_faultnum=9, gps_availability=1),
        minute(
            5,
            locoid=2,
            fault_count=4,
            max_faultnum=3,
            gps_availability=1,
            current_u_mean=10,
        ),
    ]
    return make_minute_df(spark, rows)


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (
            reports.coverage_report,
            [
                (1, 4, at(0), at(9), 1.8, 37.5),
                (2, 2, at(4), at(5), 1, 100),
                (3, 1, at(3), at(3), 1, 100),
            ],
        ),
        (reports.fault_report, [(2, 5, 2, 9), (1, 2, 1, 7), (3, 2, 1, 4)]),
        (
            reports.operating_regime_report,
            [
                (1, 4, 50, 31, 45, 15, 2, 11.667),
                (2, 2, 0, *[None] * 5),
                (3, 1, 0, *[None] * 5),
            ],
        ),
        (reports.temperature_distribution_report, [(1, 60, 67.5, 75, 87.5, 111, 21.6)]),
        (
            reports.data_quality_report,
            [
                (1, 4, 0, 100, 75, 37.5),
                (2, 2, 100, 50, 100, 100),
                (3, 1, 100, 100, 100, 100),
            ],
        ),
    ],
)
def test_report_returns_expected_rows_in_order(fleet, report, rows):
    assert report(reports.unit_summary(fleet)).collect() == rows


def test_sensor_range_report_reads_each_statistic_from_matching_column(fleet):
    assert collect_sorted_tuples(reports.sensor_range_report(fleet)) == [
        ("Battery Voltage", None, None, None, "V"),
        ("Current U", 10, 10, None, "A"),
        ("Motor Temp 1-1", 60, 80, 111, "°C"),
        ("Motor Temp 2-1", None, None, None, "°C"),
        ("Pressure TR1", 4.5, 5.13, 5.13, "bar"),
        ("Speed", 3, 31, 65, "km/h"),
    ]


def test_feature_table_summary_returns_counts_and_time_range(fleet):
    assert features.feature_table_summary(fleet).collect() == [(7, 3, at(0), at(9))]


def test_mean_and_max_are_computed_per_transformer_sensor(spark):
    sensors = ("xatmp1oeltr_1", "xatmp1oeltr_2", "xatmp2oeltr_1", "xatmp2oeltr_2")
    readings = [(10, 20, 30, None), (12, 26, None, None)]
    (row,) = make_feature_df(
        spark, [sample(0, **dict(zip(sensors, r))) for r in readings]
    ).collect()
    actual = [
        value for name, value in row.asDict().items() if name.startswith("temp_trans")
    ]
    assert actual == [11, 12, 23, 26, 30, 30, None, None]
