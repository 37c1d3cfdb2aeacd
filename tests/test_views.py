"""Tests for the dashboard views, using datasets small enough to verify by hand."""

import pytest

from axlewatch.operators import scoring, views
from axlewatch.operators.view_requests import RequestViews
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    column,
    minute,
    make_minute_df,
    collect_sorted_tuples,
)

FIRST = at(0).date()
SECOND = at(MINUTES_PER_DAY).date()


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        minute(MINUTES_PER_DAY, "LOW_BATTERY", 3, gps_availability=0, fault_count=2),
        minute(
            1,
            "ML_ISOLATION",
            1,
            temp_motor1_1_mean=80,
            avg_lat=21,
            gps_availability=0.5,
        ),
        minute(
            0,
            temp_motor1_1_mean=60,
            avg_lat=20,
            avg_lon=78,
            avg_speed=9,
            gps_availability=1,
        ),
        minute(
            5, "MAD_CURRENT_U_MEAN", 2, locoid=2, sample_count=4, temp_motor1_1_mean=100
        ),
        minute(
            6, "ML_ISOLATION", 1, locoid=2, avg_lat=10, avg_lon=70, gps_availability=1
        ),
        minute(
            MINUTES_PER_DAY + 1, "LOW_BATTERY", 3, locoid=3, avg_lat=5, fault_count=1
        ),
        minute(MINUTES_PER_DAY, "LOW_BATTERY", 3, locoid=3),
        minute(
            MINUTES_PER_DAY + 2,
            "HIGH_TEMP;MAD_TEMP_MOTOR1_1_MEAN;MAD_CURRENT_U_MEAN",
            5,
            locoid=3,
        ),
    ]
    return make_minute_df(spark, rows)


@pytest.fixture(scope="module")
def requests(spark, scored) -> RequestViews:
    request_rows = [
        (1, None, SECOND, None),
        (2, FIRST, FIRST, 1),
        (3, FIRST, FIRST, 2),
        (4, SECOND, SECOND, 4),
        (5, SECOND, FIRST, 0),
    ]
    selected_units = [(2, 1), (2, 1), (2, 3), (3, 1), (3, 2), (5, 1)]
    schema = "request_id long, start_date date, end_date date, score_threshold int"
    return RequestViews(
        scored,
        spark.createDataFrame(request_rows, schema),
        spark.createDataFrame(selected_units, "request_id long, locoid long"),
    )


def test_kpis_are_computed_per_request(requests):
    assert collect_sorted_tuples(requests.kpis()) == [
        (1, 3, 8, 5, 62.5, 3, 80),
        (2, 1, 2, 1, 50, 0, 70),
        (3, 2, 4, 1, 25, 0, 80),
        (4, 2, 4, 1, 25, 3, None),
        (5, 0, 0, 0, None, 0, None),
    ]


def test_filter_bounds_are_computed_per_request(requests):
    assert collect_sorted_tuples(requests.filter_bounds()) == [
        (1, FIRST, SECOND, 3, 1, 3, 5),
        (2, FIRST, SECOND, 2, 1, 2, 1),
        (3, FIRST, SECOND, 2, 1, 2, 2),
        (4, FIRST, SECOND, 2, 1, 3, 5),
        (5, FIRST, SECOND, 0, None, None, None),
    ]


def test_latest_position_uses_last_non_null_value_per_column(scored):
    assert collect_sorted_tuples(views.latest_unit_position(scored)) == [
        (1, at(MINUTES_PER_DAY), 21, 78, 80, 9, 3, "red"),
        (2, at(6), 10, 70, 100, None, 1, "green"),
    ]


def test_unit_timeline_is_ordered_by_timestamp(scored):
    rows = views.unit_timeline(scored, 1).collect()
    assert [row.ts for row in rows] == [at(0), at(1), at(MINUTES_PER_DAY)]
    assert [row.marked for row in rows] == [False, False, True]


def test_top_anomalies_are_ordered_by_score_then_unit_then_time(scored):
    rows = views.top_anomalies(scored, count=4).collect()
    assert [row[:3] for row in rows] == [
        (at(MINUTES_PER_DAY + 2), 3, 5),
        (at(MINUTES_PER_DAY), 1, 3),
        (at(MINUTES_PER_DAY), 3, 3),
        (at(MINUTES_PER_DAY + 1), 3, 3),
    ]


def test_anomalies_are_counted_by_day_by_score_and_by_layer(scored):
    assert collect_sorted_tuples(views.daily_anomaly_rate(scored)) == [
        (FIRST, 4, 1, 25),
        (SECOND, 4, 4, 100),
    ]
    assert collect_sorted_tuples(views.score_histogram(scored, threshold=1)) == [
        (1, 2, 0),
        (2, 1, 1),
        (3, 3, 3),
        (4, 0, 0),
        (5, 1, 1),
        (6, 0, 0),
    ]
    assert collect_sorted_tuples(scoring.anomaly_summary(scored)) == [
        (8, 5, 62.5, 4, 2, 3, 0, 2)
    ]


def test_data_quality_metrics(scored):
    sampling_df = views.sampling_and_gps_by_unit(scored)
    assert collect_sorted_tuples(sampling_df) == [
        (1, 1, 50),
        (2, 2.5, 100),
        (3, 1, None),
    ]
    assert collect_sorted_tuples(
        views.missing_by_sensor(scored.drop("battery_volt_mean"))
    ) == [
        ("current_u_mean", 8, 100),
        ("pressure_tr1_mean", 8, 100),
        ("temp_motor1_1_mean", 5, 62.5),
    ]


def test_box_plot_whiskers_end_at_most_extreme_non_outliers(spark):
    rows = [
        minute(offset, temp_motor1_1_mean=value)
        for offset, value in enumerate([40, 70, 80, 90, 121])
    ]
    assert collect_sorted_tuples(
        views.temperature_box_stats(make_minute_df(spark, rows))
    ) == [(1, 5, 70, 80, 90, 40, 90, 1)]


def test_downsampling_preserves_endpoints_extremes_and_anomalies(spark):
    temperatures = [70, 71, 90, 90, 60, 72, 73, 74, None]
    rows = [
        minute(offset, score=3 * (offset == 5), temp_motor1_1_mean=value)
        for offset, value in enumerate(temperatures)
    ]
    downsampled_df = views.timeline_downsample(
        make_minute_df(spark, [*rows, minute(60, temp_motor1_1_mean=1)])
    )
    assert column(downsampled_df, "ts") == [
        at(offset) for offset in (0, 2, 4, 5, 7, 60)
    ]
