"""Edge case tests for data cleaning and time-bucketed feature aggregation."""

from datetime import datetime

import pytest

from axlewatch.operators import cleaning, features
from axlewatch.operators.measures import ALL_MEASURES
from axlewatch.schema import GPS_CHANNELS
from axlewatch.settings import FeatureSettings
from tests.builders import (
    INF,
    NAN,
    at,
    make_clean_df,
    column,
    make_feature_df,
    make_raw_df,
    sample,
    series,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows


def compute_minute_features(spark, **readings):
    """Aggregate the given per-channel readings into a single one-minute feature row."""
    rows = zip(*readings.values(), strict=True)
    (row,) = make_feature_df(
        spark,
        [sample(0, **dict(zip(readings, values, strict=True))) for values in rows],
    ).collect()
    return row


def test_position_is_nullified_only_when_both_coordinates_are_zero(spark):
    positions = [(0.0, 0.0), (0.0, 78.0), (None, 0.0)]
    rows = [
        sample(minute, latitude=lat, longitude=lon, altitude=10.0, gpsspeed=3.0)
        for minute, (lat, lon) in enumerate(positions)
    ]
    assert collect_sorted_tuples(
        make_clean_df(spark, rows), "devicetime", *GPS_CHANNELS
    ) == [
        (at(0), None, None, None, 3.0),
        (at(1), 0.0, 78.0, 10.0, 3.0),
        (at(2), None, 0.0, 10.0, 3.0),
    ]


def test_nullify_zero_fixes_is_noop_without_longitude_column(spark):
    raw_df = make_raw_df(spark, [sample(0, latitude=0.0)]).drop("longitude")
    assert collect_sorted_tuples(cleaning.nullify_zero_fixes(raw_df), "latitude") == [
        (0.0,)
    ]


def test_minute_bucket_includes_start_and_excludes_end(spark):
    boundary_sample = sample(
        0, devicetime=at(0).replace(second=59, microsecond=999_999)
    )
    features_df = make_feature_df(
        spark, [sample(0), boundary_sample, sample(1), sample(None)]
    )
    assert len(features_df.columns) == 58
    assert collect_sorted_tuples(features_df, "ts", "sample_count") == [
        (at(0), 2),
        (at(1), 1),
    ]


def test_ratios_count_all_samples_and_means_skip_missing_values(spark):
    row = compute_minute_features(
        spark,
        gpsspeed=[5.0, 6.0, NAN, 10.0],
        latitude=[20.0, None, 22.0, INF],
        faultnum=[0, 7, 7, -1],
        xenergkwh_plus=[1000.0, 1001.0, 0.0, None],
        xuprim_1=[None, None, None, 8.0],
        odometerk=[None, 5.0, None, None],
    )
    assert (row.pct_moving, row.avg_speed) == (0.5, 7)
    assert (row.gps_availability, row.avg_lat) == (0.5, 21)
    assert (row.fault_count, row.max_faultnum) == (2, 7)
    assert (row.energy_consumption, row.distance_km) == (1001, 0)
    assert (row.current_u_std, row.pressure_tr1_std, row.pressure_tr1_mean) == (
        None,
        None,
        None,
    )


def test_energy_efficiency_requires_distance_over_100_metres(spark):
    rows = [
        sample(minute, xenergkwh_plus=2.0 * step, odometerk=distance * step)
        for minute, distance in enumerate([0.0, 0.1, 0.5])
        for step in (0, 1)
    ]
    assert column(make_feature_df(spark, rows), "energy_efficiency") == [None, None, 4]


def test_temperature_rate_uses_previous_row_regardless_of_time_gap(spark):
    rows = [
        *series("xtempmotor1_1", [70.0, 75.0, None, 90.0]),
        sample(63, xtempmotor1_1=84.0),
    ]
    assert column(make_feature_df(spark, rows), "temp_motor1_1_rate") == [
        None,
        5,
        None,
        None,
        -6,
    ]


@pytest.mark.parametrize(
    ("width", "start"),
    [(7, datetime(2024, 4, 3, 9, 59)), (7 * 24 * 60, datetime(2024, 4, 1))],
)
def test_buckets_are_aligned_to_monday_origin(spark, width, start):
    samples_df = make_clean_df(spark, [sample(0, devicetime=datetime(2024, 4, 3, 10))])
    assert column(
        features.build_features(samples_df, FeatureSettings(width)), "ts"
    ) == [start]


@pytest.mark.parametrize("width", [0, -5, 0.5])
def test_bucket_width_must_be_positive_integer(width):
    with pytest.raises(ValueError, match="width_minutes"):
        FeatureSettings(width)


def test_rollup_is_numerically_stable_for_large_low_variance_values(spark):
    rows = [sample(n / 7, xtempmotor1_1=66.7, xuprim_1=1e7 + n % 2) for n in range(400)]
    samples_df = make_clean_df(spark, [*rows, sample(59)])
    hourly_df = features.roll_up_totals(
        features.bucket_totals(samples_df, ALL_MEASURES), ALL_MEASURES, 60
    )
    assert_same_rows(
        features.measures_from_totals(hourly_df, ALL_MEASURES),
        features.measure_buckets(samples_df, ALL_MEASURES, FeatureSettings(60)),
    )


def test_selected_measures_determine_derived_features(spark):
    def get_feature_columns(*measure_names: str) -> list[str]:
        samples_df = make_clean_df(spark, [sample(0)])
        return features.build_features(
            samples_df, FeatureSettings(measures=measure_names)
        ).columns[2:]

    assert get_feature_columns("sample_count", "distance_km") == [
        "distance_km",
        "sample_count",
    ]
    assert get_feature_columns("temp_motor1_1_mean") == [
        "temp_motor1_1_mean",
        "temp_motor1_1_rate",
    ]
    with pytest.raises(ValueError, match="unknown measures: altitude"):
        get_feature_columns("altitude")
