"""Edge case tests for maintenance tables, using small datasets with hand-computed results."""

import pytest

from axlewatch.operators import (
    faults,
    incidents,
    sample_steps,
    sensor_checks,
    timelines,
)
from axlewatch.operators.alarm_profiles import suggested_limits
from axlewatch.operators.scoring import detect_anomalies
from axlewatch.settings import DETECTOR_WITHOUT_FOREST
from tests.builders import (
    MINUTES_PER_DAY,
    NAN,
    at,
    make_clean_df,
    make_feature_df,
    make_raw_df,
    sample,
    series,
    collect_sorted_tuples,
)


def make_anomalies_df(spark, rows):
    return detect_anomalies(make_feature_df(spark, rows), DETECTOR_WITHOUT_FOREST)


def test_normal_or_missing_minute_ends_anomaly_episode(spark):
    rows = series("xu_battery", [80.0, 80.0, 110.0, 80.0])
    rows += [sample(1, xadrucktr_1=1.0, faultnum=2), sample(5, xu_battery=80.0)]
    assert collect_sorted_tuples(
        incidents.anomaly_episodes(
            make_anomalies_df(spark, rows), DETECTOR_WITHOUT_FOREST
        )
    ) == [
        (1, at(0), at(1), 2, 3, "LOW_BATTERY;LOW_PRESSURE", 1),
        (1, at(3), at(3), 1, 3, "LOW_BATTERY", 0),
        (1, at(5), at(5), 1, 3, "LOW_BATTERY", 0),
    ]


def test_episode_samples_keep_raw_values_with_five_minute_padding(spark):
    boundary_rows = [
        sample(minute, xuprim_1=NAN) for minute in (-5.01, -5, 5.99, 6, None)
    ]
    rows = [sample(0, xu_battery=80.0, xuprim_1=7.0), *boundary_rows]
    episodes_df = incidents.anomaly_episodes(
        make_anomalies_df(spark, rows), DETECTOR_WITHOUT_FOREST
    )
    episode_samples_df = incidents.episode_samples(
        make_raw_df(spark, rows), episodes_df
    )
    assert episode_samples_df.filter("isnan(xuprim_1)").count() == 2
    summary_df = incidents.summarise_episode_samples(episode_samples_df)
    assert collect_sorted_tuples(summary_df) == [
        (1, at(0), 3, at(-5), at(5.99), None, 7, None, 80)
    ]


def test_warning_must_precede_fault_onset_by_one_to_sixty_minutes(spark):
    rows = [
        sample(0, xu_battery=80.0),
        *(sample(minute, faultnum=9) for minute in (0, 60, 61, 63)),
    ]
    lead_times_df = faults.fault_warning_lead_times(make_anomalies_df(spark, rows))
    assert collect_sorted_tuples(lead_times_df, "ts", "lead_minutes") == [
        (at(0), None),
        (at(60), 60),
        (at(63), None),
    ]


def test_fault_episodes_are_sessionized_per_code_with_two_minute_gap(spark):
    rows = [
        *(sample(minute, faultnum=7) for minute in (0, 0, 2, 4.01)),
        sample(1, faultnum=8),
    ]
    assert collect_sorted_tuples(faults.fault_episodes(make_raw_df(spark, rows))) == [
        (1, 7, at(0), at(2), 3),
        (1, 7, at(4.01), at(4.01), 1),
        (1, 8, at(1), at(1), 1),
    ]


def test_counter_increments_span_slices_and_days_and_exclude_resets(spark):
    readings = {
        0: 10.0,
        1: 12.0,
        20: None,
        40: 15.0,
        41: 0.0,
        42: 1.0,
        3 * MINUTES_PER_DAY: 5.0,
    }
    rows = [sample(minute, odometerk=value) for minute, value in readings.items()]
    samples_df = make_clean_df(spark, [*rows, sample(1, odometerk=3.0)])
    assert collect_sorted_tuples(
        sample_steps.daily_counters(samples_df), "date", "readings", "growth", "resets"
    ) == [
        (at(0).date(), 5, 6, 1),
        (at(3 * MINUTES_PER_DAY).date(), 1, 4, 0),
    ]


def test_stuck_sensor_requires_ten_consecutive_constant_minutes(spark):
    rows = series("xuprim_1", [5.0] * 10 + [None] + [5.0] * 9 + [6.0] * 9)
    runs_df = sensor_checks.stuck_sensor_runs(make_clean_df(spark, rows))
    assert collect_sorted_tuples(runs_df) == [(1, "xuprim_1", at(0), at(9), 10, 5)]


def test_interpolates_only_gaps_up_to_ten_minutes(spark):
    rows = [sample(minute, xtempmotor1_1=60.0 + minute) for minute in (0, 10, 21)]
    interpolated_df = timelines.interpolate_temperature(
        make_feature_df(spark, [*rows, sample(4)])
    )
    assert collect_sorted_tuples(interpolated_df) == [
        (1, at(minute), 60 + minute, 0 < minute < 10) for minute in (*range(11), 21)
    ]


def test_unit_is_silent_when_inactivity_exceeds_longest_reporting_gap(spark):
    minutes_by_unit = {1: (0, 100), 2: (1, 51), 3: (0, 50), 4: (99,)}
    rows = [
        sample(minute, locoid=unit)
        for unit in minutes_by_unit
        for minute in minutes_by_unit[unit]
    ]
    assert collect_sorted_tuples(
        timelines.silent_units(make_feature_df(spark, rows))
    ) == [
        (3, at(50), 49, 50),
        (4, at(99), 0, 1),
    ]


def test_suggested_limits_use_upper_or_lower_quantile_per_rule(spark):
    rows = [
        *series("xtempmotor1_1", range(50, 151)),
        *series("xu_battery", range(50, 151)),
    ]
    suggested_df = suggested_limits(make_feature_df(spark, rows), alarm_share=0.025)
    limits_by_tag = {tag: stats for tag, *stats in collect_sorted_tuples(suggested_df)}
    assert limits_by_tag["HIGH_TEMP"] == pytest.approx([101, 120, 30, 147.5, 3])
    assert limits_by_tag["LOW_BATTERY"] == pytest.approx([101, 90, 40, 52.5, 3])
    assert limits_by_tag["LOW_PRESSURE"] == [0, 4, 0, None, 0]
