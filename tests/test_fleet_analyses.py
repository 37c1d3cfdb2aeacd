"""Tests for fleet maintenance analyses, using small datasets with hand-computed results."""

from math import pi

from pytest import approx

from axlewatch.operators import (
    alarm_profiles,
    baselines,
    faults,
    geography,
    incidents,
    reliability,
    rules,
    sensor_checks,
    timelines,
)
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    make_clean_df,
    minute,
    make_minute_df,
    sample,
    collect_sorted_tuples,
)


def test_trip_segments_and_reporting_gaps(spark):
    def make_moving_minute(offset: int, **values) -> dict:
        return minute(
            offset, pct_moving=1, distance_km=1, energy_consumption=4, **values
        )

    rows = [
        make_moving_minute(0, max_speed=50),
        minute(1),
        make_moving_minute(5, max_speed=70, score=3),
        make_moving_minute(11),
    ]
    minutes_df = make_minute_df(spark, rows)
    assert collect_sorted_tuples(timelines.trip_segments(minutes_df)) == [
        (1, at(0), at(5), 2, 2, 8, 70, 1),
        (1, at(11), at(11), 1, 1, 4, None, 0),
    ]
    assert collect_sorted_tuples(timelines.reporting_gaps(minutes_df)) == [
        (1, at(2), at(5), 3, False),
        (1, at(6), at(11), 5, True),
    ]


def test_daily_health_uses_seven_day_window_and_ranks_ties_equally(spark):
    rows = [
        minute(0, score=3, fault_count=2),
        minute(1),
        minute(6 * MINUTES_PER_DAY),
        minute(7 * MINUTES_PER_DAY, score=2),
    ]
    rows += [minute(0, score=3, locoid=2), minute(0, locoid=3)]
    assert collect_sorted_tuples(
        incidents.daily_unit_health(make_minute_df(spark, rows))
    ) == [
        (1, at(0).date(), 2, 1, 2, 50, 1),
        (1, at(6 * MINUTES_PER_DAY).date(), 1, 0, 0, approx(100 / 3), 1),
        (1, at(7 * MINUTES_PER_DAY).date(), 1, 1, 0, 50, 1),
        (2, at(0).date(), 1, 1, 0, 100, 1),
        (3, at(0).date(), 1, 0, 0, 0, 3),
    ]


def test_tag_cooccurrence_and_fault_precision(spark):
    rows = [minute(0, "HIGH_TEMP;TEMP_SPIKE"), minute(30, "HIGH_TEMP"), minute(60)]
    scored_df = make_minute_df(spark, [*rows, minute(5, fault_count=1)])
    assert collect_sorted_tuples(incidents.tag_cooccurrence(scored_df)) == [
        ("HIGH_TEMP", "TEMP_SPIKE", 1, 0.5, 2)
    ]
    assert collect_sorted_tuples(
        faults.tag_fault_precision(scored_df).filter("tagged > 0")
    ) == [
        ("HIGH_TEMP", 2, 1, 0.5, 0.25, 2),
        ("TEMP_SPIKE", 1, 1, 1, 0.25, 4),
    ]


def test_fault_codes_rank_by_minutes_not_samples(spark):
    rows = [sample(0, faultnum=9)] * 4 + [sample(0, faultnum=-1), sample(0, faultnum=5)]
    rows += [sample(offset, faultnum=5, locoid=2) for offset in (0, 1)]
    assert collect_sorted_tuples(
        faults.fault_code_ranking(make_clean_df(spark, rows))
    ) == [
        (5, 1, 3, 3, 2, 2, 75),
        (9, 2, 4, 1, 1, 1, 100),
    ]


def test_hotspot_grid_floors_coordinates_and_excludes_invalid_positions(spark):
    rows = [
        minute(0, score=3, avg_lat=1, avg_lon=-0.01),
        minute(0, locoid=2, avg_lat=1.1, avg_lon=-0.1),
        minute(1, avg_lat=1.125, avg_lon=0),
        minute(2, score=3, avg_lat=91, avg_lon=0),
    ]
    grid_df = geography.hotspot_grid(make_minute_df(spark, rows))
    assert collect_sorted_tuples(grid_df) == [
        (8, -1, 2, 1, 50, 2, 1),
        (9, 0, 1, 0, 0, 1, 0),
    ]


def test_wheel_distance_check_excludes_time_gaps_and_gps_jumps(spark):
    track = [(0, 0, 50), (1, 0.01, 70), (2, 1, 70), (9, 1.01, 70)]
    rows = [
        minute(n, avg_lat=lat, avg_lon=0, avg_speed_loco=speed)
        for n, lat, speed in track
    ]
    step_km = 6371 * pi / 18_000
    assert collect_sorted_tuples(
        geography.gps_wheel_distance_check(make_minute_df(spark, rows))
    ) == [(1, 2, 1, approx(step_km), 1, approx(1 / step_km))]


def test_motor_temperature_imbalance_uses_per_minute_median(spark):
    rows = [
        minute(0, temp_motor1_1_mean=70, temp_motor1_2_mean=72, temp_motor3_2_mean=100),
        minute(1, temp_motor1_1_mean=70, temp_motor3_2_mean=110, temp_motor3_2_max=121),
    ]
    assert collect_sorted_tuples(
        sensor_checks.motor_temperature_imbalance(make_minute_df(spark, rows))
    ) == [
        (1, "1_1", 2, -11, -2, 0),
        (1, "1_2", 1, 0, 0, 0),
        (1, "3_2", 2, 24, 28, 1),
    ]


def test_correlations_use_pairwise_complete_moving_minutes(spark):
    points = [(1, 1), (2, 3), (3, 2), (4, None)]
    rows = [
        minute(x, pct_moving=1, avg_speed=x, current_u_mean=y, max_speed=5)
        for x, y in points
    ]
    minutes_df = make_minute_df(
        spark, [*rows, minute(9, avg_speed=0, current_u_mean=99)]
    )
    feature_names = ["avg_speed", "current_u_mean", "max_speed"]
    correlations_df = sensor_checks.feature_correlations(minutes_df, feature_names)
    assert collect_sorted_tuples(correlations_df) == [
        ("avg_speed", "current_u_mean", 3, approx(0.5)),
        ("avg_speed", "max_speed", 4, None),
        ("current_u_mean", "max_speed", 3, None),
    ]


def test_consistently_hot_unit_is_flagged_as_peer_outlier(spark):
    temperature_by_unit = {1: 70, 2: 72, 3: 100}
    rows = [
        minute(n, locoid=u, temp_motor1_1_mean=t)
        for u, t in temperature_by_unit.items()
        for n in range(11)
    ]
    minutes_df = make_minute_df(
        spark, [*rows, minute(0, locoid=4, temp_motor1_1_mean=500)]
    )
    assert collect_sorted_tuples(
        baselines.fleet_peer_outliers(minutes_df).drop("feature")
    ) == [
        (1, 70, 72, 2, approx(-1 / 1.4826), False),
        (2, 72, 72, 2, 0, False),
        (3, 100, 72, 2, approx(14 / 1.4826), True),
    ]


def test_rate_alert_across_gap_is_counted_but_not_confirmed(spark):
    rows = [
        minute(0, avg_speed=0),
        minute(1, avg_speed=30),
        minute(11, temp_motor1_1_rate=-20),
    ]
    minutes_df = make_minute_df(spark, rows)
    assert collect_sorted_tuples(rules.gap_aware_rate_alerts(minutes_df)) == [
        (1, at(1), "SPEED_JUMP", 30, 1, 30, True),
        (1, at(11), "TEMP_SPIKE", 20, 10, 2, False),
    ]
    expected_hits = dict.fromkeys((rule.tag for rule in rules.RULES), 0) | {
        "SPEED_JUMP": 1,
        "TEMP_SPIKE": 1,
    }
    assert (
        dict(collect_sorted_tuples(rules.rule_hit_counts(minutes_df))) == expected_hits
    )


def test_profile_sweep_uses_defaults_for_null_limits(spark):
    rows = [minute(0, battery_volt_min=89), minute(1, battery_volt_min=92)]
    minutes_df = make_minute_df(
        spark, [*rows, minute(0, locoid=2, battery_volt_min=94)]
    )
    unset_limits = [rule.bound for rule in rules.RULES if rule.bound != "battery_min"]
    profiles_df = spark.sql(
        "VALUES (1, NULL), (2, 95D), (3, 89D) AS t(profile_id, battery_min)"
    )
    null_exprs = (
        f"DOUBLE(NULL) AS {name}" for name in [*unset_limits, "mad_threshold"]
    )
    profiles_df = profiles_df.selectExpr("*", *null_exprs)
    assert collect_sorted_tuples(
        alarm_profiles.alarm_profile_sweep(minutes_df, profiles_df)
    ) == [
        (1, 1, 0, 1, 1),
        (2, 3, 0, 3, 2),
        (3, 0, 0, 0, 0),
    ]


def test_survival_counts_censored_intervals_as_at_risk_but_not_failed(spark):
    fault_patterns = {1: "..x.xx...", 2: "..", 3: "x"}
    rows = [
        minute(7 * index, locoid=unit, fault_count=int(marker == "x"))
        for unit, pattern in fault_patterns.items()
        for index, marker in enumerate(pattern)
    ]
    assert collect_sorted_tuples(
        reliability.fault_free_survival(make_minute_df(spark, rows))
    ) == [
        (1, 4, 1, 0, 0.75),
        (2, 3, 1, 1, approx(0.5)),
        (3, 1, 0, 1, approx(0.5)),
    ]


def test_feature_drift_computes_kolmogorov_smirnov_statistic(spark):
    speeds = {
        0: 1,
        1: 2,
        2: 2,
        3: 8,
        MINUTES_PER_DAY: 2 + 1e-12,
        MINUTES_PER_DAY + 1: 5,
        MINUTES_PER_DAY + 2: 6,
        MINUTES_PER_DAY + 3: 7,
    }
    rows = [
        minute(offset, pct_moving=1, avg_speed=speed)
        for offset, speed in speeds.items()
    ]
    rows += [minute(4, avg_speed=99), minute(5, pct_moving=1, current_u_mean=1)]
    drift_df = reliability.feature_drift(
        make_minute_df(spark, rows), at(MINUTES_PER_DAY).date()
    )
    assert collect_sorted_tuples(drift_df) == [(1, "avg_speed", 4, 4, 2, 5.5, 0.5)]
