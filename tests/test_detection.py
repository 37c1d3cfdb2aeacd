"""Tests for threshold rules, MAD outlier detection and the combined anomaly score."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from axlewatch.operators import alarm_profiles, baselines, rules, scoring
from axlewatch.operators.quantiles import exact_quantiles
from axlewatch.queries import dashboard, detection, inputs, models
from axlewatch.queries.common_sql import SCORED_SQL
from axlewatch.settings import DETECTOR_WITHOUT_FOREST, RuleLimits
from tests.builders import (
    MINUTES_PER_DAY,
    NAN,
    at,
    make_feature_df,
    sample,
    series,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql


def make_threshold_minutes(excess: float) -> list[dict]:
    """Build samples for one normal minute and one that breaches every limit by ``excess``."""
    readings = {
        "xtempmotor1_1": 120 + excess,
        "gpsspeed": 20 + excess,
        "xu_battery": 90 - excess,
        "xadrucktr_1": 4 - excess,
    }
    return [
        sample(0, xtempmotor1_1=115.0, gpsspeed=0.0, xu_battery=NAN),
        *(sample(1, xuprim_1=sign * (50 + excess), **readings) for sign in (-1, 0, 1)),
    ]


def test_rules_do_not_fire_at_threshold_or_on_missing_readings(spark):
    flags_df = rules.rule_flags(make_feature_df(spark, make_threshold_minutes(0.0)))
    assert [row[4:] for row in flags_df.collect()] == [(*[False] * 6, 0)] * 2


def test_all_rules_fire_beyond_threshold_with_ordered_tags(spark):
    features_df = make_feature_df(spark, make_threshold_minutes(0.5))
    scored_df = scoring.detect_anomalies(features_df, DETECTOR_WITHOUT_FOREST)
    assert collect_sorted_tuples(
        scored_df, "anomaly_types", "anomaly_score", "is_anomaly"
    ) == [
        ("", 0, 0),
        (
            "HIGH_TEMP;TEMP_SPIKE;CURRENT_UNSTABLE;LOW_BATTERY;SPEED_JUMP;LOW_PRESSURE",
            3,
            1,
        ),
    ]


def test_limits_and_weights_are_configurable(spark):
    settings = replace(
        DETECTOR_WITHOUT_FOREST, limits=RuleLimits(battery_min=100), rule_weight=1
    )
    scored_df = scoring.detect_anomalies(
        make_feature_df(spark, series("xu_battery", [95.0])), settings
    )
    assert collect_sorted_tuples(
        scored_df, "anomaly_types", "anomaly_score", "is_anomaly"
    ) == [("LOW_BATTERY", 1, 0)]


def test_mad_outliers_require_eleven_values_and_nonzero_mad(spark):
    values_by_unit = {
        1: [*range(1, 11), 100],
        2: [*range(1, 10), 100],
        3: [*[5] * 11, 100],
    }
    rows = (
        row
        for unit in values_by_unit
        for row in series("xuprim_1", values_by_unit[unit], locoid=unit)
    )
    features_df = make_feature_df(spark, rows)
    assert collect_sorted_tuples(
        baselines.median_mad_baselines(features_df), "locoid", "n", "median", "mad"
    ) == [
        (1, 11, 6, 3),
        (2, 10, 5.5, 2.5),
        (3, 12, 5, 0),
    ]
    assert collect_sorted_tuples(
        baselines.mad_outliers(features_df), "locoid", "value", "tag"
    ) == [(1, 100, "MAD_CURRENT_U_MEAN")]


def test_trailing_baseline_uses_seven_day_window(spark):
    rows = series("xuprim_1", range(11)) + [
        sample(day * MINUTES_PER_DAY, xuprim_1=99.0) for day in (7, 8)
    ]
    outliers_df = baselines.trailing_mad_outliers(make_feature_df(spark, rows))
    assert collect_sorted_tuples(outliers_df, "ts", "baseline_n") == [
        (at(7 * MINUTES_PER_DAY), 11)
    ]


def test_sigma_clipping_stops_after_ten_iterations(spark):
    values = [*[0.0, 1.0] * 20, *(100.0**power for power in range(1, 13))]
    clipped_df = baselines.sigma_clipped_baselines(
        make_feature_df(spark, series("xuprim_1", values))
    )
    assert collect_sorted_tuples(clipped_df, "n", "kept", "rounds") == [(52, 42, 10)]


def test_batched_profile_sweep_matches_reference_sql(spark, awkward_dir):
    profiles_df = inputs.table(spark, awkward_dir, "alarm_profiles")
    sweep_df = alarm_profiles.alarm_profile_sweep(
        inputs.minutes(spark, awkward_dir), profiles_df, profiles_per_pass=5
    )
    assert_same_rows(sweep_df, run_sql(detection.ALARM_PROFILE_SWEEP_SQL, awkward_dir))


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.99, 1.0])
def test_exact_quantiles_match_numpy_after_range_narrowing(spark, fraction):
    rng = np.random.default_rng(1)
    values_by_column = {
        "smooth": rng.normal(size=100_000),
        "tied": np.where(rng.random(100_000) < 0.7, 5.0, rng.normal(5, size=100_000)),
        "two_valued": np.repeat([1.0, 3.0], 50_000),
    }
    table = pa.table({**values_by_column, "empty": pa.nulls(100_000, pa.float64())})
    actual = exact_quantiles(
        spark.createDataFrame(table), table.column_names, fraction, 20
    )
    expected = {
        name: np.quantile(values, fraction) for name, values in values_by_column.items()
    }
    assert actual == pytest.approx({**expected, "empty": None}, abs=1e-12)


class TestAllThreeLayers:
    """Check queries that depend on isolation forest randomness against a shared scored table."""

    @pytest.fixture(scope="class")
    @classmethod
    def scored(cls, spark, fleet_dir) -> pa.Table:
        return detection.detect_anomalies(spark, fleet_dir).toArrow()

    def test_forest_only_increments_score_and_appends_tag(self, scored, fleet_dir):
        assert scored.num_columns == 65
        statement = f"""
            WITH {SCORED_SQL}
            SELECT * EXCLUDE (date, elapsed_minutes) REPLACE (
                anomaly_score + anomaly_ml AS anomaly_score,
                trim(anomaly_types || if(anomaly_ml = 1, ';ML_ISOLATION', ''), ';') AS anomaly_types
            ) FROM scored JOIN flags USING (locoid, ts)"""
        flags = scored.select(["locoid", "ts", "anomaly_ml"])
        expected = run_sql(statement, fleet_dir, flags=flags)
        assert_same_rows(scored, expected.select(scored.column_names))

    def test_ml_flags_match_unit_forests(self, spark, scored, fleet_dir):
        flagged_df = models.isolation_forest_scores(spark, fleet_dir).filter(
            "anomaly_ml = 1"
        )
        expected = run_sql(
            "SELECT locoid, ts FROM scored WHERE anomaly_ml = 1", scored=scored
        )
        assert len(expected) > 0
        assert_same_rows(flagged_df.select("locoid", "ts"), expected)

    @pytest.mark.parametrize(
        ("query", "statement"),
        [
            (detection.isolation_forest, "SELECT locoid, ts, anomaly_ml FROM scored"),
            (detection.anomaly_tags, "SELECT locoid, ts, anomaly_types FROM scored"),
            (
                detection.anomaly_score,
                "SELECT locoid, ts, COLUMNS('anomaly(_[^t]|$)') FROM scored",
            ),
            (
                dashboard.score_threshold_filter,
                "SELECT locoid, ts, anomaly_score, anomaly_types FROM scored WHERE is_anomaly = 1",
            ),
            (
                dashboard.top_anomalies,
                """SELECT ts, locoid, anomaly_score, anomaly_types, temp_motor1_1_mean,
                    current_u_mean, pressure_tr1_mean
                FROM scored ORDER BY anomaly_score DESC, locoid, ts LIMIT 20""",
            ),
            (
                dashboard.score_histogram,
                """SELECT level::INT AS anomaly_score,
                    (SELECT count(*) FROM scored s WHERE s.anomaly_score = level) AS minutes,
                    (SELECT count(*) FROM scored s WHERE s.anomaly_score - anomaly_ml = level)
                        AS minutes_without_forest
                FROM range(2, 7) levels(level)""",
            ),
            (
                dashboard.filter_bounds,
                """SELECT min(ts)::DATE AS min_date, max(ts)::DATE AS max_date,
                    count(DISTINCT locoid) AS total_units, max(locoid) AS last_unit,
                    max(anomaly_score) AS max_score
                FROM scored""",
            ),
            (
                detection.anomaly_summary,
                """SELECT count(*) AS total_rows, sum(is_anomaly)::BIGINT AS anomalies,
                    100 * avg(is_anomaly) AS anomaly_pct, sum(anomaly_rule)::BIGINT AS rule_rows,
                    sum(anomaly_mad)::BIGINT AS mad_rows,
                    sum(len(regexp_extract_all(anomaly_types, 'MAD_')))::BIGINT AS mad_hits,
                    count(*) FILTER (pct_moving > 0.5 AND moving > 50) AS forest_rows,
                    sum(anomaly_ml)::BIGINT AS ml_rows
                FROM (
                    SELECT *,
                        count(*) FILTER (pct_moving > 0.5) OVER (PARTITION BY locoid) AS moving
                    FROM scored
                )""",
            ),
        ],
        ids=lambda value: getattr(value, "__name__", ""),
    )
    def test_derived_queries_match_scored_table(
        self, spark, scored, fleet_dir, query, statement
    ):
        assert_same_rows(query(spark, fleet_dir), run_sql(statement, scored=scored))
