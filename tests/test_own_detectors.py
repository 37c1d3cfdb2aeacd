"""Tests for scoring with custom rules and features on tables with missing columns."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, lit, regexp_replace

from axlewatch.__main__ import main
from axlewatch.models.unit_forests import isolation_forest_scores
from axlewatch.operators import scoring
from axlewatch.operators.rules import RULES
from axlewatch.queries import inputs, jobs
from axlewatch.queries.common_sql import SCORED_SQL
from axlewatch.settings import DetectorSettings, ForestSettings, CustomRule
from tests.builders import NAN, column, make_feature_df, series, collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql

PRESSURES = [6.0, 6.1, 6.2] * 4 + [10.0, 10.5, 3.0, None]


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory) -> str:
    """Return the path of a feature table with two missing and two third-party columns."""
    path = str(tmp_path_factory.mktemp("own") / "features")
    minutes_df = make_feature_df(spark, series("xadrucktr_1", PRESSURES)).drop(
        *jobs.WORKSHOP_MISSING_FEATURES
    )
    wear_col = coalesce("pressure_tr1_mean", lit(NAN)).alias("brake.wear %")
    minutes_df.select("*", wear_col, lit("north").alias("depot")).write.parquet(path)
    return path


def test_csv_and_cli_rules_are_tagged_in_order(spark, features, tmp_path, caplog):
    rules_path = tmp_path / "rules.csv"
    output_path = str(tmp_path / "scored")
    rules_path.write_text(
        "position,tag,column,side,limit\n"
        "10,BRAKE_WORN,brake.wear %,Above,9.5\n"
        "9,HIGH_PRESSURE,pressure_tr1_mean,above,10\n"
    )
    command = [
        "score",
        "--features",
        features,
        "--output",
        output_path,
        "--rules",
        str(rules_path),
    ]
    command += ["--rule", "LEAK", "pressure_tr1_mean", "below", "3.5"]
    command += ["--forest-features", "avg_speed", "current_u_mean", "depot"]
    with caplog.at_level(logging.INFO, "axlewatch"):
        assert main(command) == 0
    assert "forest features used: avg_speed" in caplog.messages

    scored_df = spark.read.parquet(output_path)
    assert scored_df.columns == [
        *spark.read.parquet(features).columns,
        *scoring.SCORE_COLUMNS,
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            scored_df, "ts", "anomaly_types", "anomaly_score"
        )[-5:]
    ] == [
        ("", 0),
        ("BRAKE_WORN;MAD_PRESSURE_TR1_MEAN", 5),
        ("HIGH_PRESSURE;BRAKE_WORN;MAD_PRESSURE_TR1_MEAN", 5),
        ("LOW_PRESSURE;LEAK;MAD_PRESSURE_TR1_MEAN", 5),
        ("", 0),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        "HIGH_CURRENT current_u_mean above 1",
        "NORTH depot above 1",
        "HIGH_TEMP avg_speed above 1",
        "A;B avg_speed above 1",
        "FAST avg_speed over 1",
        "FAST avg_speed above nan",
    ],
)
def test_invalid_rule_fails_without_writing_output(spark, features, tmp_path, rule):
    output_path = str(tmp_path / "scored")
    assert (
        main(
            [
                "score",
                "--features",
                features,
                "--output",
                output_path,
                "--rule",
                *rule.split(),
            ]
        )
        == 1
    )
    assert not Path(output_path).exists()


def test_scoring_with_missing_columns_requires_disabling_builtin_rules(spark, features):
    narrow_df = spark.read.parquet(features).selectExpr(
        "locoid", "ts", "pressure_tr1_min AS bar"
    )
    detector = DetectorSettings(own_rules=(CustomRule("LEAK", "bar", "below", 4),))
    with pytest.raises(ValueError, match="HIGH_TEMP"):
        scoring.detect_anomalies(narrow_df, detector)
    detector = replace(detector, without_rules=tuple(rule.tag for rule in RULES))
    scored_df = scoring.detect_anomalies(narrow_df, detector)
    assert column(scored_df, "anomaly_score") == [
        3 * (value == 3.0) for value in PRESSURES
    ]
    assert_same_rows(scoring.detect_anomalies(scored_df, detector), scored_df)


def test_workshop_scores_use_custom_rule_and_forest_features(spark, fleet_dir):
    scored_df = jobs.score_with_own_detectors(spark, fleet_dir)
    expected_sql = f"""WITH {SCORED_SQL},
        own AS (
            SELECT locoid, ts, tag, position FROM hits WHERE tag != 'MAD_CURRENT_U_MEAN'
            UNION ALL
            SELECT locoid, ts, 'HIGH_PRESSURE', 6.5 FROM minutes WHERE pressure_tr1_mean > 10
        )
        SELECT locoid, ts, coalesce(string_agg(tag, ';' ORDER BY position), '') AS tags,
            (count(*) FILTER (position < 7) > 0)::INT AS anomaly_rule
        FROM minutes LEFT JOIN own USING (locoid, ts) GROUP BY locoid, ts"""
    non_ml_tags = regexp_replace("anomaly_types", ";?ML_ISOLATION", "").alias("tags")
    non_ml_df = scored_df.select("locoid", "ts", non_ml_tags, "anomaly_rule")
    assert_same_rows(non_ml_df, run_sql(expected_sql, fleet_dir))

    forest_features = (
        "temp_motor1_1_mean",
        "temp_motor2_1_mean",
        "current_i_mean",
        "avg_speed",
    )
    forest_scores_df = isolation_forest_scores(
        inputs.minutes(spark, fleet_dir), ForestSettings(forest_features)
    )
    has_forest_result = "isolation_score IS NOT NULL OR anomaly_ml = 1"
    assert_same_rows(
        scored_df.filter(has_forest_result).select(forest_scores_df.columns),
        forest_scores_df,
    )
