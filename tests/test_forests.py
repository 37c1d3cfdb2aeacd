"""Tests for isolation forest flag invariants and agreement with a recursive reference."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from axlewatch.models import fleet_forest, forest_inputs, stored_forests, unit_forests
from axlewatch.models.isolation_trees import Forest
from axlewatch.queries import inputs, models
from axlewatch.queries.common_sql import MINUTES_SQL
from axlewatch.settings import DEFAULT_FOREST, FOREST_FEATURES
from tests.builders import at, column, make_feature_df, series, collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql

FEATURE_NAMES = list(FOREST_FEATURES)
KEY_COLUMNS = ["locoid", "ts"]


def average_path_length(num_rows: int) -> float:
    if num_rows <= 2:
        return num_rows - 1
    return 2 * (math.log(num_rows - 1) + 0.5772156649) - 2 * (num_rows - 1) / num_rows


def compute_reference_scores(
    train_points: np.ndarray, points: np.ndarray, num_trees: int = 300
) -> np.ndarray:
    """Score ``points`` using the recursive algorithm from the Isolation Forest paper."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(
        rows: np.ndarray, point_indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0))
        if depth >= math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[point_indices] += depth + average_path_length(len(rows))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        split_value = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
        for compare in (np.less_equal, np.greater):
            child_indices = point_indices[
                compare(points[point_indices, feature], split_value)
            ]
            accumulate_path_lengths(
                rows[compare(rows[:, feature], split_value)], child_indices, depth + 1
            )

    for _ in range(num_trees):
        accumulate_path_lengths(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))


def assert_scores_match_reference(
    train_pdf: pd.DataFrame, scored_pdf: pd.DataFrame
) -> None:
    """Assert that scores are close to those of a reference forest fit on unscaled features.

    Split values are uniform within each feature's range, so scaling must not affect scores.
    """
    medians = train_pdf[FEATURE_NAMES].median().fillna(0)
    train_points, points = (
        pdf[FEATURE_NAMES].fillna(medians).to_numpy(float)
        for pdf in (train_pdf, scored_pdf)
    )
    errors = scored_pdf.isolation_score - compute_reference_scores(train_points, points)
    assert np.quantile(errors.abs(), 0.99) < 0.05


def assert_top_percent_is_flagged(pdf: pd.DataFrame) -> None:
    assert (
        pdf.anomaly_ml == (pdf.isolation_score > pdf.isolation_score.quantile(0.99))
    ).all()


@pytest.fixture(scope="module")
def moving(fleet_dir) -> pd.DataFrame:
    return run_sql(
        f"WITH {MINUTES_SQL} FROM minutes WHERE pct_moving > 0.5", fleet_dir
    ).to_pandas()


def make_trip_with_anomaly(
    unit: int, num_minutes: int, anomaly_minute: int | None = None
) -> list[dict]:
    """Build samples with random speed and current, with a current spike at ``anomaly_minute``."""
    rng = np.random.default_rng(unit)
    rows = series("gpsspeed", rng.uniform(40, 60, num_minutes), locoid=unit)
    for minute, row in enumerate(rows):
        row["xuprim_1"] = 5_000 if minute == anomaly_minute else rng.uniform(190, 210)
    return rows


@pytest.mark.parametrize("rows", [2, 3, 60, 700])
def test_scores_converge_to_reference_with_many_trees(rows):
    rng = np.random.default_rng(rows)
    columns = [rng.exponential(size=rows), rng.integers(3, size=rows), np.ones(rows)]
    points = np.column_stack(columns).round(1).astype(np.float32)
    scores = Forest.fit(points, 2_000, 256, [1]).scores(points)
    np.testing.assert_allclose(
        scores, compute_reference_scores(points, points, 1_000), atol=0.015
    )


def test_feature_contributions_sum_to_path_length_reduction():
    points = np.random.default_rng(2).normal(size=(600, 4)).astype(np.float32)
    points[:, 3] = 1
    forest = Forest.from_bytes(Forest.fit(points, 50, 256, [3]).to_bytes())
    contributions = forest.levels_saved(points)
    path_lengths = -np.log2(forest.scores(points)) * average_path_length(256)
    np.testing.assert_allclose(
        contributions.sum(axis=1), average_path_length(256) - path_lengths, atol=1e-8
    )
    assert not contributions[:, 3].any()


def test_missing_values_are_imputed_before_scaling(spark):
    features_df = make_feature_df(
        spark, series("xuprim_1", [1.0, None, 3.0], gpsspeed=50.0)
    )
    matrix_df = forest_inputs.training_matrix(
        features_df, replace(DEFAULT_FOREST, min_rows=2)
    )
    assert column(matrix_df, "current_u_mean") == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )
    assert set(collect_sorted_tuples(matrix_df, "avg_speed", "battery_volt_mean")) == {
        (0, 0)
    }


def test_flagging_requires_variance_and_over_fifty_moving_minutes(spark):
    rows = [
        *make_trip_with_anomaly(1, 50, 7),
        *make_trip_with_anomaly(2, 51, 7),
        *series("gpsspeed", [50.0] * 60, locoid=3),
    ]
    scores_df = unit_forests.isolation_forest_scores(
        make_feature_df(spark, rows)
    ).checkpoint()
    assert collect_sorted_tuples(scores_df.groupBy("locoid").count()) == [
        (2, 51),
        (3, 60),
    ]
    assert collect_sorted_tuples(scores_df.where("anomaly_ml = 1"), *KEY_COLUMNS) == [
        (2, at(7))
    ]


def test_sliced_scoring_of_long_history_matches_single_model(spark):
    settings = replace(DEFAULT_FOREST, trees=4, rows_per_tree=8)
    assert 700 > 5 * unit_forests.POOLS_PER_SLICE * forest_inputs.pool_size(settings)
    features_df = make_feature_df(spark, make_trip_with_anomaly(1, 700)).checkpoint()
    sliced_df = unit_forests.isolation_forest_scores(features_df, settings)
    model_df = stored_forests.fit_unit_models(features_df, settings)
    expected_df = stored_forests.score_with_models(features_df, model_df, settings)
    assert_same_rows(sliced_df, expected_df.select(*sliced_df.columns))
    explanations_df = unit_forests.explain_flags(features_df, 1, settings)
    assert collect_sorted_tuples(
        explanations_df, *KEY_COLUMNS
    ) == collect_sorted_tuples(sliced_df.where("anomaly_ml = 1"), *KEY_COLUMNS)


def test_scores_are_independent_of_partitioning_and_other_units(spark):
    single_unit_df = make_feature_df(spark, make_trip_with_anomaly(1, 300))
    multi_unit_df = make_feature_df(
        spark, [*make_trip_with_anomaly(2, 80), *make_trip_with_anomaly(1, 300)][::-1]
    ).repartition(5)
    assert collect_sorted_tuples(
        unit_forests.isolation_forest_scores(single_unit_df)
    ) == collect_sorted_tuples(
        unit_forests.isolation_forest_scores(multi_unit_df).where("locoid = 1")
    )


def test_explanation_ranks_anomalous_feature_first(spark):
    explanations_pdf = unit_forests.explain_flags(
        make_feature_df(spark, make_trip_with_anomaly(1, 100, 30))
    ).toPandas()
    assert explanations_pdf.place.tolist() == [1, 2, 3]
    top_row = explanations_pdf.iloc[0]
    assert (top_row.ts, top_row.feature, top_row.value) == (
        at(30),
        "current_u_mean",
        5_000,
    )
    assert top_row.standard_score > 9
    assert top_row.share > 0.9


def test_unit_forests_on_fleet_dataset(spark, fleet_dir, moving):
    scored_pdf = (
        models.isolation_forest_scores(spark, fleet_dir)
        .toPandas()
        .merge(moving, on=KEY_COLUMNS)
    )
    row_counts = moving.groupby("locoid").size()
    assert scored_pdf.groupby("locoid").size().equals(row_counts[row_counts > 50])
    for unit, unit_pdf in scored_pdf.groupby("locoid"):
        assert_top_percent_is_flagged(unit_pdf)
        if unit in (row_counts.idxmax(), row_counts[row_counts > 50].idxmin()):
            assert_scores_match_reference(unit_pdf, unit_pdf)

    explanations_pdf = models.explain_forest_flags(spark, fleet_dir).toPandas()
    flagged_pdf = scored_pdf[scored_pdf.anomaly_ml == 1]
    assert (
        explanations_pdf.groupby(KEY_COLUMNS)
        .size()
        .equals(flagged_pdf.groupby(KEY_COLUMNS).size() * 3)
    )


def test_fleet_forest_scores_units_with_short_histories(spark, fleet_dir, moving):
    scored_pdf = (
        models.fleet_forest_scores(spark, fleet_dir)
        .toPandas()
        .merge(moving, on=KEY_COLUMNS)
    )
    assert len(scored_pdf) == len(moving)
    assert (
        scored_pdf.short_history
        == (scored_pdf.groupby("locoid").ts.transform("size") <= 50)
    ).all()
    assert_top_percent_is_flagged(scored_pdf)
    assert_scores_match_reference(scored_pdf, scored_pdf)


def test_subsampled_fleet_forest_is_independent_of_partitioning(spark):
    settings = replace(DEFAULT_FOREST, trees=20, rows_per_tree=16)
    rows = [row for unit in range(4) for row in make_trip_with_anomaly(unit, 1_000)]
    ordered_df = make_feature_df(spark, rows)
    shuffled_df = make_feature_df(spark, rows[::-1]).repartition(5)
    scores_df = fleet_forest.fleet_forest_scores(ordered_df, settings)
    assert_same_rows(scores_df, fleet_forest.fleet_forest_scores(shuffled_df, settings))
    assert scores_df.dropna().count() == len(rows)
    assert_top_percent_is_flagged(scores_df.toPandas())


def test_stored_forests_score_holdout_period(spark, fleet_dir, moving):
    scored_pdf = (
        models.stored_forest_scoring(spark, fleet_dir)
        .toPandas()
        .merge(moving, on=KEY_COLUMNS)
    )
    train_pdf = moving[moving.ts.dt.date < inputs.HOLDOUT_START_DATE]
    assert len(scored_pdf) == len(moving) - len(train_pdf)
    assert (
        scored_pdf.training_rows
        == scored_pdf.locoid.map(train_pdf.locoid.value_counts()).fillna(0)
    ).all()
    has_model = scored_pdf.training_rows > 50
    assert 0 < has_model.mean() < 1
    assert scored_pdf.isolation_score.notna().equals(has_model)
    assert scored_pdf.score_cut.notna().equals(has_model)
    assert (
        scored_pdf.anomaly_ml == (scored_pdf.isolation_score > scored_pdf.score_cut)
    ).all()
    unit = scored_pdf[has_model].locoid.mode()[0]
    assert_scores_match_reference(
        train_pdf[train_pdf.locoid == unit], scored_pdf[scored_pdf.locoid == unit]
    )


def test_stored_model_scores_rows_independently(spark):
    features_df = make_feature_df(
        spark, make_trip_with_anomaly(1, 120, 110)
    ).checkpoint()
    is_training_row = col("ts") < lit(str(at(100))).cast("timestamp_ntz")
    model_df = stored_forests.fit_unit_models(
        features_df.where(is_training_row)
    ).checkpoint()
    anomaly_df = features_df.where("current_u_mean > 999")
    (scored_row,) = collect_sorted_tuples(
        stored_forests.score_with_models(anomaly_df, model_df)
    )
    assert scored_row in collect_sorted_tuples(
        stored_forests.score_with_models(features_df.where(~is_training_row), model_df)
    )
