"""Tests for the operating regime, fault risk and motor temperature models."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from axlewatch.models import fault_risk
from axlewatch.models.motor_heat import motor_temperature_model
from axlewatch.models.regimes import REGIME_FEATURES, fit_regimes
from axlewatch.plans import training
from axlewatch.queries import inputs, models
from axlewatch.queries.common_sql import MINUTES_SQL
from tests.builders import (
    MINUTES_PER_DAY,
    START_TIME,
    column,
    make_feature_df,
    sample,
    series,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql


def test_regimes_converge_with_lower_inertia_than_speed_quartiles(
    spark, fleet_dir, warehouse
):
    feature_cols = list(REGIME_FEATURES)
    minutes_pdf = run_sql(f"WITH {MINUTES_SQL} FROM minutes", fleet_dir).to_pandas()
    complete_pdf = minutes_pdf.dropna(subset=feature_cols)
    regimes_df = training.train_regimes(
        inputs.minutes(spark, fleet_dir).repartition(7), warehouse
    )
    pdf = complete_pdf.merge(regimes_df.drop("avg_speed").toPandas())
    assert len(pdf) == len(complete_pdf)

    scaled = (pdf[feature_cols] - pdf[feature_cols].mean()) / pdf[feature_cols].std(
        ddof=0
    )
    centroids = scaled.groupby(pdf.regime).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert centroids.avg_speed.is_monotonic_increasing
    nearest = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == pdf.regime).mean() >= 0.99

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(pdf.regime) <= compute_inertia(
        pd.qcut(pdf.avg_speed.rank(method="first"), 4, False)
    )
    stored_centroids = (
        warehouse.table(training.REGIME_CENTRES_TABLE)
        .read()
        .orderBy("regime")
        .toPandas()
    )
    np.testing.assert_allclose(
        stored_centroids[feature_cols], pdf.groupby("regime")[feature_cols].mean()
    )
    assert_same_rows(models.operating_regime_clusters(spark, fleet_dir), regimes_df)


@pytest.mark.parametrize(
    ("speeds", "regimes"),
    [
        ([], []),
        ([7.0, 7.0], [0, 0]),
        ([9.0, 0.0, 9.0], [1, 0, 1]),
        ([0.002, 0.0, 0.001, 100.0, 0.0], [2, 0, 1, 3, 0]),
    ],
)
def test_small_inputs_get_one_regime_per_distinct_point(spark, speeds, regimes):
    minutes_df = make_feature_df(
        spark, series("gpsspeed", speeds, xiprim_1=1.0, xprautobkln=5.0)
    )
    assert column(fit_regimes(minutes_df).minutes, "regime") == regimes


def test_fault_risk_meets_auc_threshold_on_holdout_set(spark, fleet_dir, warehouse):
    minutes_df = inputs.minutes(spark, fleet_dir)
    predictions_df = training.train_fault_risk(
        minutes_df, warehouse, inputs.HOLDOUT_START_DATE
    )
    labels_sql = f"""
        WITH {MINUTES_SQL}
        SELECT locoid, ts, EXISTS (
            FROM minutes f WHERE f.locoid = m.locoid AND f.fault_count > 0
                AND date_diff('minute', m.ts, f.ts) BETWEEN 1 AND 10
        )::INT AS fault_follows
        FROM minutes m WHERE fault_count = 0 AND ts >= '2024-04-22'"""
    assert_same_rows(predictions_df.drop("risk"), run_sql(labels_sql, fleet_dir))

    pdf = predictions_df.toPandas()
    assert pdf.risk.between(0, 1).all()
    positive_scores, negative_scores = (
        pdf.risk[pdf.fault_follows == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.65
    stored_metrics = warehouse.table(training.RISK_QUALITY_TABLE).read().first()
    assert stored_metrics.auc == pytest.approx(auc, abs=1e-3)
    assert_same_rows(models.fault_risk_model(spark, fleet_dir), predictions_df)


def test_symptom_features_do_not_leak_future_data(spark):
    voltages = [110.0, 109.0, 100.0, 95.0, 60.0, 130.0]

    def collect_symptom_features(num_minutes: int) -> list[tuple]:
        minutes_df = make_feature_df(
            spark, series("xu_battery", voltages[:num_minutes])
        )
        return collect_sorted_tuples(
            fault_risk.build_labelled_minutes(minutes_df),
            "ts",
            *fault_risk.SYMPTOM_FEATURES,
        )

    assert collect_symptom_features(6)[:4] == collect_symptom_features(4)


@pytest.mark.parametrize(
    ("past", "risk"),
    [([], 0), ([sample(0), sample(1)], 0), ([sample(0), sample(1, faultnum=5)], 1)],
    ids=["no rows", "never a fault", "always a fault"],
)
def test_risk_is_constant_with_fewer_than_two_classes(spark, warehouse, past, risk):
    minutes_df = make_feature_df(
        spark, [*past, sample(MINUTES_PER_DAY, xu_battery=10.0)]
    )
    predictions_df = training.train_fault_risk(
        minutes_df, warehouse, START_TIME.date() + timedelta(days=1)
    )
    assert column(predictions_df, "risk") == [risk]


def test_motor_regression_is_exact_at_full_rank_and_null_otherwise(spark):
    load_fn_by_unit = {
        1: lambda day: day % 7 * 8,
        2: lambda day: 8,
        3: lambda day: day * 8,
    }
    rows = [
        sample(
            day * MINUTES_PER_DAY,
            locoid=unit,
            gpsspeed=50.0,
            xiprim_1=load_fn(day),
            xtempmotor1_1=40 + load_fn(day) / 4 + day / 2,
        )
        for unit, load_fn in load_fn_by_unit.items()
        for day in range(51)
    ]
    full_rank_fit, *singular_fits = collect_sorted_tuples(
        motor_temperature_model(make_feature_df(spark, rows))
    )
    assert full_rank_fit == pytest.approx((1, 51, 40, 0.25, 0.5, 0), abs=1e-9)
    assert singular_fits == [(2, 51, *[None] * 4), (3, 51, *[None] * 4)]
