"""Tests that exact quantiles from iterative histogram refinement match sort-based results."""

import numpy as np
import pyarrow as pa
import pytest

from axlewatch.operators import baselines, selection
from axlewatch.operators.selection import quantile_by_group
from axlewatch.sources.scratch import staged
from tests.builders import make_feature_df, series, collect_sorted_tuples


def groups() -> dict[str, list]:
    rng = np.random.default_rng(0)
    return {
        "one": [3.0],
        "two": [1.0, 2.0, None],
        "constant": [7.0] * 100,
        "two levels": [-0.0, 0.0] * 25 + [1.0] * 50,
        "steps": rng.integers(0, 9, 999).astype(float).tolist(),
        "large": rng.normal(size=5_000).tolist(),
        "far outliers": [*rng.normal(size=300), -1.7e308, 1.7e308],
        "neighbours": [5e-324 * step for step in range(201)],
    }


@pytest.mark.parametrize("fraction", [0.25, 0.5, 1])
def test_quantiles_match_numpy_without_collecting_values(spark, fraction, monkeypatch):
    plans = []

    def staged_spy(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return staged(df, label)

    monkeypatch.setattr(selection, "staged", staged_spy)
    rows = [
        {"name": name, "value": v} for name, values in groups().items() for v in values
    ]
    values_df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"name": "none", "value": None}])
    )
    actual = quantile_by_group(values_df, ["name"], fraction, bins=64).collect()

    non_null_values = {
        name: [v for v in values if v is not None] for name, values in groups().items()
    }
    assert {row.name: row.n for row in actual} == {
        name: len(v) for name, v in non_null_values.items()
    }
    expected = {
        name: np.quantile(values, fraction) for name, values in non_null_values.items()
    }
    assert {row.name: row.quantile for row in actual} == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert not any(
        agg_name in plan for plan in plans for agg_name in ("percentile", "collect_")
    )


def test_histogram_baselines_exactly_match_window_baselines(spark):
    rng = np.random.default_rng(1)
    unit_readings = (rng.normal(70, 9, size).tolist() for size in (1, 2, 700, 701))
    rows = [
        row for v in unit_readings for row in series("xtempmotor1_1", v, locoid=len(v))
    ]
    minutes_df = make_feature_df(spark, rows)
    feature_cols = ["temp_motor1_1_mean"]
    actual_df = baselines.median_mad_baselines(minutes_df, feature_cols).drop("feature")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        baselines.unit_baselines(minutes_df, feature_cols)
    )


def test_median_and_mad_scan_input_once(spark, monkeypatch):
    plans = []

    def staged_spy(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return staged(df, label)

    monkeypatch.setattr(selection, "staged", staged_spy)
    values_df = spark.range(2_000).selectExpr(
        "id % 2 AS name", "id * id % 701 AS value"
    )
    actual = collect_sorted_tuples(
        selection.median_and_mad_by_group(values_df, ["name"], bins=32)
    )

    for group_key, *stats in actual:
        values = np.arange(group_key, 2_000, 2) ** 2 % 701
        assert stats == [
            1_000,
            np.median(values),
            np.median(abs(values - np.median(values))),
        ]
    assert len(actual) == 2
    assert sum("Range (" in plan for plan in plans) == 1
