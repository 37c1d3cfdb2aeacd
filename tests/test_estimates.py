"""Tests that sketch-based estimates stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from axlewatch.operators import estimates as sketches
from axlewatch.queries import estimates
from axlewatch.queries.common_sql import SAMPLES_SQL, SCORED_SQL
from axlewatch.schema import CHANNELS
from tests.comparison import run_sql


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: pd.Series, fraction: float, rank_error: float
) -> None:
    lower_bound = np.quantile(values, fraction - rank_error, method="lower")
    upper_bound = np.quantile(values, fraction + rank_error, method="higher")
    assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def group_readings_by_unit(data_dir: str) -> dict[tuple, pd.Series]:
    readings_pdf = run_sql(f"WITH {SCORED_SQL} FROM readings", data_dir).to_pandas()
    return dict(iter(readings_pdf.groupby(["locoid", "feature"]).value))


def test_approx_temperature_quartiles_within_tolerance(spark, data_dir):
    temperatures_by_unit = {
        unit: values
        for (unit, feature), values in group_readings_by_unit(data_dir).items()
        if feature == "temp_motor1_1_mean"
    }
    rows = estimates.approx_temperature_quartiles(spark, data_dir).collect()
    assert len(rows) == len(temperatures_by_unit)
    for row in rows:
        values = temperatures_by_unit[row.locoid]
        assert (row.n, row.min_temp, row.max_temp) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, fraction in {
            "q25_temp": 0.25,
            "median_temp": 0.5,
            "q75_temp": 0.75,
        }.items():
            assert_near_quantile(row[name], values, fraction, 0.01)


def test_approx_median_and_mad_within_tolerance(spark, data_dir):
    grouped_readings = group_readings_by_unit(data_dir)
    rows = estimates.approx_median_mad(spark, data_dir).collect()
    assert len(rows) == len(grouped_readings)
    for row in rows:
        values = grouped_readings[row.locoid, row.feature]
        deviations = (values - row.median).abs()
        assert_near_quantile(row.median, values, 0.5, 0.01)
        assert_near_quantile(row.mad, deviations, 0.5, 0.01)
        has_valid_baseline = len(values) > 10 and row.mad > 0
        outlier_count = (
            (deviations / (1.4826 * row.mad) > 3.5).sum() if has_valid_baseline else 0
        )
        assert (row.n, row.outliers) == (len(values), outlier_count)


def test_approx_channel_percentiles_within_tolerance(spark, data_dir):
    samples_pdf = run_sql(f"WITH {SAMPLES_SQL} FROM samples", data_dir).to_pandas()
    rows = estimates.approx_channel_percentiles(spark, data_dir).collect()
    assert [row.channel for row in rows] == list(CHANNELS)
    for row in rows:
        values = samples_pdf[row.channel].dropna().astype(float)
        assert row.n == len(values)
        for name, fraction in sketches.CHANNEL_PERCENTILES.items():
            assert_near_quantile(row[name], values, fraction, 0.005)


def test_channel_sketches_merge_across_partitions(spark):
    channel_exprs = (
        f"FLOAT({'id' if name == 'xu_battery' else 'NULL'}) AS {name}"
        for name in CHANNELS
    )
    samples_df = spark.range(100_000, numPartitions=20).selectExpr(*channel_exprs)
    stats_by_channel = {
        row.channel: row[1:]
        for row in sketches.channel_percentiles(samples_df).collect()
    }
    assert stats_by_channel["xu_battery"] == pytest.approx(
        (1e5, 1e3, 5e3, 5e4, 95e3, 99e3), abs=500
    )
    assert stats_by_channel["latitude"] == (0, *[None] * 5)
    assert [
        row.n for row in sketches.channel_percentiles(samples_df.limit(0)).collect()
    ] == [0] * 36


def test_approx_distinct_coverage_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH {SAMPLES_SQL}
        SELECT date, count(*) AS samples, count(DISTINCT locoid) AS units,
            count(DISTINCT (locoid, date_trunc('minute', devicetime))) AS unit_minutes,
            (SELECT count(DISTINCT locoid) FROM samples w WHERE d.date - w.date BETWEEN 0 AND 6)
                AS units_7d
        FROM samples d GROUP BY date ORDER BY date"""
    rows = estimates.approx_distinct_coverage(spark, data_dir).orderBy("date").collect()
    for row, expected in zip(
        rows, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        day, sample_count, *distinct_counts = expected.values()
        assert row[:2] == (day, sample_count)
        assert list(row[2:]) == pytest.approx(distinct_counts, rel=0.05)


def test_approx_distinct_counts_within_tolerance_at_high_cardinality(spark):
    samples_df = spark.range(600_000).selectExpr(
        "id % 200000 AS locoid",
        "TIMESTAMP_NTZ '2024-04-01 10:00:00' + INTERVAL 30 SECOND * (id DIV 200000) AS devicetime",
    )
    (row,) = sketches.distinct_coverage(samples_df).collect()
    assert row[2:] == pytest.approx((200_000, 400_000, 200_000), rel=0.03)
