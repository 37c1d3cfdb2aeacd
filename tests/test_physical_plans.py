"""Tests for physical plan properties that affect performance at scale."""

import re

from pyspark.sql import DataFrame

from axlewatch.operators.cleaning import with_date
from axlewatch.operators.sensor_checks import MONITORED_CHANNELS
from axlewatch.operators.views import View
from axlewatch.queries import (
    dashboard,
    detection,
    estimates,
    inputs,
    maintenance,
    reports,
    samples,
)
from axlewatch.schema import CHANNELS
from axlewatch.sources.csv_logs import LogFolder
from axlewatch.sources.log_lines import read_folder_lines
from tests.builders import START_TIME, make_feature_df, sample, write_logs


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{operator_name}", plan, re.MULTILINE))


def get_scanned_channels(plan: str) -> set[str]:
    return set(re.findall(r"\w+", " ".join(re.findall("ReadSchema: .*", plan)))) & set(
        CHANNELS
    )


def test_scoring_uses_one_pruned_scan_and_two_shuffles(spark, fleet_dir, capsys):
    plan = get_physical_plan(dashboard.top_units_by_anomalies(spark, fleet_dir), capsys)
    assert [steps(plan, name) for name in ("Scan", "Exchange", "Join", "Arrow")] == [
        1,
        2,
        0,
        0,
    ]
    assert get_scanned_channels(plan) == {"gpsspeed", *MONITORED_CHANNELS}
    assert "IsNotNull(devicetime)" in plan


def test_deltas_medians_and_mads_use_one_sort_and_two_windows(spark, fleet_dir, capsys):
    plan = get_physical_plan(inputs.alarms(spark, fleet_dir), capsys)
    assert [steps(plan, name) for name in ("Sort", "Window")] == [1, 2]


def test_isolation_forest_adds_no_sample_scan_or_wide_row_shuffle(
    spark, fleet_dir, capsys
):
    plan = get_physical_plan(detection.detect_anomalies(spark, fleet_dir), capsys)
    assert get_scanned_channels(plan) == set()
    assert plan.count("hashpartitioning") == 1


def test_samples_are_partially_aggregated_before_shuffle(spark, fleet_dir, capsys):
    plan = get_physical_plan(inputs.minutes(spark, fleet_dir), capsys)
    first_shuffle = re.search(r"hashpartitioning\((.*?), \d+\)", plan)
    assert plan.index("partial_sum") < first_shuffle.start()
    assert len(first_shuffle[1].split(",")) == 2


def test_sample_windows_are_partitioned_by_slice(spark, fleet_dir, capsys):
    plan = get_physical_plan(
        samples.reset_safe_daily_counters(spark, fleet_dir), capsys
    )
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^()]*?)devicetime", plan
    )
    assert window_partition_keys
    assert all("slice" in keys for keys in window_partition_keys)


def test_single_report_prunes_unused_metrics(spark, fleet_dir, capsys):
    plan = get_physical_plan(reports.coverage_report(spark, fleet_dir), capsys)
    assert get_scanned_channels(plan) == {"latitude", "longitude"}
    assert "percentile" not in plan
    assert steps(plan, "Window") == 0


def test_unit_and_fault_filters_are_pushed_down(spark, fleet_dir, capsys):
    assert "EqualTo(locoid," in get_physical_plan(
        dashboard.unit_timeline(spark, fleet_dir), capsys
    )
    episodes_df = maintenance.fault_episodes(spark, fleet_dir)
    assert "GreaterThan(faultnum,0)" in get_physical_plan(episodes_df, capsys)


def test_date_range_filter_prunes_partitions(spark, warehouse, capsys):
    stored_df = warehouse.features().overwrite(
        with_date(make_feature_df(spark, [sample(0)]))
    )
    plan = get_physical_plan(
        stored_df.filter(View(START_TIME.date(), START_TIME.date()).in_range), capsys
    )
    assert re.search(r"PartitionFilters: .*date#\d+ >= 2024-04-01", plan)


def test_log_parsing_uses_no_python_udfs_or_hash_shuffle(spark, tmp_path, capsys):
    log_folder = LogFolder(
        spark, write_logs(tmp_path, {"a 10:15.csv": '"devicetime"', "c.csv": ""})
    )
    scan_plan = get_physical_plan(read_folder_lines(log_folder.folder()), capsys)
    parse_plan = get_physical_plan(log_folder.read(), capsys)
    assert steps(scan_plan, "Scan text") == 1 and "from_csv" in parse_plan
    assert not re.search("Arrow|Python|hashpartitioning", scan_plan + parse_plan)


def test_plain_readings_are_cast_outside_higher_order_functions(spark, tmp_path):
    records_df = LogFolder(spark, write_logs(tmp_path, {"a.csv": "devicetime"})).read()
    plan = records_df._jdf.queryExecution().optimizedPlan().toString()
    assert "try_cast(fields#" in plan


def test_unit_filter_semi_join_runs_before_aggregation(spark, fleet_dir, capsys):
    plan = get_physical_plan(dashboard.unit_filter(spark, fleet_dir), capsys)
    assert plan.index("Join type: LeftSemi") < plan.index("partial_sum")


def test_approximate_baselines_use_no_window(spark, fleet_dir, capsys, monkeypatch):
    monkeypatch.setattr("axlewatch.operators.estimates.staged", lambda df, label: df)
    assert (
        steps(
            get_physical_plan(estimates.approx_median_mad(spark, fleet_dir), capsys),
            "Window",
        )
        == 0
    )


def test_view_requests_never_use_unit_as_sole_join_key(spark, fleet_dir, capsys):
    plan = get_physical_plan(dashboard.view_kpis(spark, fleet_dir), capsys)
    join_keys = [
        re.findall(r"(\w+)#", line) for line in re.findall("Left keys.*", plan)
    ]
    assert ["locoid", "date"] in join_keys and ["locoid"] not in join_keys
    assert "view_request" not in plan
