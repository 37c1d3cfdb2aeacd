"""Tests for the pipeline stages, dashboard and CLI."""

from datetime import date
from pathlib import Path

import pytest

from axlewatch.__main__ import main
from axlewatch.operators import scoring
from axlewatch.operators.features import build_features
from axlewatch.plans import derived_tables
from axlewatch.plans.dashboard import dashboard_tables, headline_metrics
from axlewatch.plans.stages import FleetJob, StageError
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import dashboard, jobs, logs
from axlewatch.queries.common_sql import SCORED_SQL
from axlewatch.queries.reports import descriptive_reports
from axlewatch.schema import CHANNELS
from axlewatch.sources.tables import MissingTableError
from axlewatch.streaming.buckets import MadScoreStream
from tests.builders import (
    NAN,
    at,
    column,
    data_files,
    make_feature_df,
    from_arrow,
    make_raw_df,
    sample,
    series,
    collect_sorted_tuples,
    write_logs,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> FleetJob:
    """Return a completed job for seven units, each with one sample per day for three days.

    Unit 7 overheats on the last day.
    """
    base_dir = tmp_path_factory.mktemp("job")
    lines = [
        f"{unit},2024-04-0{day} 10:00:00,0,{130 if (unit, day) == (7, 3) else 70}"
        for unit in range(1, 8)
        for day in (1, 2, 3)
    ]
    valid_csv = "\n".join(["locoid,devicetime,faultnum,xtempmotor1_1", *lines])
    # The second log is intentionally malformed.
    files = {"good.csv": valid_csv, "bad.csv": "?"}
    job = FleetJob(spark, write_logs(base_dir / "in", files), str(base_dir / "out"))
    assert (
        main(["run", "--input", job.input_folder, "--output", job.output_folder]) == 0
    )
    return job


def test_all_six_reports_are_written_even_without_faults(finished):
    reports = derived_tables.read_reports(finished.warehouse)
    assert {name: df.count() for name, df in reports.items()} == {
        "coverage": 7,
        "sensor_ranges": 6,
        "fault_summary": 0,
        "regime_analysis": 7,
        "temp_distribution": 7,
        "data_quality": 7,
    }
    assert len(reports["fault_summary"].columns) == 4
    assert ("Battery Voltage", None, None, None, "V") in collect_sorted_tuples(
        reports["sensor_ranges"]
    )


def test_stage_rerun_overwrites_only_its_partial_output(spark, finished):
    expected_outputs = collect_sorted_tuples(finished.stage_outputs())
    scored_path = finished.warehouse.scored().path
    other_files = data_files(finished.output_folder) - data_files(scored_path)
    Path(scored_path, "_COMPLETE").unlink()
    data_files(scored_path).pop().write_bytes(b"cut short")

    FleetJob(spark, None, finished.output_folder).run_stage("Anomalies")
    assert collect_sorted_tuples(finished.stage_outputs()) == expected_outputs
    assert data_files(finished.output_folder) - data_files(scored_path) == other_files


def test_unknown_stage_error_lists_valid_stages(finished):
    with pytest.raises(ValueError, match="ingest, features, anomalies, analysis"):
        finished.run_stage("polish")


@pytest.mark.parametrize("stage", ["ingest", "features", "anomalies", "analysis"])
def test_stage_with_missing_input_fails_without_writing_output(spark, tmp_path, stage):
    assert (
        main(["run", "--stage", stage.upper(), "--output", str(tmp_path / "out")]) == 1
    )
    assert not (tmp_path / "out").exists()


def test_stage_failure_aborts_run_and_reports_stage_name(spark, tmp_path):
    with pytest.raises(StageError) as exc_info:
        FleetJob(spark, str(tmp_path / "absent"), str(tmp_path / "out")).run_all()
    assert exc_info.value.stage == "ingest"
    assert not (tmp_path / "out").exists()


def test_refresh_propagates_corrected_log_to_scores_and_reports(warehouse, tmp_path):
    def run_with_log(command: list[str], temperature: int) -> int:
        log_csv = f"locoid,devicetime,faultnum,xtempmotor1_1\n1,{at(0)},0,{temperature}"
        input_dir = write_logs(tmp_path / str(temperature), {"a.csv": log_csv})
        return main([*command, "--input", input_dir, "--output", warehouse.path])

    refresh_command = ["refresh", "--name", "recalibrated"]
    assert run_with_log(refresh_command, 70) == 1
    assert not Path(warehouse.path).exists()
    assert run_with_log(["run", "--temp-motor-max", "100"], 110) == 0
    assert run_with_log(refresh_command, 70) == 0
    changes_df = warehouse.table("alarm_changes/recalibrated").read()
    assert collect_sorted_tuples(changes_df) == [(1, at(0), "HIGH_TEMP", "", "cleared")]
    reports = derived_tables.read_reports(warehouse)
    assert collect_sorted_tuples(reports["temp_distribution"], "max_temp") == [(70,)]


def test_stream_command_resumes_from_checkpoint(spark, finished, tmp_path):
    command = [
        "stream",
        "outliers",
        "--input",
        str(tmp_path),
        "--output",
        finished.output_folder,
    ]
    for minute in (0, 1):
        make_raw_df(spark, [sample(minute)]).write.parquet(str(tmp_path / str(minute)))
        assert main(command) == 0
    scored_df = MadScoreStream(
        spark, f"{finished.output_folder}/streams/outliers"
    ).read()
    assert column(scored_df, "ts") == [at(0), at(1)]


def test_pipeline_scores_match_direct_operator_output(spark, fleet_dir):
    samples_df = from_arrow(spark, run_sql(logs.INGEST_CSV_FOLDER_SQL, fleet_dir))
    stored_df = jobs.run_all_stages(spark, fleet_dir)
    assert_same_rows(
        stored_df,
        scoring.detect_anomalies(build_features(samples_df))[stored_df.columns],
    )


@pytest.mark.parametrize(
    ("choice", "figures"),
    [
        ({}, (5, 5, 15, 0)),
        ({"units": []}, (7, 7, 21, 1)),
        ({"units": [7], "threshold": 4}, (1, 7, 3, 0)),
        (
            {"units": [7, 1], "start": date(2024, 4, 2), "end": date(2024, 4, 3)},
            (2, 7, 4, 1),
        ),
        ({"units": [7], "start": date(2024, 4, 3), "threshold": 0}, (1, 7, 3, 3)),
        ({"start": date(2024, 4, 3), "end": date(2024, 4, 1)}, (0, None, 0, 0)),
    ],
)
def test_dashboard_applies_filters(finished, choice, figures):
    row = headline_metrics(
        dashboard_tables(finished.warehouse.scored().read(), **choice)
    ).first()
    assert (row.min_date, row.max_date) == (date(2024, 4, 1), date(2024, 4, 3))
    assert (row.units_reporting, row.last_unit, row.minutes, row.anomalies) == figures


def test_dashboard_pages_are_written_for_selected_units(finished):
    options = [
        "--output",
        finished.output_folder,
        "--units",
        "7",
        "1",
        "--threshold",
        "0",
    ]
    assert main(["dashboard", *options]) == 0

    def read_page(name: str):
        return finished.warehouse.table(f"dashboard/{name}").read()

    assert column(read_page("timeline/readings"), "temp_motor1_1_mean") == [70, 70, 130]
    assert collect_sorted_tuples(read_page("overview/top_units")) == [
        (1, 7, 1),
        (2, 1, 0),
    ]
    assert collect_sorted_tuples(read_page("anomalies/types")) == [
        (1, "HIGH_TEMP", 1),
        (2, "TEMP_SPIKE", 1),
    ]
    assert collect_sorted_tuples(read_page("map/positions")) == []


def test_dashboard_fails_when_scored_table_is_missing(warehouse):
    with pytest.raises(MissingTableError, match="scored"):
        dashboard_tables(warehouse.scored().read())
    assert main(["dashboard", "--output", warehouse.path]) == 1


@pytest.mark.parametrize(
    ("query", "widths"),
    [
        (descriptive_reports, {"features": 58}),
        (dashboard.dashboard_default_view, {"scored": 65}),
        (jobs.rescore_after_resend, {"features": 58, "scored": 65}),
    ],
)
def test_jobs_write_tables_with_all_columns(
    spark, awkward_dir, warehouse, monkeypatch, query, widths
):
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    query(spark, awkward_dir)
    for table_name, column_count in widths.items():
        assert (
            len(getattr(warehouse, table_name)().read().drop("date").columns)
            == column_count
        )
    if query is jobs.rescore_after_resend:
        assert set(CHANNELS) <= set(warehouse.samples().read().columns)


def test_score_command_applies_custom_limits_to_parquet_input(spark, tmp_path):
    features_path, scored_path, reports_path = (
        str(tmp_path / name) for name in ("in [1]", "out", "reports")
    )
    command = [
        "score",
        "--features",
        features_path,
        "--output",
        scored_path,
        "--battery-min",
        "95",
    ]
    assert main(command) == 1
    assert not Path(scored_path).exists()

    features_df = make_feature_df(spark, series("xu_battery", [94.0, 95.0]))
    features_df = features_df.fillna(NAN, ["temp_motor1_1_max", "current_u_std"])
    features_df.select(*reversed(features_df.columns)).write.parquet(features_path)
    input_files = data_files(features_path)
    assert main([*command, "--output", str(tmp_path)]) == 1
    assert main([*command, "--reports", reports_path]) == 0

    assert len(spark.read.parquet(scored_path).columns) == 65
    assert column(spark.read.parquet(scored_path), "anomaly_types") == [
        "LOW_BATTERY",
        "",
    ]
    assert {path.name for path in Path(reports_path).iterdir()} == set(
        derived_tables.REPORT_NAMES
    )
    assert data_files(features_path) == input_files


def test_custom_settings_apply_to_all_detection_layers(spark, fleet_dir):
    scored = jobs.score_given_feature_table(spark, fleet_dir).toArrow()
    ctes = SCORED_SQL.replace("z_score > 3.5", "z_score > 3")
    for default_limit, custom_limit in {120: 110, 5: 8, 50: 40, 90: 95, 20: 25}.items():
        ctes = ctes.replace(f"1, {default_limit})", f"1, {custom_limit})")
    statement = f"WITH {ctes} SELECT locoid, ts, anomaly_rule, anomaly_mad FROM scored"
    expected_flags = run_sql(statement, fleet_dir)
    assert_same_rows(scored.select(range(4)), expected_flags)

    flag_counts_sql = (
        "SELECT locoid, count(*) AS n FROM scored WHERE anomaly_ml = 1 GROUP BY 1"
    )
    two_percent_counts_sql = f"""WITH {ctes} SELECT locoid, ceil((count(*) - 1) / 50)::BIGINT AS n
        FROM minutes WHERE pct_moving > 0.5 GROUP BY 1 HAVING count(*) > 50"""
    assert_same_rows(
        run_sql(flag_counts_sql, scored=scored),
        run_sql(two_percent_counts_sql, fleet_dir),
    )
