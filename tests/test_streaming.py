"""Streaming output must not depend on batch boundaries, arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import floor, rand

from axlewatch.functions.clock import add_minutes, timestamp_literal
from axlewatch.plans.ingest import ingest
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs, streams
from axlewatch.sources.csv_logs import LogFolder
from axlewatch.streaming.alerts import RuleAlertStream
from axlewatch.streaming.buckets import FaultWindowStream, FeatureStream, MadScoreStream
from axlewatch.streaming.job import StreamJob
from axlewatch.streaming.log_watch import LogIngestStream
from axlewatch.streaming.overheating import OverheatFaultStream
from axlewatch.streaming.positions import PositionStream
from axlewatch.streaming.replay import replay_samples
from axlewatch.streaming.routing import LateSampleRouter
from axlewatch.streaming.sessions import SessionStream
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    data_files,
    make_feature_df,
    make_raw_df,
    sample,
    series,
    override_split_size,
    collect_sorted_tuples,
    write_logs,
)
from tests.comparison import assert_same_rows, run_sql
from tests.stops import inject_failure

MINUTES_TO_MIDNIGHT = 14 * 60


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that streams rows through a job and returns its sorted output rows.

    With ``fail_before_commit``, the job fails after writing its output but before Spark commits
    the batch, so the restarted query has to reprocess the same batch.
    """
    input_dir = str(tmp_path / "inbox")

    def run_job(
        job: StreamJob, rows: list[dict], fail_before_commit: bool = False
    ) -> list[tuple]:
        input_df = make_raw_df(spark, rows)
        input_df.write.parquet(input_dir, mode="append")
        stream_df = spark.readStream.schema(input_df.schema).parquet(input_dir)
        if fail_before_commit:
            with inject_failure(type(job), "process", after=True):
                with pytest.raises(StreamingQueryException, match="Stop"):
                    job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()
        return collect_sorted_tuples(job.read())

    return run_job


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(RuleAlertStream, streams.STREAM_RULE_ALERTS_SQL, id="alerts"),
        pytest.param(
            FaultWindowStream, streams.STREAM_SLIDING_FAULT_COUNTS_SQL, id="windows"
        ),
        pytest.param(
            SessionStream, streams.STREAM_REPORTING_SESSIONS_SQL, id="sessions"
        ),
        pytest.param(
            OverheatFaultStream, streams.STREAM_OVERHEAT_FAULT_PAIRS_SQL, id="pairs"
        ),
    ],
)
def test_out_of_order_replay_matches_reference_sql(
    spark, folder, fleet_dir, job_type, statement
):
    random_arrival = add_minutes(
        timestamp_literal(at(0)), floor(rand(1) * 30) * MINUTES_PER_DAY
    )
    out_of_order_df = inputs.table(spark, fleet_dir, "telemetry").withColumn(
        "received_at", random_arrival
    )
    result_df = replay_samples(out_of_order_df, job_type(spark, folder), deliveries=4)
    assert_same_rows(result_df, run_sql(statement, fleet_dir))


def test_late_samples_update_minute_features(spark, folder, deliver):
    job = FeatureStream(spark, folder)
    early_rows = [
        sample(0, xuprim_1=100.0, odometerk=5.0),
        sample(9 * MINUTES_PER_DAY, gpsspeed=9.0),
    ]
    late_rows = [
        sample(0.5, xuprim_1=300.0, odometerk=6.0, xenergkwh_plus=1.0, faultnum=3)
    ] * 2
    assert deliver(job, [sample(None)]) == []
    deliver(job, early_rows)
    deliver(job, late_rows, fail_before_commit=True)
    assert_same_rows(
        job.read(),
        make_feature_df(spark, early_rows + late_rows).drop("temp_motor1_1_rate"),
    )


def test_stddev_stays_accurate_across_incremental_updates(spark, folder, deliver):
    job = RuleAlertStream(spark, folder)
    for currents in ([None], [1e6, 1e6 + 100], [None], [1e6 + 200]):
        alerts = deliver(job, [sample(0, xuprim_1=current) for current in currents])
    assert alerts == [(1, at(0), "CURRENT_UNSTABLE", 100)]


def test_late_samples_update_and_retract_alerts_on_later_dates(spark, folder, deliver):
    job = RuleAlertStream(spark, folder)
    rows = [
        sample(0, xtempmotor1_1=60.0),
        sample(5 * MINUTES_PER_DAY, xtempmotor1_1=80.0),
    ]
    assert deliver(job, rows) == [(1, at(5 * MINUTES_PER_DAY), "TEMP_SPIKE", 20)]
    assert deliver(job, [sample(0, xtempmotor1_1=80.0)]) == [
        (1, at(5 * MINUTES_PER_DAY), "TEMP_SPIKE", 10)
    ]
    assert (
        deliver(
            job,
            [sample(2 * MINUTES_PER_DAY, xtempmotor1_1=75.0)],
            fail_before_commit=True,
        )
        == []
    )


def test_late_sample_preserves_alerts_for_other_units_and_dates(spark, folder, deliver):
    job = RuleAlertStream(spark, folder)
    low_battery_rows = [
        sample(day * MINUTES_PER_DAY, locoid=unit, xu_battery=80.0)
        for unit in (1, 2)
        for day in range(3)
    ]
    alerts_before = deliver(job, low_battery_rows)
    alerts_after = deliver(job, [sample(0, xu_battery=70.0)], fail_before_commit=True)
    assert alerts_after == [(1, at(0), "LOW_BATTERY", 70), *alerts_before[1:]]


@pytest.mark.parametrize("job_type", [RuleAlertStream, SessionStream])
def test_late_sample_writes_only_to_its_date_partition(
    folder, spark, deliver, job_type
):
    job = job_type(spark, folder)
    daily_rows = [
        sample(day * MINUTES_PER_DAY, locoid=unit, xu_battery=80.0)
        for unit in (1, 2)
        for day in range(20)
    ]
    deliver(job, daily_rows)
    files_before = data_files(folder)
    assert len(deliver(job, [sample(60, xu_battery=70.0)])) == len(daily_rows) + 1

    files_after = data_files(folder)
    assert {path.parent.name for path in files_before ^ files_after} == {
        f"date={at(0).date()}"
    }
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before) <= 4
    )


def test_streamed_samples_do_not_change_mad_baselines(spark, folder, deliver):
    job = MadScoreStream(spark, folder)
    job.learn(make_feature_df(spark, series("xuprim_1", range(11))))
    deliver(
        job,
        [
            sample(MINUTES_PER_DAY, xuprim_1=5.0),
            sample(MINUTES_PER_DAY, locoid=2, xuprim_1=999.0),
        ],
    )
    assert deliver(
        job, [sample(MINUTES_PER_DAY, xuprim_1=105.0)], fail_before_commit=True
    ) == [
        (1, at(MINUTES_PER_DAY), None, pytest.approx(50 / 3 / 1.4826), None, 1),
        (2, at(MINUTES_PER_DAY), None, None, None, 0),
    ]


def test_late_fault_windows_include_previously_received_samples(spark, folder, deliver):
    job = FaultWindowStream(spark, folder)
    assert (
        deliver(
            job, [sample(MINUTES_TO_MIDNIGHT - 10), sample(MINUTES_TO_MIDNIGHT + 15)]
        )
        == []
    )
    assert deliver(
        job, [sample(MINUTES_TO_MIDNIGHT, faultnum=4)], fail_before_commit=True
    ) == [
        (1, at(MINUTES_TO_MIDNIGHT - 10), 2, 1, 0.5, 4),
        (1, at(MINUTES_TO_MIDNIGHT - 5), 1, 1, 1.0, 4),
        (1, at(MINUTES_TO_MIDNIGHT), 1, 1, 1.0, 4),
    ]


def test_compaction_leaves_one_stored_row_per_bucket(
    spark, folder, deliver, monkeypatch
):
    monkeypatch.setattr("axlewatch.streaming.running_totals.BATCHES_PER_COMPACTION", 2)
    job = FaultWindowStream(spark, folder, length_minutes=5)
    fault_rows = [sample(0, faultnum=4)]
    deliver(job, fault_rows)
    deliver(job, fault_rows, fail_before_commit=True)
    assert spark.read.parquet(f"{folder}/table").count() == 1
    assert deliver(job, fault_rows) == [(1, at(0), 3, 3, 1.0, 4)]


def test_late_gps_fix_does_not_overwrite_newer_position(spark, folder, deliver):
    job = PositionStream(spark, folder)
    gps_fix = {"latitude": 20.0, "longitude": 78.0}
    other_unit_rows = [sample(0, locoid=unit, **gps_fix) for unit in range(2, 30)]
    deliver(job, [sample(5, **gps_fix), sample(0, locoid=99), *other_unit_rows])
    late_rows = [
        sample(1, latitude=30.0, longitude=80.0),
        sample(9, latitude=0.0, longitude=0.0),
    ]
    first_position, *other_positions = deliver(job, late_rows, fail_before_commit=True)
    assert first_position == (1, at(5), 20, 78, at(9), 3)
    assert len(other_positions) == len(other_unit_rows)


def test_late_sample_merges_sessions_across_midnight(spark, folder, deliver):
    job = SessionStream(spark, folder)
    assert (
        len(
            deliver(
                job,
                [sample(MINUTES_TO_MIDNIGHT + offset) for offset in (-10, 10, 20.01)],
            )
        )
        == 3
    )
    assert deliver(
        job,
        [sample(MINUTES_TO_MIDNIGHT, gpsspeed=6.0, faultnum=1)],
        fail_before_commit=True,
    ) == [
        (1, at(MINUTES_TO_MIDNIGHT - 10), at(MINUTES_TO_MIDNIGHT + 10), 3, 1, 1),
        (1, at(MINUTES_TO_MIDNIGHT + 20.01), at(MINUTES_TO_MIDNIGHT + 20.01), 1, 0, 0),
    ]


def test_overheat_fault_pairs_are_emitted_once_in_either_arrival_order(
    spark, folder, deliver
):
    job = OverheatFaultStream(spark, folder)
    overheat_row = sample(MINUTES_TO_MIDNIGHT - 4, xtempmotor1_1=121.0)
    assert (
        deliver(
            job, [sample(MINUTES_TO_MIDNIGHT + lag, faultnum=7) for lag in (-5, 6, 7)]
        )
        == []
    )
    assert deliver(job, [overheat_row, overheat_row], fail_before_commit=True) == [
        (1, at(MINUTES_TO_MIDNIGHT - 4), at(MINUTES_TO_MIDNIGHT + 6), 7, 10)
    ]
    assert deliver(
        job,
        [
            sample(MINUTES_TO_MIDNIGHT + 1, faultnum=8),
            sample(MINUTES_TO_MIDNIGHT + 6, faultnum=7),
        ],
    ) == [
        (1, at(MINUTES_TO_MIDNIGHT - 4), at(MINUTES_TO_MIDNIGHT + 1), 8, 5),
        (1, at(MINUTES_TO_MIDNIGHT - 4), at(MINUTES_TO_MIDNIGHT + 6), 7, 10),
    ]


def test_each_sample_is_written_to_exactly_one_route(spark, folder, deliver):
    job = LateSampleRouter(spark, folder)
    deliver(job, [sample(0, received_at=at(lag)) for lag in (-1, MINUTES_PER_DAY)])
    deliver(
        job,
        [sample(0, received_at=at(MINUTES_PER_DAY + 0.001)), sample(None)],
        fail_before_commit=True,
    )
    for route, expected_count in {"on_time": 2, "late": 1, "no_time": 1}.items():
        assert (
            spark.read.parquet(f"{folder}/routes/route={route}").count()
            == expected_count
        )


def test_log_stream_ingests_each_file_exactly_once(spark, warehouse, tmp_path):
    def make_log(row_count: int) -> str:
        return "locoid,devicetime,faultnum\n" + "1,2024-04-01 10:00:00,0\n" * row_count

    # The malformed log is synthetic test data.
    landing_dir = write_logs(
        tmp_path / "drop", {"a.csv": make_log(1), "damaged.csv": make_log(1) + "x,,0"}
    )
    job = LogIngestStream(LogFolder(spark, landing_dir), warehouse)
    job.watch(files_per_batch=1).awaitTermination()
    new_logs = {
        "large [1].csv": make_log(50),
        "old/b.csv": make_log(1),
        "empty.csv": "",
        "_c.csv": make_log(2),
    }
    write_logs(
        tmp_path / "drop", new_logs | {"mark.csv": b"\xef\xbb\xbf", "tiny.csv": "a,b"}
    )
    with inject_failure(LogIngestStream, "process", after=True), pytest.raises(
        StreamingQueryException
    ):
        job.watch().awaitTermination()
    for _ in range(2):
        with override_split_size(spark, 500):
            job.watch().awaitTermination()

    row_counts_by_log = collect_sorted_tuples(job.read().groupBy("source_file").count())
    assert row_counts_by_log == [("_c", 2), ("a", 1), ("large [1]", 50)]
    assert collect_sorted_tuples(job.files(), "file_path", "ok") == [
        ("_c.csv", True),
        ("a.csv", True),
        ("damaged.csv", False),
        ("empty.csv", False),
        ("large [1].csv", True),
        ("mark.csv", False),
        ("tiny.csv", False),
    ]
    assert ("damaged.csv", "x,,0") in collect_sorted_tuples(
        job.rejected_lines(), "file_path", "line"
    )


def test_short_streaming_runs_compact_store_and_match_batch_ingest(
    spark, warehouse, tmp_path
):
    header = "locoid,devicetime,faultnum,crew,door,load,notch"
    values_by_file = {
        "a 10:15.csv": "007,1.0,2.50,+1",
        "b.csv": "K12,5,3,7",
        "_c.csv": "1,0,full,0",
    }
    log_folder = LogFolder(spark, write_logs(tmp_path / "drop", {}))
    for name, extra_values in values_by_file.items():
        job = LogIngestStream(log_folder, warehouse, spare_files=2)
        write_logs(
            tmp_path / "drop",
            {name: f"{header},{name[:2]}\n1,{at(0)},0,{extra_values}"},
        )
        job.watch().awaitTermination()

    batch_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    ingest(log_folder.read(), batch_warehouse)
    assert_same_rows(job.read(), batch_warehouse.samples().read())
    assert collect_sorted_tuples(job.read(), "crew", "door", "load", "notch")[0] == (
        "007",
        1.0,
        "2.50",
        1,
    )
    assert collect_sorted_tuples(warehouse.samples().files_by_date(), "files") == [(1,)]
