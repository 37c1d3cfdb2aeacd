"""Writes enforce task and codegen size limits, even in a session with default Spark config."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from axlewatch.plans import ingest
from axlewatch.sources.csv_logs import LogFolder, materialize_lines
from axlewatch.sources.log_lines import read_folder_lines
from axlewatch.sources.write_limits import write_limits
from axlewatch.streaming.buckets import FeatureStream
from axlewatch.streaming.job import read_sample_stream
from axlewatch.streaming.log_watch import LogIngestStream
from axlewatch.streaming.replay import replay_samples
from axlewatch.streaming.routing import LateSampleRouter
from tests.builders import (
    START_TIME,
    make_clean_df,
    make_raw_df,
    sample,
    collect_sorted_tuples,
    write_logs,
)
from tests.stops import Stop

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def plain(spark):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, 65535)
    yield spark
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, original_limit)


def test_compaction_applies_codegen_method_limit(plain, warehouse, monkeypatch):
    store = warehouse.samples()
    observed_limits = set()
    original_parquet = DataFrameWriter.parquet
    for name in "ab":
        store.merge(make_clean_df(plain, [sample(0, source_file=name)]))

    def parquet_spy(writer, path, *args, **kwargs):
        if "date=" not in path:
            observed_limits.add(plain.conf.get(HUGE_METHOD_LIMIT_KEY))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    store.compact()
    assert observed_limits == {"2500"}
    assert collect_sorted_tuples(store.files_by_date(), "files") == [(1,)]


def test_config_is_restored_when_last_writer_exits_even_on_failure(plain):
    with pytest.raises(Stop), write_limits(plain):
        with write_limits(plain):
            pass
        assert plain.conf.get(HUGE_METHOD_LIMIT_KEY) == "2500"
        raise Stop
    assert plain.conf.get(HUGE_METHOD_LIMIT_KEY) == "65535"


def test_lower_limit_set_by_caller_is_preserved(plain):
    plain.conf.set(HUGE_METHOD_LIMIT_KEY, 500)
    with write_limits(plain):
        assert plain.conf.get(HUGE_METHOD_LIMIT_KEY) == "500"


def test_log_stream_packs_small_files_into_few_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = []
    folder = write_logs(
        tmp_path / "drop", {f"{n}.csv": "locoid" for n in range(100 * parallelism)}
    )
    monkeypatch.setattr(
        LogIngestStream,
        "process",
        lambda job, batch_df, batch_id: partition_counts.append(
            batch_df.rdd.getNumPartitions()
        ),
    )
    LogIngestStream(LogFolder(spark, folder), warehouse).watch().awaitTermination()
    assert 0 < max(partition_counts) <= 2 * parallelism + 1


def test_folder_scan_packs_small_files_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    folder = write_logs(
        tmp_path, {f"{n}.csv": "locoid" for n in range(100 * parallelism)}
    )
    lines_df = materialize_lines(
        read_folder_lines(LogFolder(spark, folder).folder())
    ).filter("line IS NOT NULL")
    assert lines_df.count() == 100 * parallelism
    assert lines_df.select("_metadata.file_name").distinct().count() <= 2 * parallelism


def test_validation_applies_codegen_method_limit(plain, tmp_path, monkeypatch):
    observed_limits = {}
    original_staged = ingest.staged

    def staged_spy(df, label):
        observed_limits[label] = plain.conf.get(HUGE_METHOD_LIMIT_KEY)
        return original_staged(df, label)

    monkeypatch.setattr(ingest, "staged", staged_spy)
    folder = write_logs(
        tmp_path, {"a.csv": "locoid,devicetime,faultnum\n1,2024-04-01 10:00:00,0"}
    )
    assert ingest.validate_delivery(LogFolder(plain, folder).read()).files_accepted == 1
    assert observed_limits == {"records": "2500", "summary": "2500"}


def test_router_splits_large_file_into_bounded_partitions(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    timestamps = [START_TIME] * 40
    partition_counts = []
    input_dir.mkdir()
    input_table = pa.table(
        {
            "devicetime": timestamps,
            "received_at": timestamps,
            "remark": [" " * 2**20] * 40,
        }
    )
    pq.write_table(
        input_table,
        input_dir / "a.parquet",
        1,
        compression="none",
        use_dictionary=False,
    )
    monkeypatch.setattr(
        LateSampleRouter,
        "process",
        lambda _, batch_df, __: partition_counts.append(
            batch_df.rdd.getNumPartitions()
        ),
    )
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.minPartitionNum", 1)
    router = LateSampleRouter(isolated_session, str(tmp_path / "routes"))
    router.start(
        read_sample_stream(isolated_session, str(input_dir))
    ).awaitTermination()
    assert partition_counts == [2]


def test_write_limits_apply_to_job_and_micro_batch_sessions(
    plain, tmp_path, monkeypatch
):
    observed_limits = set()
    original_process = FeatureStream.process

    def process_spy(job, batch_df, batch_id):
        observed_limits.update(
            session.conf.get(HUGE_METHOD_LIMIT_KEY)
            for session in (job.spark, batch_df.sparkSession)
        )
        original_process(job, batch_df, batch_id)

    monkeypatch.setattr(FeatureStream, "process", process_spy)
    features_df = replay_samples(
        make_raw_df(plain, [sample(0)]), FeatureStream(plain, str(tmp_path)), 1
    )
    assert collect_sorted_tuples(features_df, "sample_count") == [(1,)]
    assert observed_limits == {"2500"}
    assert plain.conf.get(HUGE_METHOD_LIMIT_KEY) == "65535"
