"""Tests for stored tables, the sample store and scratch space."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from axlewatch.plans.ingest import ingest, read_file_load_history
from axlewatch.queries import logs
from axlewatch.sources import scratch
from axlewatch.sources.csv_logs import LogFolder
from axlewatch.sources.files import Folder
from axlewatch.sources.sample_store import SampleStore
from axlewatch.sources.tables import MissingTableError, StoredTable
from tests.builders import (
    MINUTES_PER_DAY,
    make_clean_df,
    data_files,
    sample,
    collect_sorted_tuples,
    write_logs,
)
from tests.comparison import assert_same_rows, run_sql
from tests.stops import Stop, inject_failure

FIRST, SECOND = date(2024, 4, 1), date(2024, 4, 2)


def stored(store: SampleStore) -> list[tuple]:
    return collect_sorted_tuples(store.read(), "source_file", "date", "xu_battery")


@pytest.fixture
def two_logs(spark):
    """Return samples from two logs that each span two dates and contain a duplicate row."""
    return make_clean_df(
        spark,
        [
            sample(offset, source_file=name, xu_battery=1.0)
            for name in "ab"
            for offset in (0, 0, MINUTES_PER_DAY)
        ],
    )


@pytest.fixture
def correction(spark):
    """Return samples from a new log and from an updated log ``a`` that omits its second date."""
    return make_clean_df(
        spark, [sample(1, source_file=name, xu_battery=2.0) for name in "aA"]
    )


CORRECTED_ROWS = [
    ("A", FIRST, 2.0),
    ("a", FIRST, 2.0),
    ("a", SECOND, 1.0),
    ("b", FIRST, 1.0),
    ("b", FIRST, 1.0),
    ("b", SECOND, 1.0),
]


def test_resent_log_replaces_only_dates_it_contains(warehouse, two_logs, correction):
    store = warehouse.samples()
    store.merge(two_logs)
    for _ in range(2):
        store.merge(correction)
        assert stored(store) == CORRECTED_ROWS


@pytest.mark.parametrize("named_lots", [0, 10])
def test_resent_log_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch, named_lots
):
    monkeypatch.setattr("axlewatch.sources.sample_store._MAX_NAMED_LOTS", named_lots)
    store = SampleStore(spark, str(tmp_path), rows_per_lot=5)
    store.merge(
        make_clean_df(spark, [sample(0, source_file=str(i)) for i in range(40)])
    )
    files_before = data_files(str(tmp_path))
    store.merge(
        make_clean_df(spark, [sample(1, source_file=name) for name in ("7", "new")])
    )
    assert len(files_before) > 4
    assert len(files_before - data_files(str(tmp_path))) == 1
    assert store.read().count() == 41


def test_date_skew_does_not_fragment_small_partitions(spark, tmp_path):
    rows = [
        sample(0 if i < 40 else MINUTES_PER_DAY, source_file=str(i)) for i in range(45)
    ]
    SampleStore(spark, str(tmp_path), rows_per_lot=5).merge(make_clean_df(spark, rows))
    assert len(data_files(f"{tmp_path}/date={FIRST}")) > 4
    assert len(data_files(f"{tmp_path}/date={SECOND}")) == 1


def test_merge_interrupted_during_partition_swap_loses_no_data(
    warehouse, two_logs, correction
):
    store = warehouse.samples()
    store.merge(two_logs)
    with inject_failure(StoredTable, "overwrite_partitions"), pytest.raises(Stop):
        store.merge(correction)
    # Simulate Spark failing between dropping a partition and moving its replacement into place.
    for path in data_files(f"{warehouse.path}/samples/date={FIRST}"):
        path.unlink()
    with pytest.raises(MissingTableError):
        store.read()
    store.merge(correction)
    assert stored(store) == CORRECTED_ROWS


def test_merge_writes_retained_samples_once(
    warehouse, two_logs, correction, monkeypatch
):
    store = warehouse.samples()
    written_rows = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_rows.extend(
            collect_sorted_tuples(writer._df.filter("source_file = 'b'"), "date")
        )
        original_parquet(writer, *args, **kwargs)

    store.merge(two_logs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    store.merge(correction)
    assert written_rows == [(FIRST,), (FIRST,)]
    assert stored(store) == CORRECTED_ROWS
    assert not data_files(f"{warehouse.path}/samples/_pending")


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_merge_interrupted_during_file_moves_recovers_each_sample_once(
    warehouse, two_logs, moves
):
    store = warehouse.samples()
    store.merge(two_logs)
    resent_df = two_logs.filter("source_file = 'a'").withColumn(
        "xu_battery", expr("FLOAT(2)")
    )
    # The first two moves put the swap's marker files in place.
    with inject_failure(Folder, "move", call=2 + moves, after=moves > 0), pytest.raises(
        Stop
    ):
        store.merge(resent_df)
    assert (
        len(list(Path(warehouse.path).glob("samples/_pending/*/*/*/*/*.parquet")))
        == 2 - moves
    )
    with pytest.raises(MissingTableError):
        store.read()
    store.recover()
    days = [FIRST, FIRST, SECOND]
    assert stored(store) == [("a", day, 2.0) for day in days] + [
        ("b", day, 1.0) for day in days
    ]


def test_retained_samples_remain_readable_after_resent_log_widens_schema(
    warehouse, two_logs
):
    store = warehouse.samples()
    first_day_df = two_logs.filter(col("date") == FIRST)
    store.merge(first_day_df.withColumn("door", expr("TINYINT(1)")))
    evolved_cols = {"door": lit("ajar"), "notch": expr("BIGINT(5)")}
    store.merge(first_day_df.filter("source_file = 'a'").withColumns(evolved_cols))
    expected = [("a", "ajar", 5)] * 2 + [("b", "1", None)] * 2
    assert (
        collect_sorted_tuples(store.read(), "source_file", "door", "notch") == expected
    )


def test_store_is_plain_zstd_parquet_partitioned_by_date(spark, warehouse, two_logs):
    warehouse.samples().merge(two_logs)
    store_path = Path(warehouse.path, "samples")
    assert {path.name for path in store_path.glob("date=*")} == {
        f"date={FIRST}",
        f"date={SECOND}",
    }
    for path in data_files(str(store_path)):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
    assert spark.read.parquet(str(store_path)).count() == 6


def test_undeclared_column_types_widen_across_deliveries(spark, warehouse, tmp_path):
    def ingest_log(name: str, extra_columns: str, extra_values: str) -> None:
        csv_text = f"locoid,devicetime,faultnum,{extra_columns}\n1,2024-04-01 10:00:00,0,{extra_values}"
        folder = write_logs(tmp_path / name, {f"{name}.csv": csv_text})
        ingest(LogFolder(spark, folder).read(), warehouse)

    ingest_log("a", "door,notch,date", "1.0,5,today")
    assert dict(warehouse.samples().read().dtypes)["door"] == "tinyint"
    ingest_log("b", "door,notch,cab_°C", "ajar,1,21.5")
    samples_df = warehouse.samples().read()
    assert collect_sorted_tuples(
        samples_df, "source_file", "door", "notch", "cab_°c", "date_"
    ) == [
        ("a", "1.0", 5, None, "today"),
        ("b", "ajar", 1, 21.5, None),
    ]


def test_header_with_thousands_of_columns_does_not_fail_ingestion(
    spark, warehouse, tmp_path
):
    header = "locoid,devicetime,faultnum"
    record = "1,2024-04-01 10:00:00,0"
    extra_columns = ",".join(f"extra_{i}" for i in range(5_001))
    files = {
        "good.csv": f"{header}\n{record}",
        "wide.csv": f"{header},{extra_columns}\n{record},1",
    }
    delivery = ingest(LogFolder(spark, write_logs(tmp_path, files)).read(), warehouse)
    assert delivery.files_accepted == 2
    samples_df = warehouse.samples().read()
    assert collect_sorted_tuples(
        samples_df, "source_file", "extra_0", "extra_5000"
    ) == [
        ("good", None, None),
        ("wide", 1, None),
    ]


def test_load_history_and_quarantine_persist_across_deliveries(
    spark, warehouse, tmp_path
):
    def make_log(*days: int | str) -> str:
        records = (f"1,2024-04-0{day} 10:00:00,0" for day in days)
        return "\n".join(["locoid,devicetime,faultnum", *records])

    def ingest_delivery(name: str, files: dict[str, str]) -> None:
        ingest(
            LogFolder(spark, write_logs(tmp_path / name, files)).read(), warehouse, name
        )

    # Days "x" and "y" produce invalid timestamps so that their logs are rejected.
    ingest_delivery(
        "one",
        {
            "a.csv": make_log(1, 2),
            "b.csv": make_log("x"),
            "c.csv": make_log("x"),
            "d.csv": make_log(1),
        },
    )
    second_delivery = {
        "a.csv": make_log(1, 1),
        "c.csv": make_log(1),
        "d.csv": make_log("y", "y"),
        "e.csv": make_log(),
    }
    with inject_failure(StoredTable, "replace"), pytest.raises(Stop):
        ingest_delivery("two", second_delivery)
    for _ in range(2):
        ingest_delivery("two", second_delivery)
    assert collect_sorted_tuples(read_file_load_history(warehouse)) == [
        ("a.csv", 2, "loaded", 3, 1, 0),
        ("b.csv", 1, "rejected", 0, 0, 1),
        ("c.csv", 2, "repaired", 1, 0, 0),
        ("d.csv", 2, "stale", 1, 1, 2),
        ("e.csv", 1, "loaded", 0, 0, 0),
    ]
    ingest_delivery("three", {"b.csv": make_log(3)})
    assert collect_sorted_tuples(
        warehouse.ledger().quarantine(), "file_path", "line_no"
    ) == [
        ("d.csv", 2),
        ("d.csv", 3),
    ]


def test_modified_log_in_same_folder_counts_as_new_delivery(spark, warehouse, tmp_path):
    for voltage, expected_deliveries in [(110, 1), (110, 1), (111, 2)]:
        csv_text = (
            f"locoid,devicetime,faultnum,xu_battery\n1,2024-04-01 10:00:00,0,{voltage}"
        )
        log_folder = LogFolder(
            spark, write_logs(tmp_path / "drop", {"a.csv": csv_text})
        )
        ingest(log_folder.read(), warehouse, "drop")
        assert collect_sorted_tuples(
            read_file_load_history(warehouse), "deliveries"
        ) == [(expected_deliveries,)]


def test_compaction_preserves_rows_and_recovers_from_failure(
    spark, warehouse, two_logs, correction
):
    store = warehouse.samples()
    store_path = f"{warehouse.path}/samples"
    for condition in ("source_file = 'a'", "source_file = 'b'"):
        store.merge(two_logs.filter(condition).filter(col("date") == FIRST))
    store.merge(two_logs.filter(col("date") == SECOND))
    expected = store.read().toArrow()
    already_compact_files = data_files(f"{store_path}/date={SECOND}")

    # Fail after the partition's old files are deleted but before the new ones are written.
    with inject_failure(StoredTable, "_save"), pytest.raises(Stop):
        store.compact()
    store.compact()
    assert_same_rows(store.read(), expected)
    assert collect_sorted_tuples(store.files_by_date(), "date", "files") == [
        (FIRST, 1),
        (SECOND, 1),
    ]

    files_before = data_files(store_path)
    store.compact()
    assert already_compact_files < files_before == data_files(store_path)
    store.merge(correction)
    assert stored(store) == CORRECTED_ROWS


def test_compaction_splits_large_log_into_target_size_files(spark, warehouse):
    store = warehouse.samples()
    store.merge(
        make_clean_df(spark, [sample(n / 50, xu_battery=n**0.5) for n in range(30_000)])
    )
    small_log_rows = [sample(0, source_file=str(i)) for i in range(60)]
    SampleStore(spark, f"{warehouse.path}/samples", rows_per_lot=1).merge(
        make_clean_df(spark, small_log_rows)
    )
    store.compact(target_bytes=60_000)
    ((_, file_count, total_bytes),) = store.files_by_date().collect()
    assert 1 < file_count <= 1 + total_bytes / 30_000
    assert store.read().count() == 30_060


def test_compacted_store_matches_ingested_data(spark, fleet_dir):
    compaction_summary = logs.compact_sample_store(spark, fleet_dir).toArrow()
    expected_sql = f"""SELECT date, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
        count(DISTINCT locoid) AS units,
        min(devicetime) AS first_time, max(devicetime) AS last_time,
        avg(xtempmotor1_1) AS avg_temp FROM ({logs.INGEST_CSV_FOLDER_SQL}) GROUP BY date"""
    assert_same_rows(
        compaction_summary.select(range(7)), run_sql(expected_sql, fleet_dir)
    )
    assert set(compaction_summary["files_after"].to_pylist()) == {1}


def test_ingesting_folder_without_logs_writes_nothing(spark, warehouse, tmp_path):
    folder = write_logs(tmp_path / "in", {"a.txt": "x"})
    delivery = ingest(LogFolder(spark, folder).read(), warehouse)
    assert (delivery.files_found, delivery.samples.count()) == (0, 0)
    assert not Path(warehouse.path).exists()


def test_empty_table_preserves_schema(warehouse, two_logs):
    empty_df = two_logs.withColumn("ts", col("devicetime")).limit(0)
    assert sorted(warehouse.scored().overwrite(empty_df).dtypes) == sorted(
        empty_df.dtypes
    )
    assert warehouse.scored().read([FIRST]).count() == 0


def test_rewrite_can_clear_date_partition(spark, tmp_path, two_logs):
    table = StoredTable(spark, str(tmp_path / "table"), ["date"])
    table.overwrite(two_logs)
    table.rewrite_partitions(table.read([SECOND]), may_empty=[FIRST, SECOND])
    assert collect_sorted_tuples(table.read(), "date") == [(SECOND,), (SECOND,)]


def test_scratch_scope_cleans_up_only_folders_created_within_it(spark):
    outer_path = scratch.scratch_folder(spark, "outer")
    with pytest.raises(Stop), scratch.scratch_scope():
        inner_path = scratch.scratch_folder(spark, "inner")
        raise Stop
    later_path = scratch.scratch_folder(spark, "later")
    assert [
        Folder(spark, path).has(".") for path in (outer_path, inner_path, later_path)
    ] == [True, False, True]


def test_checkpoint_root_uses_configured_directory():
    session = mock.Mock()
    session.conf.get.return_value = "hdfs://shared/checkpoints"
    assert scratch.checkpoint_root(session) == "hdfs://shared/checkpoints"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_root_requires_configured_directory_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(session)
