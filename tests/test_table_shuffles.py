"""Incremental updates do not shuffle unchanged rows."""

import pytest
from pyspark.sql import DataFrameWriter

from axlewatch.operators import scoring
from axlewatch.plans import derived_tables, refresh
from axlewatch.plans.ingest import ingest, read_file_load_history
from axlewatch.settings import DETECTOR_WITHOUT_FOREST
from axlewatch.sources.csv_logs import LogFolder
from tests.builders import (
    MINUTES_PER_DAY,
    make_clean_df,
    make_feature_df,
    sample,
    collect_sorted_tuples,
    write_logs,
)
from tests.comparison import assert_same_rows

REPLACED_SAMPLES = [sample(0, source_file="a", xtempmotor1_1=70.0)]
RETAINED_SAMPLES = [
    sample(MINUTES_PER_DAY, source_file="b", xtempmotor1_1=72.0),
    sample(MINUTES_PER_DAY + 1, source_file="b", xtempmotor1_1=73.0),
    sample(0, source_file="c", locoid=2, xtempmotor1_1=130.0),
]
RESENT_SAMPLES = [sample(1, source_file="a", xtempmotor1_1=50.0)]


@pytest.fixture
def shuffled_tables(monkeypatch) -> set[str]:
    """Record the names of tables whose rows are shuffled by date (rebalanced) on write."""
    table_names = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        if (
            "RebalancePartitions"
            in writer._df._jdf.queryExecution().analyzed().toString()
        ):
            table_names.add(path.rpartition("/")[2])
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return table_names


@pytest.mark.parametrize("is_scattered", [False, True])
def test_only_scattered_samples_and_scores_are_shuffled_by_date(
    spark, warehouse, monkeypatch, shuffled_tables, is_scattered
):
    if is_scattered:
        monkeypatch.setattr(derived_tables, "FEW_DATES", 0)
        monkeypatch.setattr(refresh, "FEW_DATES", 0)
        monkeypatch.setattr("axlewatch.sources.tables._MAX_BROADCAST_KEYS", 0)
    else:
        monkeypatch.setattr("axlewatch.sources.sample_store._LEAST_FILE_ROWS", 1)
    warehouse.samples().merge(make_clean_df(spark, REPLACED_SAMPLES + RETAINED_SAMPLES))
    derived_tables.write_features(warehouse)
    derived_tables.write_scores(warehouse, detector=DETECTOR_WITHOUT_FOREST)
    refresh.refresh_scores(
        warehouse,
        make_clean_df(spark, RESENT_SAMPLES),
        "late",
        detector=DETECTOR_WITHOUT_FOREST,
    )

    assert [name in shuffled_tables for name in ("samples", "scored")] == [
        is_scattered
    ] * 2
    expected_df = scoring.detect_anomalies(
        make_feature_df(spark, RESENT_SAMPLES + RETAINED_SAMPLES),
        DETECTOR_WITHOUT_FOREST,
    )
    assert_same_rows(warehouse.scored().read().drop("date"), expected_df)
    assert warehouse.samples().read().count() == len(RESENT_SAMPLES + RETAINED_SAMPLES)


def test_refresh_does_not_shuffle_unchanged_features(spark, warehouse, shuffled_tables):
    warehouse.samples().merge(make_clean_df(spark, REPLACED_SAMPLES + RETAINED_SAMPLES))
    derived_tables.write_features(warehouse)
    refreshed_df = refresh.refresh_features(
        warehouse, make_clean_df(spark, RESENT_SAMPLES)
    )
    assert "features_1min" not in shuffled_tables
    assert_same_rows(
        refreshed_df, make_feature_df(spark, RESENT_SAMPLES + RETAINED_SAMPLES)
    )


def test_reingesting_log_does_not_shuffle_other_logs_in_partition(
    spark, warehouse, tmp_path, shuffled_tables
):
    log_content = "locoid,devicetime,faultnum\n1,2024-04-01 10:00:00,0"
    for delivery_name, file_names in {
        "one": ["a.csv", "b.csv"],
        "two": ["a.csv"],
    }.items():
        shuffled_tables.clear()
        folder = write_logs(
            tmp_path / delivery_name, dict.fromkeys(file_names, log_content)
        )
        ingest(LogFolder(spark, folder).read(), warehouse, delivery_name)
    assert "samples" not in shuffled_tables
    load_history = collect_sorted_tuples(
        read_file_load_history(warehouse), "file_path", "deliveries", "stored_rows"
    )
    assert load_history == [("a.csv", 2, 1), ("b.csv", 1, 1)]
