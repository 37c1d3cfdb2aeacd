"""Tests that an incremental refresh after a second delivery matches a full rebuild."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from axlewatch.operators import scoring
from axlewatch.operators.features import build_features
from axlewatch.plans import derived_tables, refresh
from axlewatch.settings import DETECTOR_WITHOUT_FOREST, FeatureSettings
from axlewatch.sources.sample_store import SampleStore
from axlewatch.sources.tables import StoredTable
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    make_clean_df,
    data_files,
    make_feature_df,
    sample,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tests.stops import Stop, inject_failure

REPLACED_SAMPLES = [
    sample(0, source_file="a", xtempmotor1_1=70.0),
    sample(1, source_file="a", xtempmotor1_1=125.0),
    sample(1, source_file="a", locoid=3, xu_battery=80.0),
]
RETAINED_SAMPLES = [
    sample(0.5, source_file="b", xtempmotor1_1=72.0),
    sample(4 * MINUTES_PER_DAY, source_file="a", xtempmotor1_1=124.0),
    sample(6 * MINUTES_PER_DAY, source_file="c", xtempmotor1_1=119.5),
    sample(0, source_file="d", locoid=2, xtempmotor1_1=130.0),
]
RESENT_SAMPLES = [
    sample(0, source_file="a", xtempmotor1_1=60.0),
    sample(None, source_file="d"),
    sample(2 * MINUTES_PER_DAY, source_file="new", locoid=4, xadrucktr_1=1.0),
]


@pytest.mark.parametrize("width", [1, 7 * MINUTES_PER_DAY])
def test_incremental_feature_refresh_matches_full_rebuild(spark, warehouse, width):
    settings = FeatureSettings(width)
    warehouse.samples().merge(make_clean_df(spark, REPLACED_SAMPLES + RETAINED_SAMPLES))
    derived_tables.write_features(warehouse, settings)
    unaffected_partition = (
        f"{warehouse.features(settings).path}/date={at(6 * MINUTES_PER_DAY).date()}"
    )
    files_before = data_files(unaffected_partition)
    expected = build_features(
        make_clean_df(spark, RESENT_SAMPLES + RETAINED_SAMPLES), settings
    ).toArrow()
    for _ in range(2):
        refreshed_df = refresh.refresh_features(
            warehouse, make_clean_df(spark, RESENT_SAMPLES), settings
        )
        assert_same_rows(refreshed_df, expected)
    assert data_files(unaffected_partition) == files_before


def test_score_refresh_recovers_from_failures_and_rejects_reused_delivery_name(
    spark, warehouse
):
    warehouse.samples().merge(make_clean_df(spark, REPLACED_SAMPLES + RETAINED_SAMPLES))
    derived_tables.write_features(warehouse)
    derived_tables.write_scores(warehouse, detector=DETECTOR_WITHOUT_FOREST)

    def run_refresh():
        delivery_df = make_clean_df(spark, RESENT_SAMPLES)
        return refresh.refresh_scores(
            warehouse, delivery_df, "second", detector=DETECTOR_WITHOUT_FOREST
        )

    for failure in [
        inject_failure(StoredTable, "overwrite_partitions"),
        inject_failure(StoredTable, "swap_in"),
        inject_failure(StoredTable, "overwrite_partitions", call=2, after=True),
        inject_failure(StoredTable, "rewrite_partitions", call=2),
        inject_failure(SampleStore, "merge"),
    ]:
        with failure, pytest.raises(Stop):
            run_refresh()

    assert collect_sorted_tuples(run_refresh()) == [
        (1, at(1), "HIGH_TEMP;TEMP_SPIKE", None, "cleared"),
        (1, at(4 * MINUTES_PER_DAY), "HIGH_TEMP", "HIGH_TEMP;TEMP_SPIKE", "retagged"),
        (3, at(1), "LOW_BATTERY", None, "cleared"),
        (4, at(2 * MINUTES_PER_DAY), None, "LOW_PRESSURE", "raised"),
    ]
    rebuilt_df = scoring.detect_anomalies(
        make_feature_df(spark, RESENT_SAMPLES + RETAINED_SAMPLES),
        DETECTOR_WITHOUT_FOREST,
    )
    assert_same_rows(warehouse.scored().read().drop("date"), rebuilt_df)
    assert warehouse.samples().read().count() == len(RETAINED_SAMPLES) + 2

    files_before = data_files(warehouse.path)
    conflicting_df = make_clean_df(spark, [sample(0, source_file="e", xu_battery=80.0)])
    with pytest.raises(refresh.DeliveryNameConflictError, match="second"):
        refresh.refresh_scores(
            warehouse, conflicting_df, "second", detector=DETECTOR_WITHOUT_FOREST
        )
    assert data_files(warehouse.path) == files_before


def test_score_refresh_writes_retained_rows_once(spark, warehouse, monkeypatch):
    # The resent log leaves unit 1 with no feature rows on the first date.
    retained_rows = [
        sample(day * MINUTES_PER_DAY, source_file="b", locoid=2) for day in (0, 2)
    ]
    replaced_rows = [
        sample(day * MINUTES_PER_DAY, source_file="a", xu_battery=80.0)
        for day in (0, 1, 2)
    ]
    resent_rows = [sample(2 * MINUTES_PER_DAY, source_file="a")] * 2
    null_unit_rows = [
        sample(day * MINUTES_PER_DAY, source_file="a", locoid=None) for day in (0, 3)
    ]
    warehouse.samples().merge(make_clean_df(spark, retained_rows + replaced_rows))
    derived_tables.write_features(warehouse)
    derived_tables.write_scores(warehouse, detector=DETECTOR_WITHOUT_FOREST)
    written_rows = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "sample_count" in writer._df.columns:
            table_name = "scored" if "is_anomaly" in writer._df.columns else "features"
            written_rows.extend(
                (table_name, *row)
                for row in collect_sorted_tuples(writer._df, "locoid", "ts")
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    delivery_df = make_clean_df(spark, resent_rows + null_unit_rows)
    changes_df = refresh.refresh_scores(
        warehouse, delivery_df, "second", detector=DETECTOR_WITHOUT_FOREST
    )

    assert (
        written_rows.count(("features", 2, at(0)))
        == written_rows.count(("scored", 2, at(0)))
        == 1
    )
    assert written_rows.count(("scored", 1, at(2 * MINUTES_PER_DAY))) == 2
    assert collect_sorted_tuples(changes_df, "ts", "new_types") == [
        (at(0), None),
        (at(2 * MINUTES_PER_DAY), ""),
    ]
    expected_rows = [
        (1, at(MINUTES_PER_DAY), 1),
        (1, at(2 * MINUTES_PER_DAY), 2),
        (2, at(0), 1),
        (2, at(2 * MINUTES_PER_DAY), 1),
    ]
    assert (
        collect_sorted_tuples(warehouse.scored().read(), "locoid", "ts", "sample_count")
        == expected_rows
    )
    feature_rows = collect_sorted_tuples(
        warehouse.features().read(), "locoid", "ts", "sample_count"
    )
    assert feature_rows == [
        (None, at(0), 1),
        (None, at(3 * MINUTES_PER_DAY), 1),
        *expected_rows,
    ]
    assert not list(Path(warehouse.path).glob("*/_pending/*"))

    empty_changes_df = refresh.refresh_scores(
        warehouse, delivery_df.limit(0), "third", detector=DETECTOR_WITHOUT_FOREST
    )
    assert empty_changes_df.count() == 0
    assert (
        collect_sorted_tuples(warehouse.scored().read(), "locoid", "ts", "sample_count")
        == expected_rows
    )
