"""Incremental updates reuse earlier results instead of rescanning tables."""

import pytest

from axlewatch.operators.features import build_features
from axlewatch.plans import derived_tables, refresh
from axlewatch.settings import DETECTOR_WITHOUT_FOREST, FeatureSettings
from axlewatch.streaming.buckets import FeatureStream
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    make_clean_df,
    sample,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tests.scans import record_scans


def test_score_refresh_looks_up_resent_logs_and_new_dates_once(spark, warehouse):
    replaced_rows = [
        sample(0, source_file="a", locoid=unit, xu_battery=80.0)
        for unit in (1, 1, None)
    ]
    retained_rows = [
        sample(0.5, source_file=None),
        sample(MINUTES_PER_DAY, source_file="a"),
    ]
    resent_rows = [sample(1, source_file="a")] * 2 + [
        sample(2, source_file=None),
        sample(None),
    ]
    warehouse.samples().merge(make_clean_df(spark, replaced_rows + retained_rows))
    derived_tables.write_features(warehouse)
    derived_tables.write_scores(warehouse, detector=DETECTOR_WITHOUT_FOREST)

    delivery_df = make_clean_df(spark, resent_rows)
    with record_scans() as scans:
        changes_df = refresh.refresh_scores(
            warehouse, delivery_df, "late", detector=DETECTOR_WITHOUT_FOREST
        )

    assert collect_sorted_tuples(changes_df) == [
        (1, at(0), "LOW_BATTERY", "", "cleared")
    ]
    assert collect_sorted_tuples(
        warehouse.samples().read(), "source_file", "devicetime"
    ) == [
        (None, at(0.5)),
        (None, at(2)),
        ("a", at(1)),
        ("a", at(1)),
        ("a", at(MINUTES_PER_DAY)),
    ]
    # One scan each to find the replaced logs, aggregate their minutes and rewrite the partitions.
    assert scans.of("samples/date=*") == 3
    # One scan to list the changed alarms and one to write the pending rows to the table.
    assert scans.of("scored/_pending") == 2


@pytest.mark.parametrize(("width", "is_scattered"), [(1, False), (5, True)])
def test_refresh_updates_stored_features_in_one_pass(
    spark, warehouse, monkeypatch, width, is_scattered
):
    if is_scattered:
        monkeypatch.setattr("axlewatch.sources.tables._MAX_BROADCAST_KEYS", 0)

    def make_log_rows(
        source_file: str | None, buckets: list[float], **overrides
    ) -> list[dict]:
        return [
            sample(
                bucket * width,
                source_file=source_file,
                **{"xtempmotor1_1": bucket} | overrides,
            )
            for bucket in buckets
        ]

    # Both versions of the log cross an hour boundary and have gaps where other logs have buckets.
    replaced_rows = make_log_rows("a", [0, 1, 3, 4, 58, 59, 60, 61])
    resent_rows = make_log_rows(
        "a", [1, 1, 3, 59, 60], xtempmotor1_1=90.0
    ) + make_log_rows("a", [62], xtempmotor1_1=None)
    resent_rows += make_log_rows("a", [7], locoid=None)
    retained_rows = make_log_rows(
        "b", [2, 4.5, 5, 3 * MINUTES_PER_DAY]
    ) + make_log_rows(None, [1, 60], locoid=2)
    retained_rows += make_log_rows("c", [1], locoid=None, xtempmotor1_1=None)
    settings = FeatureSettings(width)
    warehouse.samples().merge(make_clean_df(spark, replaced_rows + retained_rows))
    derived_tables.write_features(warehouse, settings)

    with record_scans() as scans:
        refreshed_df = refresh.refresh_features(
            warehouse, make_clean_df(spark, resent_rows), settings
        )

    assert_same_rows(
        refreshed_df,
        build_features(make_clean_df(spark, resent_rows + retained_rows), settings),
    )
    # A four-column scan to compute the new rates and a full-row scan to rewrite their partitions.
    assert scans.of(f"features_{width}min/date=*") == 2


@pytest.mark.parametrize("are_many", [False, True])
def test_stream_reads_stored_totals_only_for_overlapping_minutes(
    spark, tmp_path, monkeypatch, are_many
):
    if are_many:
        monkeypatch.setattr(
            "axlewatch.streaming.running_totals._MAX_BROADCAST_BUCKETS", 0
        )
    job = FeatureStream(spark, str(tmp_path))
    early_rows = [
        sample(0, gpsspeed=3.0),
        sample(MINUTES_PER_DAY),
        sample(MINUTES_PER_DAY, locoid=None),
    ]
    late_rows = [sample(0.5, gpsspeed=9.0)] * 2 + [
        sample(MINUTES_PER_DAY + 1),
        sample(MINUTES_PER_DAY, locoid=None),
    ]

    with record_scans() as first_batch_scans:
        job.process(make_clean_df(spark, early_rows), 0)
    with record_scans() as second_batch_scans:
        job.process(make_clean_df(spark, late_rows), 1)
    job.process(make_clean_df(spark, [sample(None)]), 2)

    assert collect_sorted_tuples(
        job.read(), "locoid", "ts", "sample_count", "avg_speed"
    ) == [
        (None, at(MINUTES_PER_DAY), 1, None),
        (None, at(MINUTES_PER_DAY), 1, None),
        (1, at(0), 3, 7.0),
        (1, at(MINUTES_PER_DAY), 1, None),
        (1, at(MINUTES_PER_DAY + 1), 1, None),
    ]
    assert [
        scans.of("totals-*") for scans in (first_batch_scans, second_batch_scans)
    ] == [0, 2]
    assert [
        second_batch_scans.of(f"table/date={at(start).date()}")
        for start in (0, MINUTES_PER_DAY)
    ] == [2, 1]
