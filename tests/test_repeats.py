"""Tests for deduplicating samples by unit and timestamp."""

import pytest
from pyspark.sql import functions as F

from axlewatch.__main__ import main
from axlewatch.operators.cleaning import clean_samples
from axlewatch.operators.repeats import (
    DeduplicationResult,
    samples_with_duplicate_stats,
    deduplicate_samples,
)
from axlewatch.plans import derived_tables
from axlewatch.plans.warehouse import Warehouse
from tests.builders import INF, NAN, at, make_raw_df, sample, collect_sorted_tuples
from tests.comparison import assert_same_rows

SAMPLES = [
    sample(None),
    sample(0, xuprim_1=1.0),
    sample(1e-6 / 60, xuprim_1=2.0),
    # The latest arrival is kept regardless of file name; nulls are not filled from its duplicate.
    sample(1, source_file="z", xuprim_1=3.0),
    sample(1, source_file="a", received_at=at(9)),
    # File names sort by code point. Conflict checks equate non-finite readings and ignore flags.
    sample(2, source_file="Z", xuprim_1=NAN, panto_up=1),
    sample(2, source_file="é", xuprim_1=INF),
    *[sample(3, xuprim_1=4.0)] * 3,
    # A GPS fix at (0, 0) is stored as null, but its raw value still conflicts with a missing fix.
    sample(4, latitude=0.0, longitude=0.0),
    sample(4),
    *(sample(5, panto_up=state) for state in (0, 1, None)),
]


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory) -> Warehouse:
    folder = tmp_path_factory.mktemp("repeats")
    make_raw_df(spark, SAMPLES).write.parquet(str(folder / "raw"))
    assert (
        main(["resolve", "--samples", str(folder / "raw"), "--output", str(folder)])
        == 1
    )
    assert (
        main(
            [
                "resolve",
                "--samples",
                str(folder / "raw"),
                "--output",
                str(folder / "out"),
            ]
        )
        == 0
    )
    return Warehouse(spark, str(folder / "out"))


def test_keeps_latest_arrival_and_breaks_ties_by_greatest_file_name(resolved):
    quarantine_df = resolved.repeated_samples().read()
    stats_df = samples_with_duplicate_stats(
        DeduplicationResult(resolved.samples().read(), quarantine_df)
    )
    columns = ["devicetime", "source_file", "xuprim_1", "dropped_rows", "conflicting"]
    assert [row[1:] for row in collect_sorted_tuples(stats_df, *columns)] == [
        ("log", 1.0, 0, False),
        ("log", 2.0, 0, False),
        ("a", None, 1, True),
        ("é", None, 1, False),
        ("log", 4.0, 2, False),
        ("log", None, 1, True),
        ("log", None, 2, False),
    ]
    source_file_pairs = set(
        collect_sorted_tuples(quarantine_df, "source_file", "kept_source_file")
    )
    assert source_file_pairs == {("z", "a"), ("Z", "é"), ("log", "log")}


def test_no_rows_are_lost_and_features_exclude_duplicates(spark, resolved):
    cleaned_df = clean_samples(make_raw_df(spark, SAMPLES))
    deduplicated_df = resolved.samples().read()
    duplicates_df = resolved.repeated_samples().read()
    assert_same_rows(
        deduplicated_df.select(cleaned_df.columns).union(
            duplicates_df.select(cleaned_df.columns)
        ),
        cleaned_df,
    )
    assert derived_tables.write_features(resolved).agg(
        F.sum("sample_count")
    ).first() == (7,)


def test_deduplication_is_order_independent_and_idempotent(spark, resolved):
    deduplicated_df = resolved.samples().read()
    reversed_result = deduplicate_samples(make_raw_df(spark, reversed(SAMPLES)))
    assert_same_rows(
        reversed_result.kept.select(deduplicated_df.columns), deduplicated_df
    )
    assert deduplicate_samples(deduplicated_df).dropped.isEmpty()
