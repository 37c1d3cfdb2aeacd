"""Tests for bucketing the feature table by unit."""

from axlewatch.operators import reports, scoring
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.features import build_features
from axlewatch.plans import derived_tables, refresh
from axlewatch.plans.warehouse import Warehouse
from axlewatch.settings import DETECTOR_WITHOUT_FOREST, FeatureSettings
from tests.builders import MINUTES_PER_DAY, make_clean_df, make_feature_df, sample
from tests.comparison import assert_same_rows

BUCKETED_SETTINGS = FeatureSettings(unit_buckets=3)


def has_hash_shuffle(df, capsys) -> bool:
    df.explain()
    return "Exchange hashpartitioning" in capsys.readouterr().out


def test_bucketed_features_are_scored_and_aggregated_without_shuffle(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path / "the depot's 5%"))
    unit_days = [(unit, day) for unit in range(5) for day in range(3)]
    rows = [
        sample(day * MINUTES_PER_DAY, locoid=unit, gpsspeed=9.0 * unit * day)
        for unit, day in unit_days
    ]
    features_df = with_date(make_feature_df(spark, rows))
    warehouse.features(BUCKETED_SETTINGS).overwrite(features_df)

    # Simulate a later run that starts with an empty catalog and no bucketing settings.
    for table in spark.catalog.listTables(pattern="axlewatch_*"):
        spark.sql(f"DROP TABLE {table.name}")
    bucketed_df = warehouse.features().read()
    assert not has_hash_shuffle(scoring.detect_anomalies(bucketed_df), capsys)
    assert not has_hash_shuffle(reports.unit_summary(bucketed_df), capsys)
    bucketed_scores = scoring.detect_anomalies(
        bucketed_df, DETECTOR_WITHOUT_FOREST
    ).toArrow()

    unbucketed_scores = scoring.detect_anomalies(
        warehouse.features().overwrite(features_df), DETECTOR_WITHOUT_FOREST
    )
    assert has_hash_shuffle(unbucketed_scores, capsys) and len(bucketed_scores) == len(
        unit_days
    )
    assert_same_rows(bucketed_scores, unbucketed_scores)


def test_refresh_preserves_bucketing_when_date_partition_is_emptied(spark, warehouse):
    retained_rows = [
        sample(day * MINUTES_PER_DAY, locoid=unit, xtempmotor1_1=70.0)
        for unit, day in [(1, 0), (2, 2)]
    ]
    replaced_rows, resent_rows = (
        [sample(MINUTES_PER_DAY, locoid=unit, source_file="b")] for unit in (2, 3)
    )
    warehouse.samples().merge(make_clean_df(spark, retained_rows + replaced_rows))
    derived_tables.write_features(warehouse, BUCKETED_SETTINGS)
    refreshed_df = refresh.refresh_features(
        warehouse, make_clean_df(spark, resent_rows)
    )
    assert_same_rows(
        refreshed_df, build_features(make_clean_df(spark, retained_rows + resent_rows))
    )

    table = warehouse.features()
    table.overwrite_partitions(
        table.read([]), may_empty=[resent_rows[0]["devicetime"].date()]
    )
    assert table.buckets() == 3
    assert sorted(table.read().groupBy("locoid").count().collect()) == [(1, 1), (2, 1)]
