"""Write the tables derived from the sample store: features, scores and reports."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from axlewatch.operators import features, reports, scoring
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.measures import select_measures
from axlewatch.plans.warehouse import Warehouse
from axlewatch.settings import (
    DEFAULT_DETECTOR,
    DEFAULT_FEATURES,
    DetectorSettings,
    FeatureSettings,
)
from axlewatch.sources.scratch import staged

logger = logging.getLogger(__name__)

UNIT_REPORTS = {
    "coverage": reports.coverage_report,
    "fault_summary": reports.fault_report,
    "regime_analysis": reports.operating_regime_report,
    "temp_distribution": reports.temperature_distribution_report,
    "data_quality": reports.data_quality_report,
}
REPORT_NAMES = (*UNIT_REPORTS, "sensor_ranges")

# Wide table combining the five per-unit reports.
UNIT_SUMMARY_TABLE = "reports/unit_summary"

# Data partitioned by unit can be written directly, as one file per task and date. Above this many
# dates that would produce small files, so the rows are repartitioned by date first.
FEW_DATES = 62


def write_features(
    warehouse: Warehouse, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Rebuild the feature table from all stored samples and return the written table."""
    features_df = features.build_features(warehouse.samples().read(), settings)
    skip_shuffle = warehouse.samples().date_count() <= FEW_DATES
    stored_df = (
        warehouse.features(settings)
        .overwrite(with_date(features_df), skip_shuffle)
        .drop("date")
    )
    logger.info(
        "feature table: %s", features.feature_table_summary(stored_df).first().asDict()
    )
    return stored_df


def write_features_at_widths(
    samples: DataFrame,
    warehouse: Warehouse,
    widths_minutes: Sequence[int],
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> dict[int, DataFrame]:
    """Write one feature table per bucket width from a single scan of cleaned samples.

    Samples are pre-aggregated at the widths' greatest common divisor, then rolled up to each width.
    """
    measures = select_measures(settings.measures)
    base_settings = replace(settings, width_minutes=math.gcd(*widths_minutes))
    totals = staged(features.bucket_totals(samples, measures, base_settings), "totals")

    def build_at_width(width: int) -> DataFrame:
        if width > base_settings.width_minutes:
            width_totals = features.roll_up_totals(totals, measures, width)
        else:
            # The rate feature needs this shuffle anyway. Doing it here splits the scan and the
            # measures into separate codegen stages; a single generated method would be too large
            # for the JVM to compile.
            width_totals = totals.repartition("locoid")
        buckets = features.measures_from_totals(width_totals, measures)
        return with_date(features.with_derived_features(buckets, settings))

    widths = sorted(set(widths_minutes))
    stored_dfs = warehouse.overwrite_all(
        {
            warehouse.features(replace(settings, width_minutes=w)): build_at_width(w)
            for w in widths
        }
    )
    return {
        width: df.drop("date") for width, df in zip(widths, stored_dfs, strict=True)
    }


def write_scores(
    warehouse: Warehouse,
    settings: FeatureSettings = DEFAULT_FEATURES,
    detector: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Score the stored features, overwrite the scored table and return the written table."""
    feature_table = warehouse.features(settings)
    scored_df = scoring.detect_anomalies(feature_table.read(), detector)
    stored_df = warehouse.scored().overwrite(
        scored_df, grouped=feature_table.partition_count() <= FEW_DATES
    )
    logger.info(
        "scored table: %s",
        scoring.anomaly_summary(stored_df, detector).first().asDict(),
    )
    return stored_df


def write_reports(
    warehouse: Warehouse, settings: FeatureSettings = DEFAULT_FEATURES
) -> dict[str, DataFrame]:
    """Write the six reports from the stored features and return them keyed by name."""
    features_df = warehouse.features(settings).read()
    summary = warehouse.table(UNIT_SUMMARY_TABLE).overwrite(
        reports.unit_summary(features_df)
    )
    return warehouse.publish("reports", build_reports(features_df, summary))


def build_reports(minutes: DataFrame, unit_summary: DataFrame) -> dict[str, DataFrame]:
    """Build the six reports, keyed by name, from a feature table and its stored unit summary."""
    tables = {
        name: build_report(unit_summary) for name, build_report in UNIT_REPORTS.items()
    }
    return tables | {"sensor_ranges": reports.sensor_range_report(minutes)}


def read_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six stored reports, keyed by name."""
    return {name: warehouse.table(f"reports/{name}").read() for name in REPORT_NAMES}
