"""Scoring, reporting and dashboard jobs for minute-level plain Parquet tables at any path.

Each job can run standalone and treats its input as read-only. Input columns may be in any order.
Nothing is written if the input is missing, lacks a required column, or overlaps the output path.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators import reports, scoring
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.features import BUCKET_KEY, FEATURE_COLUMNS
from axlewatch.operators.view_pages import ViewPages
from axlewatch.plans.derived_tables import build_reports
from axlewatch.plans.warehouse import Warehouse
from axlewatch.settings import DEFAULT_DETECTOR, DetectorSettings
from axlewatch.sources.files import escape_glob_path
from axlewatch.sources.plain_tables import (
    read_plain_table,
    require_disjoint_paths,
    add_missing_columns,
)
from axlewatch.sources.scratch import scratch_scope, staged

logger = logging.getLogger(__name__)

_CHART_SCORE_COLUMNS = (
    "anomaly_rule",
    "anomaly_mad",
    "anomaly_types",
    "anomaly_score",
    "is_anomaly",
)


class ScoringRun(NamedTuple):
    """The written ``scored`` table and the features used by the MAD and isolation forest layers."""

    scored: DataFrame
    mad_features: tuple[str, ...]
    forest_features: tuple[str, ...]


def score_feature_table(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    detector: DetectorSettings = DEFAULT_DETECTOR,
    with_isolation_score: bool = False,
) -> ScoringRun:
    """Score a feature table and overwrite ``output_path`` with all input and score columns.

    Missing MAD and forest features are skipped, but every column used by a rule is required.
    """
    features = read_plain_table(spark, features_path, BUCKET_KEY)
    require_disjoint_paths(spark, features_path, output_path)
    detector = scoring.restrict_to_available_features(features, detector)
    used_features = detector.mad.features, (
        detector.forest.features if detector.forest else ()
    )
    for layer, names in zip(("MAD", "forest"), used_features, strict=True):
        logger.info("%s features used: %s", layer, ", ".join(names) or "none")

    with scratch_scope():
        scored = scoring.detect_anomalies(features, detector, with_isolation_score)
        scored.write.parquet(output_path, "overwrite", compression="zstd")
    return ScoringRun(spark.read.parquet(escape_glob_path(output_path)), *used_features)


def table_reports(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Build the six reports from a feature or scored table, treating absent features as null."""
    minutes = add_missing_columns(
        read_plain_table(spark, path, BUCKET_KEY), FEATURE_COLUMNS
    )
    return build_reports(minutes, staged(reports.unit_summary(minutes), "unit-summary"))


@scratch_scope()
def write_table_reports(
    spark: SparkSession, path: str, output_folder: str
) -> dict[str, DataFrame]:
    """Write :func:`table_reports` to ``output_folder`` and return the written tables."""
    require_disjoint_paths(spark, path, output_folder)
    return Warehouse(spark, output_folder).publish(".", table_reports(spark, path))


def read_scored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a scored table and conform it to the dashboard's schema, without rescoring it."""
    scored = read_plain_table(spark, path, [*BUCKET_KEY, *_CHART_SCORE_COLUMNS])
    # Keep an existing date partition column so that date filters still prune partitions.
    scored_with_date = (
        scored if ("date", "date") in scored.dtypes else with_date(scored)
    )
    return add_missing_columns(scored_with_date, FEATURE_COLUMNS)


@scratch_scope()
def write_request_pages(
    scored_path: str,
    requests: DataFrame,
    request_units: DataFrame,
    output_folder: str,
    detector: DetectorSettings = DEFAULT_DETECTOR,
) -> dict[str, DataFrame]:
    """Write the :class:`ViewPages` tables to ``output_folder`` and return the written tables."""
    spark = requests.sparkSession
    scored = read_scored_table(spark, scored_path)
    require_disjoint_paths(spark, scored_path, output_folder)
    pages = ViewPages(scored, requests, request_units, detector)
    return Warehouse(spark, output_folder).publish(".", pages.tables())
