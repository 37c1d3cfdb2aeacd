"""End-to-end job queries: full runs, resumed runs and refreshes after a second delivery."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators import scoring
from axlewatch.plans import derived_tables, refresh
from axlewatch.plans.given_tables import write_table_reports, score_feature_table
from axlewatch.plans.stages import FleetJob
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import (
    DETECTION_SQL,
    FINITE_SQL,
    LOGS_SQL,
    SCORED_SQL,
    features_sql,
)
from axlewatch.queries.features import stage_table_roundtrip
from axlewatch.queries.logs import restore_log_folder
from axlewatch.queries.samples import build_sample_warehouse
from axlewatch.settings import (
    DETECTOR_WITHOUT_FOREST,
    DetectorSettings,
    ForestSettings,
    MadSettings,
    CustomRule,
    RuleLimits,
)
from axlewatch.sources.scratch import scratch_folder, scratch_scope

# An alternative to the default detector: mostly stricter, but with higher rate-of-change limits.
TRIAL_DETECTOR = DetectorSettings(
    RuleLimits(
        temp_motor_max=110.0,
        temp_motor_rate_max=8.0,
        current_std_max=40.0,
        battery_min=95.0,
        speed_jump_max=25.0,
    ),
    MadSettings(threshold=3.0),
    ForestSettings(contamination=0.02),
)

# A workshop's detector: adds an overpressure rule and isolation forest features for both bogies.
WORKSHOP_DETECTOR = DetectorSettings(
    forest=ForestSettings(
        features=(
            "temp_motor1_1_mean",
            "temp_motor2_1_mean",
            "current_u_mean",
            "current_i_mean",
            "energy_consumption",
            "avg_speed",
        )
    ),
    own_rules=(CustomRule("HIGH_PRESSURE", "pressure_tr1_mean", "above", 10.0),),
)
# Feature columns missing from the workshop's export.
WORKSHOP_MISSING_FEATURES = ("current_u_mean", "energy_consumption")


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the CSV logs and return the stored scored table's main columns."""
    output_dir = scratch_folder(spark, "warehouse")
    with scratch_scope():
        job = FleetJob(spark, restore_log_folder(spark, data_dir).path, output_dir)
        job.run_all()
    scored_df = job.warehouse.scored().read()
    return scored_df.select(
        "locoid",
        "ts",
        "sample_count",
        "fault_count",
        "pct_moving",
        "gps_availability",
        "temp_motor1_1_mean",
        "current_u_mean",
        "pressure_tr1_mean",
        "anomaly_rule",
        "anomaly_mad",
        "anomaly_ml",
        "anomaly_types",
        "anomaly_score",
        "is_anomaly",
    )


def resume_from_stored_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run through the features stage, resume without the CSVs and report each stage's output."""
    output_dir = scratch_folder(spark, "warehouse")
    with scratch_scope():
        initial_job = FleetJob(
            spark, restore_log_folder(spark, data_dir).path, output_dir
        )
        initial_job.run_stage("ingest")
        initial_job.run_stage("features")
    resumed_job = FleetJob(spark, None, output_dir)
    resumed_job.run_stage("anomalies")
    resumed_job.run_stage("analysis")
    return resumed_job.stage_outputs()


RESUME_FROM_STORED_STAGE_SQL = f"""
WITH {LOGS_SQL}, minutes AS ({features_sql()}), {DETECTION_SQL}
SELECT 'ingest' AS stage, count(*) AS output_rows, count(DISTINCT locoid) AS units,
    NULL::BIGINT AS anomalies
FROM samples
UNION ALL SELECT 'features', count(*), count(DISTINCT locoid), NULL FROM minutes
UNION ALL SELECT 'anomalies', count(*), count(DISTINCT locoid), count(*) FILTER (is_anomaly = 1)
FROM scored
UNION ALL
SELECT 'analysis',
    6 + 3 * count(DISTINCT locoid) + count(DISTINCT locoid) FILTER (fault_count > 0)
        + count(DISTINCT locoid) FILTER (temp_motor1_1_mean IS NOT NULL),
    count(DISTINCT locoid), NULL
FROM minutes"""


def score_given_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features as plain Parquet, score them with ``TRIAL_DETECTOR`` and write reports."""
    scratch_dir = scratch_folder(spark, "trial")
    inputs.minutes(spark, data_dir).write.parquet(f"{scratch_dir}/features")
    result = score_feature_table(
        spark, f"{scratch_dir}/features", f"{scratch_dir}/scored", TRIAL_DETECTOR
    )
    write_table_reports(spark, f"{scratch_dir}/features", f"{scratch_dir}/reports")
    layer_cols = ["anomaly_rule", "anomaly_mad", "anomaly_ml"]
    return result.scored.select(
        "locoid", "ts", *layer_cols, "anomaly_types", "anomaly_score", "is_anomaly"
    )


def score_with_own_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score an export missing two features, using a custom rule and custom forest features."""
    scratch_dir = scratch_folder(spark, "workshop")
    features_path = f"{scratch_dir}/features"
    output_path = f"{scratch_dir}/scored"
    inputs.minutes(spark, data_dir).drop(*WORKSHOP_MISSING_FEATURES).write.parquet(
        features_path
    )
    result = score_feature_table(
        spark, features_path, output_path, WORKSHOP_DETECTOR, with_isolation_score=True
    )
    layer_cols = ["anomaly_rule", "anomaly_mad", "isolation_score", "anomaly_ml"]
    return result.scored.select(
        "locoid", "ts", *layer_cols, "anomaly_types", "anomaly_score", "is_anomaly"
    )


def score_bucketed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features bucketed by unit, and score them by rules and MAD without a shuffle."""
    bucketed_df = stage_table_roundtrip(spark, data_dir)
    scored_df = scoring.detect_anomalies(bucketed_df, DETECTOR_WITHOUT_FOREST)
    return scored_df.select(
        "locoid", "ts", "speed_change", "anomaly_types", "anomaly_score"
    )


SCORE_BUCKETED_FEATURES_SQL = f"""
WITH {SCORED_SQL} SELECT locoid, ts, speed_change, anomaly_types, anomaly_score FROM scored"""


def refresh_features_after_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, refresh it in place from ``telemetry_resent`` and return it."""
    warehouse = build_sample_warehouse(spark, data_dir)
    derived_tables.write_features(warehouse)
    return refresh.refresh_features(
        warehouse, inputs.samples(spark, data_dir, "telemetry_resent")
    )


_MERGED_MINUTES_SQL = f"""
raw AS (
    FROM telemetry_resent
    UNION ALL BY NAME
    FROM telemetry t ANTI JOIN telemetry_resent r
    ON t.source_file = r.source_file AND t.devicetime::DATE = r.devicetime::DATE
), {FINITE_SQL}, minutes AS ({features_sql()})"""

REFRESH_FEATURES_AFTER_RESEND_SQL = f"WITH {_MERGED_MINUTES_SQL} FROM minutes"


def rescore_after_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``telemetry``, apply ``telemetry_resent``, and list the alarms that changed."""
    warehouse = build_sample_warehouse(spark, data_dir)
    derived_tables.write_features(warehouse)
    derived_tables.write_scores(warehouse, detector=DETECTOR_WITHOUT_FOREST)
    resent_df = inputs.samples(spark, data_dir, "telemetry_resent")
    return refresh.refresh_scores(
        warehouse, resent_df, "resent", detector=DETECTOR_WITHOUT_FOREST
    )


RESCORE_AFTER_RESEND_SQL = f"""
SELECT locoid, ts, old_types, new_types,
    CASE '' WHEN coalesce(old_types, '') THEN 'raised' WHEN coalesce(new_types, '') THEN 'cleared'
        ELSE 'retagged' END AS change
FROM (WITH {SCORED_SQL} SELECT locoid, ts, anomaly_types AS old_types FROM scored)
FULL JOIN (
    WITH {_MERGED_MINUTES_SQL}, {DETECTION_SQL}
    SELECT locoid, ts, anomaly_types AS new_types FROM scored
) USING (locoid, ts)
WHERE coalesce(old_types, '') != coalesce(new_types, '')"""
