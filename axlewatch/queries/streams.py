"""Queries that replay stored data through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators.cleaning import clean_samples
from axlewatch.operators.features import build_features
from axlewatch.operators.sample_audits import store_inventory
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import (
    DETECTION_SQL,
    INVENTORY_SQL,
    LOGS_SQL,
    MINUTES_SQL,
    SAMPLES_SQL,
    expand_template,
    features_sql,
)
from axlewatch.queries.detection import RULE_ALERTS_SQL
from axlewatch.sources.scratch import scratch_folder
from axlewatch.streaming.alerts import RuleAlertStream
from axlewatch.streaming.buckets import FaultWindowStream, FeatureStream, MadScoreStream
from axlewatch.streaming.job import StreamJob
from axlewatch.streaming.overheating import OverheatFaultStream
from axlewatch.streaming.positions import PositionStream
from axlewatch.streaming.replay import replay_logs, replay_samples
from axlewatch.streaming.routing import LateSampleRouter, route_summary
from axlewatch.streaming.sessions import SessionStream


def _replay_telemetry(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    job = job_type(spark, scratch_folder(spark, "stream"))
    return replay_samples(inputs.table(spark, data_dir, "telemetry"), job)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest logs as they arrive in a watched directory and return an inventory per source file."""
    log_files_df = inputs.table(spark, data_dir, "log_files")
    return store_inventory(replay_logs(log_files_df, Warehouse.temporary(spark)))


STREAM_CSV_INGEST_SQL = f"WITH {LOGS_SQL} {INVENTORY_SQL}"


def stream_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-minute feature table as samples arrive."""
    return _replay_telemetry(spark, data_dir, FeatureStream)


STREAM_MINUTE_FEATURES_SQL = f"""
WITH {MINUTES_SQL} SELECT * EXCLUDE (temp_motor1_1_rate) FROM minutes"""


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the six threshold alerts as samples arrive and update them for late-arriving data."""
    return _replay_telemetry(spark, data_dir, RuleAlertStream)


STREAM_RULE_ALERTS_SQL = RULE_ALERTS_SQL


def stream_mad_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming minutes against MAD baselines fitted on historical data."""
    train_df, holdout_df = inputs.split(spark, data_dir)
    job = MadScoreStream(spark, scratch_folder(spark, "stream"))
    job.learn(build_features(clean_samples(train_df)))
    return replay_samples(holdout_df, job)


STREAM_MAD_SCORING_SQL = f"""
WITH {SAMPLES_SQL}, all_minutes AS ({features_sql()}),
minutes AS (FROM all_minutes WHERE ts < '{inputs.HOLDOUT_START_DATE}'), {DETECTION_SQL},
scores AS (
    SELECT locoid, ts, feature,
        if(n > 10 AND mad > 0, abs(value - median) / (1.4826::DOUBLE * mad), NULL) AS z
    FROM (FROM all_minutes WHERE ts >= '{inputs.HOLDOUT_START_DATE}') UNPIVOT INCLUDE NULLS (
        value FOR feature IN (temp_motor1_1_mean, current_u_mean, pressure_tr1_mean)
    ) LEFT JOIN baselines USING (locoid, feature)
)
SELECT locoid, ts,
    {expand_template("max(z) FILTER (feature LIKE '#%') AS z_#", ["temp", "current", "pressure"])},
    coalesce(max(z) > 3.5, false)::INT AS anomaly_mad
FROM scores GROUP BY ALL"""


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each unit's latest GPS fix by event time, so older samples never overwrite it."""
    return _replay_telemetry(spark, data_dir, PositionStream)


STREAM_LATEST_POSITION_SQL = f"""
WITH {SAMPLES_SQL}
FROM (
    SELECT DISTINCT ON (locoid) locoid, devicetime AS fix_time, latitude, longitude
    FROM samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY devicetime DESC, latitude DESC, longitude DESC
) JOIN (
    SELECT locoid, max(devicetime) AS last_seen, count(*) AS samples FROM samples GROUP BY locoid
) USING (locoid)"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each unit's samples into periods of continuous reporting."""
    return _replay_telemetry(spark, data_dir, SessionStream)


STREAM_REPORTING_SESSIONS_SQL = f"""
WITH {SAMPLES_SQL},
marked AS (
    SELECT *, devicetime - lag(devicetime) OVER (PARTITION BY locoid ORDER BY devicetime)
        > to_minutes(10) AS starts
    FROM samples
)
SELECT locoid, min(devicetime) AS start_time, max(devicetime) AS end_time, count(*) AS samples,
    count(*) FILTER (gpsspeed > 5) AS moving_samples,
    count(*) FILTER (faultnum > 0) AS fault_samples
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY locoid ORDER BY devicetime) AS run
    FROM marked
) GROUP BY locoid, run"""


def stream_sliding_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unit's fault samples over a 15-minute sliding window."""
    return _replay_telemetry(spark, data_dir, FaultWindowStream)


STREAM_SLIDING_FAULT_COUNTS_SQL = f"""
WITH {SAMPLES_SQL}
SELECT locoid, time_bucket(to_minutes(5), devicetime) - to_minutes(back) AS window_start,
    count(*) AS samples, count(*) FILTER (faultnum > 0) AS fault_samples,
    avg((faultnum > 0)::INT) AS fault_share, max(faultnum) AS max_faultnum
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM samples)
GROUP BY locoid, window_start HAVING fault_samples > 0"""


def stream_overheat_fault_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join overheating minutes to subsequent fault codes on the same unit."""
    return _replay_telemetry(spark, data_dir, OverheatFaultStream)


STREAM_OVERHEAT_FAULT_PAIRS_SQL = f"""
WITH {SAMPLES_SQL}
SELECT DISTINCT locoid, date_trunc('minute', hot.devicetime) AS hot_ts,
    date_trunc('minute', fault.devicetime) AS fault_ts, fault.faultnum,
    date_diff('minute', hot_ts, fault_ts) AS lag_minutes
FROM samples hot JOIN samples fault USING (locoid)
WHERE hot.xtempmotor1_1 > 120 AND fault.faultnum > 0 AND lag_minutes BETWEEN 0 AND 10"""


def stream_late_sample_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming samples to on-time, late and null-timestamp tables and count them per day."""
    return route_summary(_replay_telemetry(spark, data_dir, LateSampleRouter))


STREAM_LATE_SAMPLE_ROUTING_SQL = """
SELECT received_at::DATE AS received_date,
    CASE WHEN delay IS NULL THEN 'no_time' WHEN delay > 86400 THEN 'late' ELSE 'on_time' END
        AS route,
    count(*) AS samples, min(delay) AS min_lag_seconds, max(delay) AS max_lag_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(devicetime)) / 1e6 AS delay FROM telemetry)
GROUP BY ALL"""
