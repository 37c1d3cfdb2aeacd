"""Queries that clean, store and audit telemetry samples."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators import (
    baselines,
    cleaning,
    sample_audits,
    sample_steps,
    sensor_checks,
)
from axlewatch.operators.repeats import DEDUP_KEY, samples_with_duplicate_stats
from axlewatch.plans.resolve import write_deduplicated_samples
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import INVENTORY_SQL, SAMPLES_SQL, expand_template
from axlewatch.schema import CHANNELS, GPS_CHANNELS, SAMPLE_COLUMNS

_DEDUP_OUTPUT_COLUMNS = (
    "source_file",
    "received_at",
    "faultnum",
    "xtempmotor1_1",
    "xuprim_1",
)


def _read_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "telemetry")


def build_sample_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and merge the cleaned ``telemetry`` into its sample store."""
    warehouse = Warehouse.temporary(spark)
    warehouse.samples().merge(inputs.samples(spark, data_dir))
    return warehouse


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sample's partition date, which is null if the timestamp is null."""
    return cleaning.with_date(
        _read_raw_telemetry(spark, data_dir).select("locoid", "devicetime"),
        "devicetime",
    )


EVENT_DATE_SQL = "SELECT locoid, devicetime, devicetime::DATE AS date FROM telemetry"


def gps_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPS readings of timestamped samples, with (0, 0) positions set to null."""
    return inputs.samples(spark, data_dir).select("locoid", "devicetime", *GPS_CHANNELS)


GPS_CLEANING_SQL = f"""
WITH {SAMPLES_SQL} SELECT locoid, devicetime, {expand_template("#", GPS_CHANNELS)} FROM samples"""


def valid_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples with a non-null timestamp, along with their source files."""
    valid_df = cleaning.drop_null_timestamps(_read_raw_telemetry(spark, data_dir))
    return valid_df.select("locoid", "devicetime", "source_file")


VALID_TIME_FILTER_SQL = """
SELECT locoid, devicetime, source_file FROM telemetry WHERE devicetime IS NOT NULL"""


def partitioned_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned samples partitioned by date and return an inventory per source file."""
    return sample_audits.store_inventory(
        build_sample_warehouse(spark, data_dir).samples().read()
    )


PARTITIONED_PARQUET_SINK_SQL = f"WITH {SAMPLES_SQL} {INVENTORY_SQL}"


def partitioned_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned samples partitioned by date and read all partitions back."""
    return (
        build_sample_warehouse(spark, data_dir).samples().read().select(*SAMPLE_COLUMNS)
    )


PARTITIONED_PARQUET_SCAN_SQL = (
    f"WITH {SAMPLES_SQL} SELECT {expand_template('#', SAMPLE_COLUMNS)} FROM samples"
)


def sample_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and values set to null by cleaning, per unit and date."""
    return sample_audits.cleaning_audit(_read_raw_telemetry(spark, data_dir))


SAMPLE_CLEANING_AUDIT_SQL = f"""
SELECT locoid, devicetime::DATE AS date, count(*) AS samples,
    count(*) FILTER (zeros = 2) AS zero_fixes, count(*) FILTER (zeros = 1) AS half_zero_fixes,
    count(*) FILTER (isfinite(latitude) AND zeros < 2) AS fixes,
    sum(len(list_filter([{expand_template("#", CHANNELS)}], lambda v: NOT isfinite(v))))::BIGINT
        AS non_finite_readings
FROM (SELECT *, len(list_filter([latitude, longitude], lambda v: v = 0)) AS zeros FROM telemetry)
GROUP BY ALL"""


def repeated_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and conflicting samples that inflate each unit's features."""
    return sample_audits.duplicate_sample_audit(_read_raw_telemetry(spark, data_dir))


REPEATED_SAMPLE_AUDIT_SQL = f"""
WITH {SAMPLES_SQL}
SELECT locoid, sum(copies)::BIGINT AS samples, count(*) AS instants,
    count(*) FILTER (copies > 1) AS repeated_instants,
    count(*) FILTER (versions > 1) AS conflicting_instants,
    count(*) FILTER (logs > 1) AS cross_file_instants
FROM (
    SELECT locoid, count(*) AS copies, count(DISTINCT source_file) AS logs,
        count(DISTINCT (faultnum, {expand_template("#", CHANNELS)})) AS versions
    FROM finite GROUP BY locoid, devicetime
) GROUP BY locoid"""


def resolve_repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return samples deduplicated by unit and timestamp, quarantining the duplicates."""
    stored_df = write_deduplicated_samples(
        _read_raw_telemetry(spark, data_dir), Warehouse.temporary(spark)
    )
    return samples_with_duplicate_stats(stored_df).select(
        *DEDUP_KEY, *_DEDUP_OUTPUT_COLUMNS, "dropped_rows", "conflicting"
    )


RESOLVE_REPEATED_SAMPLES_SQL = f"""
WITH {SAMPLES_SQL}
SELECT locoid, devicetime, {expand_template("#", _DEDUP_OUTPUT_COLUMNS)}, count(*) OVER instant - 1 AS dropped_rows,
    count(DISTINCT [faultnum, {expand_template("#", CHANNELS)}]) OVER instant > 1 AS conflicting
FROM finite WINDOW instant AS (PARTITION BY locoid, devicetime)
QUALIFY row_number() OVER (instant ORDER BY received_at DESC, source_file DESC,
    faultnum DESC, {expand_template("# DESC NULLS LAST", CHANNELS)}) = 1"""


def channel_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's median and MAD for all 36 raw channels, exact at any sample count."""
    return baselines.channel_baselines(inputs.samples(spark, data_dir))


CHANNEL_BASELINES_SQL = f"""
WITH {SAMPLES_SQL},
readings AS (
    UNPIVOT (SELECT locoid, {expand_template("#::DOUBLE AS #", CHANNELS)} FROM samples)
    ON COLUMNS(* EXCLUDE (locoid)) INTO NAME channel VALUE value
)
SELECT locoid, channel, count(*) AS n, centre AS median, median(abs(value - centre)) AS mad
FROM (SELECT *, median(value) OVER (PARTITION BY locoid, channel) AS centre FROM readings)
GROUP BY locoid, channel, centre"""


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 36 channels for completeness, value range and out-of-range readings."""
    limits_df = inputs.table(spark, data_dir, "channels")
    return sample_audits.channel_profile(inputs.samples(spark, data_dir), limits_df)


CHANNEL_PROFILE_SQL = f"""
WITH {SAMPLES_SQL},
readings AS (
    SELECT locoid, unnest([{expand_template("'#'", CHANNELS)}]) AS channel,
        unnest([{expand_template("#::DOUBLE", CHANNELS)}]) AS value
    FROM samples
)
SELECT channel, count(value) AS filled, count(locoid) - filled AS missing,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
    count(*) FILTER (value < low_limit AND NOT isnan(low_limit)) AS below_limit,
    count(*) FILTER (value > high_limit) AS above_limit
FROM (SELECT unnest([{expand_template("'#'", CHANNELS)}]) AS channel)
LEFT JOIN readings USING (channel) LEFT JOIN channels USING (channel)
GROUP BY channel"""


def reset_safe_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily energy and distance deltas, handling minute boundaries and counter resets."""
    return sample_steps.daily_counters(inputs.samples(spark, data_dir))


def _deltas_sql(columns: tuple[str, ...], condition: str) -> str:
    return f"""{SAMPLES_SQL},
steps AS (
    SELECT locoid, date, name, max(value)::DOUBLE AS reading,
        reading - lag(reading) OVER (PARTITION BY locoid, name ORDER BY devicetime) AS step
    FROM (UNPIVOT samples ON {expand_template("#", columns)}) WHERE {condition}
    GROUP BY locoid, date, name, devicetime
)"""


RESET_SAFE_DAILY_COUNTERS_SQL = f"""
WITH {_deltas_sql(sample_steps.COUNTERS, "true")}
SELECT locoid, date, name AS counter, count(*) AS readings,
    coalesce(sum(step) FILTER (step > 0), 0) AS growth, count(*) FILTER (step < 0) AS resets
FROM steps GROUP BY ALL"""


def flag_duty_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duty cycle and off-to-on transition count per unit and equipment flag."""
    return sample_steps.flag_duty_cycles(
        cleaning.drop_null_timestamps(_read_raw_telemetry(spark, data_dir))
    )


FLAG_DUTY_CYCLES_SQL = f"""
WITH {_deltas_sql(sample_steps.EQUIPMENT_FLAGS, "value IN (0, 1)")}
SELECT locoid, name AS flag, count(*) AS instants, avg(reading) AS on_share,
    count(*) FILTER (step = 1) AS switch_ons
FROM steps GROUP BY ALL"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor reports a constant value for at least ten minutes."""
    return sensor_checks.stuck_sensor_runs(inputs.samples(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {SAMPLES_SQL},
flat AS (
    SELECT locoid, name AS channel, date_trunc('minute', devicetime) AS ts, min(value) AS level
    FROM (UNPIVOT samples ON xtempmotor1_1, xuprim_1, xadrucktr_1, xu_battery)
    GROUP BY ALL HAVING count(DISTINCT value) = 1
)
SELECT locoid, channel, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS minutes, level AS value
FROM (
    SELECT *,
        ts - to_minutes(row_number() OVER (PARTITION BY locoid, channel, level ORDER BY ts)) AS run
    FROM flat
) GROUP BY locoid, channel, level, run HAVING count(*) >= 10"""
