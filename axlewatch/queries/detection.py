"""Queries on the three detection layers and their combined score."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators import alarm_profiles, baselines, rules, scoring
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.operators.measures import MEASURE_NAMES
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import SCORED_SQL, expand_template


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 65-column scored table of per-minute features, flags, tags and scores."""
    return inputs.scored(spark, data_dir, MEASURE_NAMES)


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three layer flags, weighted score and anomaly flag per unit and minute."""
    return inputs.scored(spark, data_dir).select(
        *BUCKET_KEY,
        "anomaly_rule",
        "anomaly_mad",
        "anomaly_ml",
        "anomaly_score",
        "is_anomaly",
    )


def anomaly_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly tags from all three layers per unit and minute."""
    return inputs.scored(spark, data_dir).select(*BUCKET_KEY, "anomaly_types")


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute isolation forest flag; 0 if the unit is stationary or has no model."""
    return inputs.scored(spark, data_dir).select(*BUCKET_KEY, "anomaly_ml")


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored minutes, the anomalies and the minutes flagged by each layer."""
    return scoring.anomaly_summary(inputs.scored(spark, data_dir))


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six threshold rules for each unit and minute."""
    return rules.rule_flags(inputs.minutes(spark, data_dir))


RULE_FLAGS_SQL = f"""
WITH {SCORED_SQL}
SELECT locoid, ts, temp_motor1_1_rate, speed_change,
    {expand_template("bool_or(fires AND lower(tag) = '#') AS #", [rule.tag.lower() for rule in rules.RULES])},
    bool_or(fires)::INT AS anomaly_rule
FROM changes JOIN rule_tests USING (locoid, ts) GROUP BY ALL"""


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes flagged by each rule across the fleet."""
    return rules.rule_hit_counts(inputs.minutes(spark, data_dir))


RULE_HIT_COUNTS_SQL = f"""
WITH {SCORED_SQL}
SELECT tag, count(ts) AS hits FROM rules LEFT JOIN hits USING (tag) GROUP BY tag"""


def _get_rule_alerts(spark: SparkSession, data_dir: str, rule: rules.Rule) -> DataFrame:
    return rules.rule_alerts(inputs.minutes(spark, data_dir), rules=(rule,))


RULE_ALERTS_SQL = (
    f"WITH {SCORED_SQL} SELECT locoid, ts, tag, value FROM rule_tests WHERE fires"
)


def rule_high_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where the first motor's peak temperature exceeds 120 degrees Celsius."""
    return _get_rule_alerts(spark, data_dir, rules.HIGH_TEMP)


RULE_HIGH_TEMP_SQL = f"{RULE_ALERTS_SQL} AND tag = 'HIGH_TEMP'"


def rule_temp_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where the motor temperature rose or fell by more than 5 degrees Celsius."""
    return _get_rule_alerts(spark, data_dir, rules.TEMP_SPIKE)


RULE_TEMP_SPIKE_SQL = f"{RULE_ALERTS_SQL} AND tag = 'TEMP_SPIKE'"


def rule_current_unstable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where the standard deviation of the current exceeds 50 A."""
    return _get_rule_alerts(spark, data_dir, rules.CURRENT_UNSTABLE)


RULE_CURRENT_UNSTABLE_SQL = f"{RULE_ALERTS_SQL} AND tag = 'CURRENT_UNSTABLE'"


def rule_low_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where the battery voltage drops below 90 V."""
    return _get_rule_alerts(spark, data_dir, rules.LOW_BATTERY)


RULE_LOW_BATTERY_SQL = f"{RULE_ALERTS_SQL} AND tag = 'LOW_BATTERY'"


def rule_speed_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where the mean speed changed by more than 20 km/h."""
    return _get_rule_alerts(spark, data_dir, rules.SPEED_JUMP)


RULE_SPEED_JUMP_SQL = f"{RULE_ALERTS_SQL} AND tag = 'SPEED_JUMP'"


def rule_low_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where the first transformer's pressure drops below 4 bar."""
    return _get_rule_alerts(spark, data_dir, rules.LOW_PRESSURE)


RULE_LOW_PRESSURE_SQL = f"{RULE_ALERTS_SQL} AND tag = 'LOW_PRESSURE'"


def gap_aware_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real temperature spikes and speed jumps from those caused by data gaps."""
    return rules.gap_aware_rate_alerts(inputs.minutes(spark, data_dir))


GAP_AWARE_RATE_ALERTS_SQL = f"""
WITH {SCORED_SQL}
SELECT locoid, ts, tag, value AS change, elapsed_minutes,
    value / elapsed_minutes AS change_per_minute, change_per_minute > bound AS confirmed
FROM rule_tests WHERE fires AND tag IN ('TEMP_SPIKE', 'SPEED_JUMP')"""


def median_mad_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's exact median and MAD of motor temperature, current and pressure."""
    return baselines.median_mad_baselines(inputs.minutes(spark, data_dir))


MEDIAN_MAD_BASELINES_SQL = f"WITH {SCORED_SQL} FROM baselines"


def mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are MAD outliers relative to the unit's own history."""
    return baselines.mad_outliers(inputs.minutes(spark, data_dir))


MAD_OUTLIERS_SQL = f"WITH {SCORED_SQL} FROM outliers"


def trailing_mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are MAD outliers relative to the unit's previous seven days."""
    return baselines.trailing_mad_outliers(inputs.minutes(spark, data_dir))


TRAILING_MAD_OUTLIERS_SQL = f"""
WITH {SCORED_SQL},
history AS (
    SELECT *, median(value) OVER (PARTITION BY locoid, feature, date) AS centre
    FROM (SELECT locoid, feature, value, ts::DATE + unnest(range(1, 8))::INT AS date FROM readings)
),
weekly AS (
    SELECT locoid, feature, date, centre, count(*) AS baseline_n,
        median(abs(value - centre)) AS spread
    FROM history GROUP BY locoid, feature, date, centre
)
SELECT locoid, ts, feature, value, baseline_n,
    abs(value - centre) / (1.4826::DOUBLE * spread) AS z_score
FROM (SELECT *, ts::DATE AS date FROM readings) JOIN weekly USING (locoid, feature, date)
WHERE baseline_n > 10 AND spread > 0 AND z_score > 3.5"""


def fleet_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's medians with the fleet medians and flag outliers."""
    return baselines.fleet_peer_outliers(inputs.minutes(spark, data_dir))


FLEET_PEER_OUTLIERS_SQL = f"""
WITH {SCORED_SQL}
SELECT *, median(abs(unit_median - fleet_median)) OVER (PARTITION BY feature) AS fleet_mad,
    (unit_median - fleet_median) / nullif(1.4826::DOUBLE * fleet_mad, 0) AS z_score,
    coalesce(abs(z_score) > 3.5, false) AS is_outlier
FROM (
    SELECT locoid, feature, median AS unit_median,
        median(median) OVER (PARTITION BY feature) AS fleet_median
    FROM baselines WHERE n > 10
)"""


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's baseline mean and standard deviation by iterative sigma clipping."""
    return baselines.sigma_clipped_baselines(inputs.minutes(spark, data_dir))


CLIPPED_BASELINES_SQL = f"""
WITH RECURSIVE {SCORED_SQL},
clipping AS (
    SELECT locoid, feature, count(*) AS n, 0 AS rounds, list(value) AS remaining
    FROM readings GROUP BY locoid, feature
    UNION ALL
    SELECT locoid, feature, n, rounds + 1,
        list_filter(remaining, lambda v: abs(v - centre) <= 3 * spread) AS fewer
    FROM (
        SELECT *, list_avg(remaining) AS centre, list_stddev_samp(remaining) AS spread FROM clipping
    ) WHERE rounds < 10 AND spread > 0 AND len(fewer) < len(remaining)
)
SELECT locoid, feature, n, len(remaining) AS kept, rounds, list_avg(remaining) AS clipped_mean,
    list_stddev_samp(remaining) AS clipped_std
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY locoid, feature)"""


def alarm_profile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes and units that each candidate alarm profile would flag."""
    profiles_df = inputs.table(spark, data_dir, "alarm_profiles")
    return alarm_profiles.alarm_profile_sweep(
        inputs.minutes(spark, data_dir), profiles_df
    )


ALARM_PROFILE_SWEEP_SQL = f"""
WITH {SCORED_SQL},
quantities AS (
    FROM changes LEFT JOIN (
        SELECT locoid, ts, max(abs(value - median) / (1.4826::DOUBLE * mad)) AS z_score
        FROM readings JOIN baselines USING (locoid, feature) WHERE n > 10 AND mad > 0 GROUP BY ALL
    ) USING (locoid, ts)
),
alarms AS (
    SELECT profile_id, locoid, z_score > coalesce(nullif(mad_threshold, 'NaN'), 3.5) AS by_mad,
        temp_motor1_1_max > coalesce(nullif(temp_motor_max, 'NaN'), 120)
        OR abs(temp_motor1_1_rate) > coalesce(nullif(temp_motor_rate_max, 'NaN'), 5)
        OR current_u_std > coalesce(nullif(current_std_max, 'NaN'), 50)
        OR battery_volt_min < coalesce(nullif(battery_min, 'NaN'), 90)
        OR speed_change > coalesce(nullif(speed_jump_max, 'NaN'), 20)
        OR pressure_tr1_min < coalesce(nullif(pressure_min, 'NaN'), 4) AS by_rule
    FROM (
        SELECT *, unnest((SELECT list(p) FROM alarm_profiles p), recursive := true) FROM quantities
    )
    WHERE by_rule OR by_mad
)
SELECT profile_id, count(*) FILTER (by_rule) AS rule_rows, count(*) FILTER (by_mad) AS mad_rows,
    count(locoid) AS anomalies, count(DISTINCT locoid) AS alarmed_units
FROM alarm_profiles LEFT JOIN alarms USING (profile_id) GROUP BY profile_id"""


def suggested_alarm_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's current threshold and the threshold that would flag 0.5% of minutes."""
    return alarm_profiles.suggested_limits(inputs.minutes(spark, data_dir))


SUGGESTED_ALARM_LIMITS_SQL = f"""
WITH {SCORED_SQL},
cuts AS (
    SELECT tag, quantile_cont(value, [0.005, 0.995])[if(direction = 1, 2, 1)] AS suggested_limit
    FROM rule_tests GROUP BY tag, direction
)
SELECT tag, count(value) AS minutes, bound::DOUBLE AS present_limit,
    count(*) FILTER (fires) AS present_hits, suggested_limit,
    count(*) FILTER (direction * value > direction * suggested_limit) AS suggested_hits
FROM rules LEFT JOIN rule_tests USING (tag, direction, bound) LEFT JOIN cuts USING (tag)
GROUP BY ALL"""
