"""Maintenance queries: incidents, faults, trips, hotspots and sensor quality checks."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from axlewatch.operators import (
    faults,
    geography,
    incidents,
    reliability,
    sensor_checks,
    timelines,
)
from axlewatch.operators.measures import MOTORS
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import (
    MINUTES_SQL,
    SAMPLES_SQL,
    SCORED_SQL,
    expand_template,
)
from axlewatch.settings import FOREST_FEATURES, DETECTOR_WITHOUT_FOREST


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous minutes into episodes."""
    return incidents.anomaly_episodes(
        inputs.alarms(spark, data_dir), DETECTOR_WITHOUT_FOREST
    )


_EPISODES_SQL = f"""{SCORED_SQL},
alarmed AS (
    SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY locoid ORDER BY ts)) AS run
    FROM scored WHERE is_anomaly = 1
),
episode_tags AS (
    SELECT locoid, run, string_agg(tag, ';' ORDER BY position) AS listed
    FROM (SELECT DISTINCT locoid, run, tag, position FROM alarmed JOIN hits USING (locoid, ts))
    GROUP BY ALL
),
episodes AS (
    SELECT locoid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS minutes,
        max(anomaly_score) AS peak_score, listed AS anomaly_types,
        sum(fault_count)::BIGINT AS fault_samples
    FROM alarmed JOIN episode_tags USING (locoid, run) GROUP BY locoid, run, listed
)"""

ANOMALY_EPISODES_SQL = f"WITH {_EPISODES_SQL} FROM episodes"


def anomaly_sample_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw samples around each episode for diagnosis and summarise them per episode."""
    episodes_df = anomaly_episodes(spark, data_dir)
    context_df = incidents.episode_samples(
        inputs.table(spark, data_dir, "telemetry"), episodes_df
    )
    stored_df = (
        Warehouse.temporary(spark).table("episode_samples").overwrite(context_df)
    )
    return incidents.summarise_episode_samples(stored_df)


ANOMALY_SAMPLE_CONTEXT_SQL = f"""
WITH {_EPISODES_SQL}
SELECT locoid, start_ts, count(*) AS samples, min(devicetime) AS first_time,
    max(devicetime) AS last_time, max(xtempmotor1_1) AS max_temp, max(xuprim_1) AS max_current,
    min(xadrucktr_1) AS min_pressure, min(xu_battery) AS min_battery
FROM episodes JOIN samples USING (locoid)
WHERE devicetime >= start_ts - to_minutes(5) AND devicetime < end_ts + to_minutes(6)
GROUP BY ALL"""


def anomaly_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence statistics for anomaly tags raised in the same minute."""
    return incidents.tag_cooccurrence(
        inputs.alarms(spark, data_dir), DETECTOR_WITHOUT_FOREST
    )


ANOMALY_TAG_PAIRS_SQL = f"""
WITH {SCORED_SQL}, counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS own FROM hits)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS minutes,
    count(*) / (a.own + b.own - count(*)) AS jaccard,
    count(*) * (SELECT count(*) FROM scored) / (a.own * b.own) AS lift
FROM counted a JOIN counted b USING (locoid, ts) WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.own, b.own"""


def daily_unit_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health metrics per unit, with a rolling 7-day anomaly rate and fleet rank."""
    return incidents.daily_unit_health(inputs.alarms(spark, data_dir))


DAILY_UNIT_HEALTH_SQL = f"""
WITH {SCORED_SQL}
SELECT *, 100 * sum(anomalies) OVER lately / sum(minutes) OVER lately AS anomaly_rate_7d,
    (rank() OVER (PARTITION BY date ORDER BY anomalies DESC))::INT AS fleet_rank
FROM (
    SELECT locoid, date, count(*) AS minutes, sum(is_anomaly)::BIGINT AS anomalies,
        sum(fault_count)::BIGINT AS fault_samples
    FROM scored GROUP BY ALL
) WINDOW lately AS (PARTITION BY locoid ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)"""


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise fault samples into episodes with a start time, end time and fault code."""
    return faults.fault_episodes(inputs.table(spark, data_dir, "telemetry"))


FAULT_EPISODES_SQL = f"""
WITH {SAMPLES_SQL},
marked AS (
    SELECT *, devicetime - lag(devicetime) OVER (PARTITION BY locoid, faultnum ORDER BY devicetime)
        > to_seconds(120) AS starts
    FROM samples WHERE faultnum > 0
)
SELECT locoid, faultnum, min(devicetime) AS start_time, max(devicetime) AS end_time,
    count(*) AS samples
FROM (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY locoid, faultnum ORDER BY devicetime) AS run
    FROM marked
) GROUP BY locoid, faultnum, run"""


def fault_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fault codes across the fleet and identify the most affected unit for each."""
    return faults.fault_code_ranking(inputs.table(spark, data_dir, "telemetry"))


FAULT_CODE_RANKING_SQL = f"""
WITH {SAMPLES_SQL},
per_unit AS (
    SELECT faultnum, locoid, count(*) AS n, count(DISTINCT date_trunc('minute', devicetime)) AS m
    FROM samples WHERE faultnum > 0 GROUP BY ALL
)
SELECT faultnum, (row_number() OVER ranking)::INT AS place, sum(n)::BIGINT AS samples,
    sum(m)::BIGINT AS minutes, count(*) AS units, first(locoid ORDER BY m DESC, locoid) AS top_unit,
    100 * sum(sum(m)) OVER ranking / sum(sum(m)) OVER () AS cumulative_pct
FROM per_unit GROUP BY faultnum WINDOW ranking AS (ORDER BY sum(m) DESC, faultnum)"""


def warning_before_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest anomaly in the hour before each fault onset, with its lead time."""
    return faults.fault_warning_lead_times(inputs.alarms(spark, data_dir))


WARNING_BEFORE_FAULTS_SQL = f"""
WITH {SCORED_SQL},
faulty AS (FROM scored WHERE fault_count > 0),
onsets AS (FROM faulty f ANTI JOIN faulty p ON f.locoid = p.locoid AND f.ts = p.ts + to_minutes(1))
SELECT o.locoid, o.ts, o.max_faultnum, max(w.ts) AS warning_ts,
    date_diff('minute', max(w.ts), o.ts) AS lead_minutes,
    arg_max(w.anomaly_types, w.ts) AS warning_types
FROM onsets o LEFT JOIN (FROM scored WHERE is_anomaly = 1) w
ON o.locoid = w.locoid AND w.ts < o.ts AND w.ts >= o.ts - to_minutes(60)
GROUP BY o.locoid, o.ts, o.max_faultnum"""


def tag_fault_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anomaly tag's precision as a fault predictor and its lift over the base rate."""
    return faults.tag_fault_precision(
        inputs.alarms(spark, data_dir), DETECTOR_WITHOUT_FOREST
    )


TAG_FAULT_PRECISION_SQL = f"""
WITH {SCORED_SQL},
outcomes AS (
    SELECT locoid, ts, EXISTS (
        FROM minutes f WHERE f.locoid = m.locoid AND f.fault_count > 0
            AND f.ts > m.ts AND f.ts <= m.ts + to_minutes(10)
    ) AS is_followed
    FROM minutes m
)
SELECT *, followed_share / nullif(base_rate, 0) AS lift
FROM (
    SELECT tag, count(ts) AS tagged, count(ts) FILTER (is_followed) AS followed,
        avg(is_followed::INT) AS followed_share,
        (SELECT avg(is_followed::INT) FROM outcomes) AS base_rate
    FROM tags LEFT JOIN (hits JOIN outcomes USING (locoid, ts)) USING (tag) GROUP BY tag
)"""


def anomaly_hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anomalies on a 1/8-degree latitude/longitude grid."""
    return geography.hotspot_grid(inputs.alarms(spark, data_dir))


ANOMALY_HOTSPOT_GRID_SQL = f"""
WITH {SCORED_SQL}
SELECT floor(8 * avg_lat)::INT AS cell_lat, floor(8 * avg_lon)::INT AS cell_lon,
    count(*) AS minutes, sum(is_anomaly)::BIGINT AS anomalies,
    100 * avg(is_anomaly) AS anomaly_rate, count(DISTINCT locoid) AS units,
    count(DISTINCT locoid) FILTER (is_anomaly = 1) AS alarmed_units
FROM scored WHERE abs(avg_lat) <= 90 AND abs(avg_lon) <= 180 GROUP BY ALL"""


def anomaly_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with above-average anomaly rates into regions for inspection."""
    return geography.hotspot_regions(anomaly_hotspot_grid(spark, data_dir))


ANOMALY_HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE grid AS ({ANOMALY_HOTSPOT_GRID_SQL}),
hot AS (
    SELECT cell_lat AS lat, cell_lon AS lon, anomalies FROM grid
    QUALIFY anomalies * sum(minutes) OVER () > minutes * sum(anomalies) OVER ()
),
reached AS (
    SELECT lat AS cell_lat, lon AS cell_lon, * FROM hot
    UNION
    SELECT cell_lat, cell_lon, hot.* FROM reached JOIN hot
    ON abs(reached.lat - hot.lat) <= 1 AND abs(reached.lon - hot.lon) <= 1
)
SELECT cell_lat, cell_lon, min(lat) AS region_lat, first(lon ORDER BY lat, lon) AS region_lon,
    count(*) AS region_cells, sum(anomalies)::BIGINT AS region_anomalies
FROM reached GROUP BY ALL"""


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's trips with their distance, energy, top speed and anomaly count."""
    return timelines.trip_segments(inputs.alarms(spark, data_dir))


TRIP_SEGMENTS_SQL = f"""
WITH {SCORED_SQL},
marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY locoid ORDER BY ts) > to_minutes(5) AS starts
    FROM scored WHERE pct_moving > 0.5
)
SELECT locoid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS moving_minutes,
    sum(distance_km) AS distance_km, sum(energy_consumption) AS energy_kwh,
    max(max_speed) AS top_speed, sum(is_anomaly)::BIGINT AS anomalies
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY locoid ORDER BY ts) AS run FROM marked)
GROUP BY locoid, run"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a unit sent no data."""
    return timelines.reporting_gaps(inputs.minutes(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH {MINUTES_SQL}
SELECT locoid, ts + to_minutes(1) AS gap_start, lead(ts) OVER unit AS gap_end,
    date_diff('minute', gap_start, gap_end) AS missing_minutes,
    least(pct_moving, lead(pct_moving) OVER unit) > 0.5 AS while_moving
FROM minutes WINDOW unit AS (PARTITION BY locoid ORDER BY ts) QUALIFY missing_minutes > 0"""


def silent_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units whose current reporting gap exceeds their longest previous gap."""
    return timelines.silent_units(inputs.minutes(spark, data_dir))


SILENT_UNITS_SQL = f"""
WITH {SCORED_SQL}
SELECT locoid, max(ts) AS last_seen, coalesce(max(elapsed_minutes) - 1, 0) AS longest_gap_minutes,
    date_diff('minute', last_seen, max(max(ts)) OVER ()) AS silent_minutes
FROM changes GROUP BY locoid QUALIFY silent_minutes > longest_gap_minutes"""


def short_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's per-minute motor temperature, linearly interpolating short gaps."""
    return timelines.interpolate_temperature(inputs.minutes(spark, data_dir))


SHORT_GAP_INTERPOLATION_SQL = f"""
WITH {MINUTES_SQL},
known AS (
    SELECT locoid, ts AS start, temp_motor1_1_mean AS value,
        date_diff('minute', ts, lead(ts) OVER unit) AS gap, lead(value) OVER unit - value AS rise
    FROM minutes WHERE value IS NOT NULL WINDOW unit AS (PARTITION BY locoid ORDER BY ts)
)
SELECT locoid, start + to_minutes(step) AS ts,
    value + coalesce(rise * step / gap, 0) AS temperature, step > 0 AS interpolated
FROM (SELECT *, unnest(range(if(gap <= 10, gap, 1))) AS step FROM known)"""


def gps_wheel_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's GPS distance with the distance derived from wheel speed."""
    return geography.gps_wheel_distance_check(inputs.minutes(spark, data_dir))


GPS_WHEEL_DISTANCE_CHECK_SQL = f"""
WITH {MINUTES_SQL},
points AS (
    SELECT locoid, ts, avg_speed_loco AS speed, radians(avg_lat) AS lat, radians(avg_lon) AS lon,
        [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)] AS direction
    FROM minutes WHERE avg_lat + avg_lon + avg_speed_loco IS NOT NULL
),
legs AS (
    SELECT a.locoid, 2 * 6371 * asin(least(list_distance(a.direction, b.direction) / 2, 1)) AS gps,
        (a.speed + b.speed) / 120 AS wheel
    FROM points a JOIN points b ON a.locoid = b.locoid AND b.ts = a.ts + to_minutes(1)
)
SELECT locoid, count(*) AS steps, count(*) FILTER (gps > 5) AS jumps,
    {expand_template("coalesce(sum(#) FILTER (gps <= 5), 0) AS #_km", ["gps", "wheel"])},
    if(gps_km > 0.1, wheel_km / gps_km, NULL) AS wheel_ratio
FROM legs GROUP BY locoid"""


def motor_temperature_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each motor's temperature with the median of the unit's six motors."""
    return sensor_checks.motor_temperature_imbalance(inputs.minutes(spark, data_dir))


MOTOR_TEMPERATURE_IMBALANCE_SQL = f"""
WITH {MINUTES_SQL},
motors AS (
    SELECT locoid, ts, unnest([{expand_template("'#'", MOTORS)}]) AS motor,
        unnest([{expand_template("temp_motor#_mean", MOTORS)}]) AS mean,
        unnest([{expand_template("temp_motor#_max", MOTORS)}]) AS peak
    FROM minutes
)
SELECT locoid, motor, count(*) AS minutes, avg(excess) AS mean_offset, max(excess) AS max_offset,
    count(*) FILTER (peak > 120) AS overheated_minutes
FROM (SELECT *, mean - median(mean) OVER (PARTITION BY locoid, ts) AS excess FROM motors)
WHERE mean IS NOT NULL GROUP BY ALL"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the ten model features."""
    return sensor_checks.feature_correlations(inputs.minutes(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"WITH {MINUTES_SQL} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count({a} + {b}) AS n,
        nullif(corr({a}, {b}), 'NaN') AS correlation
    FROM minutes WHERE pct_moving > 0.5"""
    for a, b in combinations(sorted(FOREST_FEATURES), 2)
)


def fault_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's Kaplan-Meier survival curve for fault-free operating minutes."""
    return reliability.fault_free_survival(inputs.minutes(spark, data_dir))


FAULT_FREE_SURVIVAL_SQL = f"""
WITH {MINUTES_SQL},
numbered AS (
    SELECT locoid, fault_count, row_number() OVER (PARTITION BY locoid ORDER BY ts) AS place,
        place - row_number() OVER (PARTITION BY locoid, fault_count = 0 ORDER BY ts) AS spell,
        count(*) OVER (PARTITION BY locoid) AS last_place
    FROM minutes
),
lengths AS (
    SELECT spell_minutes, sum(count(*)) OVER (ORDER BY spell_minutes DESC)::BIGINT AS at_risk,
        count(*) FILTER (fails) AS failed, count(*) FILTER (NOT fails) AS unfinished
    FROM (
        SELECT count(*) AS spell_minutes, max(place) < max(last_place) AS fails
        FROM numbered WHERE fault_count = 0 GROUP BY locoid, spell
    ) GROUP BY spell_minutes
)
SELECT *, product(1 - failed / at_risk) OVER (ORDER BY spell_minutes) AS survival FROM lengths"""
