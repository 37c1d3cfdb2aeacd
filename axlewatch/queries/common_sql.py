"""Common table expressions (CTEs) shared by the queries' SQL statements."""

from axlewatch.schema import CHANNELS, DECLARED_COLUMNS
from axlewatch.settings import FOREST_FEATURES, MAD_FEATURES


def expand_template(template: str, names: tuple[str, ...] | list[str]) -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("#", name) for name in names)


FINITE_SQL = f"""
finite AS (
    SELECT * REPLACE ({expand_template("if(isfinite(#), #, NULL) AS #", CHANNELS)}),
        devicetime::DATE AS date
    FROM raw WHERE devicetime IS NOT NULL
),
samples AS (
    SELECT * REPLACE (
        {expand_template("if(latitude = 0 AND longitude = 0, NULL, #) AS #", CHANNELS[:3])}
    )
    FROM finite
)"""

SAMPLES_SQL = f"raw AS (FROM telemetry), {FINITE_SQL}"


def _statistics_sql(prefix: str, channel: str, suffixes: str) -> list[str]:
    agg_functions = {"mean": "avg", "std": "stddev_samp"}
    return [
        f"{agg_functions.get(s, s)}({channel}) AS {prefix}_{s}"
        for s in suffixes.split()
    ]


def _sensor_statistics_sql() -> str:
    columns = []
    for motor in (f"{a}_{b}" for a in "123" for b in "12"):
        suffixes = "mean max std" if motor == "1_1" else "mean max"
        columns += _statistics_sql(f"temp_motor{motor}", f"xtempmotor{motor}", suffixes)
    for a, b in ((a, b) for a in "12" for b in "12"):
        columns += _statistics_sql(
            f"temp_trans{a}_{b}", f"xatmp{a}oeltr_{b}", "mean max"
        )
    columns += _statistics_sql("current_u", "xuprim_1", "mean max std")
    columns += _statistics_sql("current_i", "xiprim_1", "mean max")
    columns += _statistics_sql("current_bur", "xaibur", "mean max")
    columns += _statistics_sql("pressure_tr1", "xadrucktr_1", "mean min std")
    columns += _statistics_sql("pressure_tr2", "xadrucktr_2", "mean min")
    for b in "12":
        columns += _statistics_sql(f"pressure_sr{b}", f"xadrucksr_{b}", "mean")
    columns += _statistics_sql("pressure_brake", "xprautobkln", "mean")
    for b in "12":
        columns += _statistics_sql(f"pressure_cv{b}", f"xpressurecv_{b}", "mean")
    return ", ".join(columns)


def features_sql(width_minutes: int = 1) -> str:
    """Return the SQL that builds the feature table from ``samples``."""
    return f"""
    SELECT *,
        if(distance_km > 0.1::FLOAT, energy_consumption / distance_km, NULL) AS energy_efficiency,
        temp_motor1_1_mean - lag(temp_motor1_1_mean) OVER unit AS temp_motor1_1_rate
    FROM (
        SELECT locoid, time_bucket(to_minutes({width_minutes}), devicetime) AS ts,
            {expand_template("#(gpsspeed) AS #_speed", ["avg", "max"])},
            {expand_template("#(xspeedloco) AS #_speed_loco", ["avg", "max"])},
            count(*) FILTER (gpsspeed > 5) / count(*) AS pct_moving,
            avg(latitude) AS avg_lat, avg(longitude) AS avg_lon,
            (count(latitude) / count(*))::FLOAT AS gps_availability,
            {_sensor_statistics_sql()},
            max(xenergkwh_plus) - min(xenergkwh_plus) AS energy_consumption,
            max(odometerk) - min(odometerk) AS distance_km,
            {", ".join(_statistics_sql("battery_volt", "xu_battery", "mean min"))},
            avg(xte_be_loco) AS temp_be_loco_mean,
            count(*) FILTER (faultnum > 0) AS fault_count, max(faultnum) AS max_faultnum,
            count(*) AS sample_count
        FROM samples GROUP BY ALL
    )
    WINDOW unit AS (PARTITION BY locoid ORDER BY ts)"""


MINUTES_SQL = f"{SAMPLES_SQL}, minutes AS ({features_sql()})"

# Depends on the ``minutes`` CTE. ``rule_tests`` has one row per minute and rule, ``readings`` per
# minute and tested feature, and ``hits`` per minute and triggered tag.
DETECTION_SQL = f"""
changes AS (
    SELECT *, abs(avg_speed - lag(avg_speed) OVER unit) AS speed_change,
        date_diff('minute', lag(ts) OVER unit, ts) AS elapsed_minutes
    FROM minutes WINDOW unit AS (PARTITION BY locoid ORDER BY ts)
),
rules(position, tag, direction, bound) AS (
    VALUES (1, 'HIGH_TEMP', 1, 120), (2, 'TEMP_SPIKE', 1, 5), (3, 'CURRENT_UNSTABLE', 1, 50),
        (4, 'LOW_BATTERY', -1, 90), (5, 'SPEED_JUMP', 1, 20), (6, 'LOW_PRESSURE', -1, 4)
),
rule_tests AS (
    SELECT *, coalesce(direction * value > direction * bound, false) AS fires
    FROM (
        SELECT locoid, ts, elapsed_minutes, unnest(range(1, 7)) AS position,
            unnest([temp_motor1_1_max, abs(temp_motor1_1_rate), current_u_std, battery_volt_min,
                speed_change, pressure_tr1_min]) AS value
        FROM changes
    ) JOIN rules USING (position)
),
readings AS (
    UNPIVOT (SELECT locoid, ts, {expand_template("#", MAD_FEATURES)} FROM minutes)
    ON {expand_template("#", MAD_FEATURES)} INTO NAME feature VALUE value
),
baselines AS (
    SELECT locoid, feature, count(*) AS n, centre AS median, median(abs(value - centre)) AS mad
    FROM (SELECT *, median(value) OVER (PARTITION BY locoid, feature) AS centre FROM readings)
    GROUP BY locoid, feature, centre
),
outliers AS (
    SELECT locoid, ts, feature, value, abs(value - median) / (1.4826::DOUBLE * mad) AS z_score,
        'MAD_' || upper(feature) AS tag
    FROM readings JOIN baselines USING (locoid, feature)
    WHERE n > 10 AND mad > 0 AND z_score > 3.5
),
tags AS (
    SELECT position, tag FROM rules
    UNION ALL
    SELECT unnest([7, 8, 9]), unnest([{expand_template("'MAD_' || upper('#')", MAD_FEATURES)}])
),
hits AS (
    FROM (
        SELECT locoid, ts, tag FROM rule_tests WHERE fires
        UNION ALL SELECT locoid, ts, tag FROM outliers
    ) JOIN tags USING (tag)
),
scored AS (
    SELECT changes.*, ts::DATE AS date,
        coalesce(by_rule, 0) AS anomaly_rule, coalesce(by_mad, 0) AS anomaly_mad,
        coalesce(listed, '') AS anomaly_types, 3 * anomaly_rule + 2 * anomaly_mad AS anomaly_score,
        (listed IS NOT NULL)::INT AS is_anomaly
    FROM changes LEFT JOIN (
        SELECT locoid, ts, (min(position) <= 6)::INT AS by_rule, (max(position) > 6)::INT AS by_mad,
            string_agg(tag, ';' ORDER BY position) AS listed
        FROM hits GROUP BY ALL
    ) USING (locoid, ts)
)"""

SCORED_SQL = f"{MINUTES_SQL}, {DETECTION_SQL}"

TRAINING_ROWS_SQL = f"""{MINUTES_SQL},
training AS (
    SELECT locoid, ts, {expand_template("#::DOUBLE AS #", FOREST_FEATURES)}
    FROM minutes WHERE pct_moving > 0.5 QUALIFY count(*) OVER (PARTITION BY locoid) > 50
),
filled AS (
    SELECT locoid, ts, {expand_template("coalesce(#, median(#) OVER unit) AS #", FOREST_FEATURES)}
    FROM training WINDOW unit AS (PARTITION BY locoid)
)"""

_CP1252_HIGH = bytes(range(0x80, 0xA0)).decode("cp1252", errors="replace")

DECLARED_NAMES_SQL = "[" + expand_template("'#'", DECLARED_COLUMNS) + "]"


def log_records_sql(archive: str = "log_files") -> str:
    """Return an archive's ``headers``, ``cells``, ``records``, ``files`` and ``samples`` CTEs."""
    return f"""
logs AS (
    SELECT file_path, modified_at, coalesce(array_to_string(list_transform(
        list_transform(regexp_extract_all(hex(content), '..'), lambda h: ('0x' || h)::INT),
        lambda b: if(b BETWEEN 128 AND 159, substr('{_CP1252_HIGH}', b - 127, 1), chr(b))
    ), ''), '') AS text
    FROM {archive} WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
),
lines AS (
    SELECT file_path, line_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda f: if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_extract(f, '^"(?:[^"]|"")*"?(.*)', 1), f)
    ) AS fields
    FROM (
        SELECT file_path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(text || chr(10), '\\r?\\n') AS parts FROM logs)
    ) WHERE line != ''
),
headers AS (
    SELECT file_path, min(line_no) AS header_no,
        list_transform(arg_min(fields, line_no), lambda f: lower(f)) AS names
    FROM lines GROUP BY file_path
),
cells AS (
    SELECT file_path, line_no, name,
        if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, field) AS text,
        try_cast(text AS DOUBLE) AS number, too_long
    FROM (
        SELECT file_path, line_no, len(fields) > len(names) AS too_long, unnest(names) AS name,
            unnest(list_transform(names, lambda n, i: list_position(names, n) = i)) AS is_first,
            unnest(fields) AS field
        FROM lines JOIN headers USING (file_path) WHERE line_no > header_no
    ) WHERE is_first
),
records AS (
    SELECT file_path, line_no,
        max(try_cast(text AS BIGINT)) FILTER (name = 'locoid' AND number % 1 = 0) AS locoid,
        max(try_cast(text AS TIMESTAMP)) FILTER (name = 'devicetime'
            AND regexp_full_match(text, '[0-9-]{{10}}[ T]([01].|2[0-3]):..:..(\\.[0-9]+)?')
        ) AS devicetime,
        max(try_cast(text AS SMALLINT)) FILTER (name = 'faultnum' AND number % 1 = 0) AS faultnum,
        {expand_template("max(try_cast(text AS FLOAT)) FILTER (name = '#') AS #", CHANNELS)},
        CASE WHEN bool_or(too_long) THEN 'too_many_fields'
            WHEN locoid IS NULL THEN 'locoid'
            WHEN faultnum IS NULL THEN 'faultnum'
            WHEN devicetime IS NULL AND count(text) FILTER (name = 'devicetime') > 0
                THEN 'devicetime'
            WHEN count(text) FILTER (number IS NULL AND name IN ({expand_template("'#'", CHANNELS)})) > 0
                THEN 'reading'
        END AS reason
    FROM cells GROUP BY file_path, line_no
),
files AS (
    SELECT file_path, coalesce(list_contains(any_value(names), 'devicetime'), false) AS has_time,
        has_time AND count(reason) = 0 AS ok, count(line_no) AS records,
        if(ok, count(devicetime), 0) AS stored_rows
    FROM logs LEFT JOIN headers USING (file_path) LEFT JOIN records USING (file_path)
    GROUP BY file_path
),
raw AS (
    SELECT file_path[:-5] AS source_file, {expand_template("#", DECLARED_COLUMNS)}
    FROM records JOIN files USING (file_path) WHERE ok
), {FINITE_SQL}"""


LOGS_SQL = log_records_sql()

# Depends on the ``samples`` CTE.
INVENTORY_SQL = """
SELECT source_file, date, count(*) AS row_count, min(devicetime) AS first_time,
    max(devicetime) AS last_time, count(latitude) AS fixes, avg(xtempmotor1_1) AS avg_temp
FROM samples GROUP BY ALL"""
