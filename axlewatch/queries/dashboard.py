"""Queries for the dashboard's filters, KPIs and charts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.operators import scoring, views
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.features import BUCKET_KEY, build_features
from axlewatch.operators.view_pages import summarise_pages
from axlewatch.operators.view_requests import RequestViews
from axlewatch.plans.dashboard import dashboard_tables, headline_metrics
from axlewatch.plans.given_tables import write_table_reports, write_request_pages
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import detection, inputs
from axlewatch.queries.common_sql import (
    MINUTES_SQL,
    SAMPLES_SQL,
    SCORED_SQL,
    expand_template,
)
from axlewatch.settings import DETECTOR_WITHOUT_FOREST
from axlewatch.sources.scratch import scratch_folder

_CHART_COLUMNS = (*BUCKET_KEY, *views.KEY_READINGS, "is_anomaly")

# KPI aggregates. The input view must have ``ts`` and ``threshold`` columns.
_KPIS_SQL = """
count(DISTINCT locoid) AS units_reporting, count(ts) AS minutes,
count(ts) FILTER (anomaly_score >= threshold) AS anomalies,
100 * anomalies / nullif(count(ts), 0) AS anomaly_pct,
coalesce(sum(fault_count), 0)::BIGINT AS total_faults, avg(temp_motor1_1_mean) AS avg_motor_temp"""


def dashboard_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scores, write every page of the default view, and return its headline metrics."""
    warehouse = Warehouse.temporary(spark)
    scored = warehouse.scored().overwrite(
        with_date(detection.detect_anomalies(spark, data_dir))
    )
    return headline_metrics(
        warehouse.publish("dashboard", dashboard_tables(scored))
    ).select(
        "min_date",
        "max_date",
        "total_units",
        "units_reporting",
        "last_unit",
        "minutes",
        "anomalies",
        "anomaly_pct",
        "total_faults",
        "avg_motor_temp",
    )


DASHBOARD_DEFAULT_VIEW_SQL = f"""
WITH {SCORED_SQL},
shown AS (SELECT *, 2 AS threshold FROM scored QUALIFY dense_rank() OVER (ORDER BY locoid) <= 5)
SELECT (SELECT min(date) FROM scored) AS min_date, (SELECT max(date) FROM scored) AS max_date,
    (SELECT count(DISTINCT locoid) FROM scored) AS total_units, units_reporting,
    * EXCLUDE (units_reporting)
FROM (SELECT max(locoid) AS last_unit, {_KPIS_SQL} FROM shown)"""


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in the latest seven days, scored against each unit's full history."""
    (max_date,) = inputs.samples(spark, data_dir).agg(F.max("date")).first()
    week_view = views.View(max_date and max_date - timedelta(days=6), max_date)
    return (
        with_date(inputs.alarms(spark, data_dir))
        .filter(week_view.in_range)
        .select(*_CHART_COLUMNS)
    )


DATE_RANGE_FILTER_SQL = f"""
WITH {SCORED_SQL} SELECT {expand_template("#", _CHART_COLUMNS)} FROM scored QUALIFY date >= max(date) OVER () - 6"""


def unit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes of units selected in any request, or of all units if none is selected."""
    selected_units = inputs.table(spark, data_dir, "view_request_units")
    features = build_features(
        views.filter_by_units(inputs.samples(spark, data_dir), selected_units)
    )
    return scoring.detect_anomalies(features, DETECTOR_WITHOUT_FOREST).select(
        *_CHART_COLUMNS
    )


UNIT_FILTER_SQL = f"""
WITH {SCORED_SQL} SELECT {expand_template("#", _CHART_COLUMNS)} FROM scored
WHERE locoid IN (SELECT locoid FROM view_request_units) OR NOT EXISTS (FROM view_request_units)"""


def score_threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes with a score at or above the default threshold."""
    scored = inputs.scored(spark, data_dir)
    return scored.filter(views.meets_threshold()).select(
        *BUCKET_KEY, "anomaly_score", "anomaly_types"
    )


def unit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five units that the dashboard selects by default."""
    return views.lowest_units(inputs.samples(spark, data_dir))


UNIT_LIST_SQL = (
    f"WITH {SAMPLES_SQL} SELECT DISTINCT locoid FROM samples ORDER BY locoid LIMIT 5"
)


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sidebar filter bounds for the unfiltered view: dates, units and maximum score."""
    return views.filter_bounds(with_date(inputs.scored(spark, data_dir)), views.View())


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide KPIs."""
    return views.fleet_kpis(inputs.alarms(spark, data_dir))


FLEET_KPIS_SQL = (
    f"WITH {SCORED_SQL} SELECT {_KPIS_SQL} FROM (SELECT *, 2 AS threshold FROM scored)"
)


def _request_views(spark: SparkSession, data_dir: str) -> RequestViews:
    return RequestViews(
        inputs.alarms(spark, data_dir),
        inputs.table(spark, data_dir, "view_requests"),
        inputs.table(spark, data_dir, "view_request_units"),
    )


_REQUESTS_SQL = f"""{SCORED_SQL},
ranges AS (
    SELECT request_id, coalesce(score_threshold, 2) AS threshold, scored.*
    FROM view_requests JOIN scored
    ON start_date IS NULL OR end_date IS NULL OR date BETWEEN start_date AND end_date
),
shown AS (
    FROM ranges SEMI JOIN view_request_units USING (request_id, locoid)
    UNION ALL FROM ranges ANTI JOIN view_request_units USING (request_id)
)"""


def view_filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sidebar filter bounds for each dashboard request."""
    return _request_views(spark, data_dir).filter_bounds()


VIEW_FILTER_BOUNDS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT request_id, (SELECT min(date) FROM scored) AS min_date,
    (SELECT max(date) FROM scored) AS max_date, coalesce(len(units), 0) AS units_in_range,
    units[1] AS first_default_unit, units[:5][-1] AS last_default_unit, max_score
FROM view_requests
LEFT JOIN (SELECT request_id, list_sort(list(DISTINCT locoid)) AS units FROM ranges GROUP BY 1)
    USING (request_id)
LEFT JOIN (SELECT request_id, max(anomaly_score) AS max_score FROM shown GROUP BY 1)
    USING (request_id)"""


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each dashboard request."""
    return _request_views(spark, data_dir).kpis()


VIEW_KPIS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT request_id, {_KPIS_SQL} FROM view_requests LEFT JOIN shown USING (request_id) GROUP BY 1"""


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports and each request's pages from exported scores; return a page summary."""
    folder = scratch_folder(spark, "published")
    inputs.alarms(spark, data_dir).write.parquet(f"{folder}/scored", compression="zstd")
    write_table_reports(spark, f"{folder}/scored", f"{folder}/reports")
    pages = write_request_pages(
        f"{folder}/scored",
        inputs.table(spark, data_dir, "view_requests"),
        inputs.table(spark, data_dir, "view_request_units"),
        f"{folder}/dashboard",
    )
    return summarise_pages(pages)


PUBLISH_DASHBOARD_VIEWS_SQL = f"""
WITH {_REQUESTS_SQL},
trends AS (
    SELECT request_id, count(*) AS days, max(rate) AS peak_anomaly_rate
    FROM (SELECT request_id, 100 * avg(is_anomaly) AS rate FROM shown GROUP BY request_id, date)
    GROUP BY request_id
),
units AS (
    SELECT request_id, first(locoid ORDER BY anomalies DESC, locoid) AS top_unit,
        max(median_temp) AS top_median_temp, arg_min(n, locoid) AS lowest_minutes,
        count(*) FILTER (is_mapped) AS mapped, count(*) FILTER (is_mapped AND is_red) AS red,
        min(gps_pct) AS least_gps_pct, 100 * sum(n - temps) / sum(n) AS missing_temp_pct
    FROM (
        SELECT request_id, locoid, count(*) AS n, sum(is_anomaly) AS anomalies,
            median(temp_motor1_1_mean) AS median_temp, count(temp_motor1_1_mean) AS temps,
            count(avg_lat) > 0 AND count(avg_lon) > 0 AS is_mapped,
            arg_max(is_anomaly, ts) = 1 AS is_red, 100 * avg(gps_availability) AS gps_pct
        FROM shown GROUP BY request_id, locoid
    ) GROUP BY request_id
),
reaching AS (FROM shown WHERE anomaly_score >= threshold),
worst AS (
    SELECT DISTINCT ON (request_id) request_id, locoid AS worst_unit, ts AS worst_ts
    FROM reaching ORDER BY anomaly_score DESC, locoid, ts
),
commonest AS (
    SELECT DISTINCT ON (request_id) request_id, top_type, count(*) AS n
    FROM (SELECT request_id, unnest(string_split(anomaly_types, ';')) AS top_type FROM reaching)
    WHERE top_type != '' GROUP BY request_id, top_type ORDER BY n DESC, top_type
)
SELECT request_id, coalesce(days, 0) AS trend_days, peak_anomaly_rate, top_unit, top_median_temp,
    if(request_id IN (SELECT request_id FROM view_request_units), coalesce(lowest_minutes, 0), 0)
        AS timeline_minutes,
    coalesce(mapped, 0) AS map_units, coalesce(red, 0) AS red_units, worst_unit, worst_ts, top_type,
    least_gps_pct, missing_temp_pct
FROM view_requests LEFT JOIN trends USING (request_id) LEFT JOIN units USING (request_id)
LEFT JOIN worst USING (request_id) LEFT JOIN commonest USING (request_id)"""


def daily_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's percentage of anomalous minutes per day."""
    return views.daily_anomaly_rate(inputs.alarms(spark, data_dir))


DAILY_ANOMALY_RATE_SQL = f"""
WITH {SCORED_SQL}
SELECT date, count(*) AS minutes, sum(is_anomaly)::BIGINT AS anomalies,
    100 * avg(is_anomaly) AS anomaly_rate
FROM scored GROUP BY date"""


def top_units_by_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten units with the most anomalous minutes."""
    return views.top_units_by_anomalies(inputs.alarms(spark, data_dir))


TOP_UNITS_BY_ANOMALIES_SQL = f"""
WITH {SCORED_SQL}
SELECT (row_number() OVER (ORDER BY sum(is_anomaly) DESC, locoid))::INT AS place, locoid,
    sum(is_anomaly)::BIGINT AS anomalies
FROM scored GROUP BY locoid ORDER BY place LIMIT 10"""


def temperature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of motor temperature for each unit."""
    return views.temperature_box_stats(inputs.minutes(spark, data_dir))


TEMPERATURE_BOX_STATS_SQL = f"""
WITH {MINUTES_SQL},
boxes AS (
    SELECT locoid, temp_motor1_1_mean AS value,
        quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY locoid) AS q,
        value BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM minutes WHERE value IS NOT NULL
)
SELECT locoid, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM boxes GROUP BY ALL"""


def unit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of the dashboard's default unit, the one with the lowest ID."""
    (unit_id,) = inputs.samples(spark, data_dir).agg(F.min("locoid")).first()
    return views.unit_timeline(inputs.alarms(spark, data_dir), unit_id)


UNIT_TIMELINE_SQL = f"""
WITH {SCORED_SQL}
SELECT locoid, ts, {expand_template("#", views.KEY_READINGS)}, anomaly_score >= 2 AS marked
FROM scored QUALIFY locoid = min(locoid) OVER () ORDER BY ts"""


def timeline_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each unit's temperatures to the hourly first, last, min and max, plus anomalies."""
    return views.timeline_downsample(inputs.alarms(spark, data_dir))


_DOWNSAMPLE_ORDERINGS = (
    "ts",
    "ts DESC",
    "temp_motor1_1_mean, ts",
    "temp_motor1_1_mean DESC, ts",
)

TIMELINE_DOWNSAMPLE_SQL = f"""
WITH {SCORED_SQL}
SELECT locoid, ts, temp_motor1_1_mean, is_anomaly FROM scored WHERE temp_motor1_1_mean IS NOT NULL
WINDOW period AS (PARTITION BY locoid, date_trunc('hour', ts))
QUALIFY 1 IN (is_anomaly, {expand_template("row_number() OVER (period ORDER BY #)", _DOWNSAMPLE_ORDERINGS)})"""


def latest_unit_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's last known position, readings and alarm status for the fleet map."""
    return views.latest_unit_position(inputs.alarms(spark, data_dir))


LATEST_UNIT_POSITION_SQL = f"""
WITH {SCORED_SQL}
SELECT locoid, max(ts) AS ts,
    {expand_template("arg_max(#, ts) AS #", ["avg_lat", "avg_lon", "temp_motor1_1_mean", "avg_speed"])},
    arg_max(anomaly_score, ts) AS anomaly_score,
    if(arg_max(is_anomaly, ts) = 1, 'red', 'green') AS status
FROM scored GROUP BY locoid HAVING count(avg_lat) > 0 AND count(avg_lon) > 0"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's twenty highest-scoring minutes."""
    return views.top_anomalies(inputs.scored(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous minute counts per score, and the forest model's effect on the scores."""
    return views.score_histogram(inputs.scored(spark, data_dir))


def top_anomaly_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and MAD tags, ranked by number of tagged minutes."""
    return views.top_anomaly_types(inputs.alarms(spark, data_dir))


TOP_ANOMALY_TYPES_SQL = f"""
WITH {SCORED_SQL}
SELECT (row_number() OVER (ORDER BY count(*) DESC, tag))::INT AS place, tag AS anomaly_type,
    count(*) AS minutes
FROM hits GROUP BY tag ORDER BY place LIMIT 10"""


def sampling_and_gps_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's sampling rate and GPS availability."""
    return views.sampling_and_gps_by_unit(inputs.minutes(spark, data_dir))


SAMPLING_AND_GPS_BY_UNIT_SQL = f"""
WITH {MINUTES_SQL}
SELECT locoid, avg(sample_count) AS avg_samples_per_min,
    100 * avg(gps_availability) AS gps_availability_pct
FROM minutes GROUP BY locoid"""


def sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's mean samples per minute."""
    return sampling_and_gps_by_unit(spark, data_dir).drop("gps_availability_pct")


SAMPLING_RATE_SQL = (
    f"SELECT locoid, avg_samples_per_min FROM ({SAMPLING_AND_GPS_BY_UNIT_SQL})"
)


def gps_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's percentage of samples with a GPS fix."""
    return sampling_and_gps_by_unit(spark, data_dir).drop("avg_samples_per_min")


GPS_AVAILABILITY_SQL = (
    f"SELECT locoid, gps_availability_pct FROM ({SAMPLING_AND_GPS_BY_UNIT_SQL})"
)


def missing_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of minutes with a missing value for each of the four key sensors."""
    return views.missing_by_sensor(inputs.minutes(spark, data_dir))


MISSING_BY_SENSOR_SQL = f"""
WITH {MINUTES_SQL}
SELECT sensor, missing_minutes, 100 * missing_minutes / nullif(all_minutes, 0) AS missing_pct
FROM (
    SELECT count(*) AS all_minutes, unnest([{expand_template("'#'", views.KEY_SENSORS)}]) AS sensor,
        unnest([{expand_template("count(*) - count(#)", views.KEY_SENSORS)}]) AS missing_minutes
    FROM minutes
)"""
