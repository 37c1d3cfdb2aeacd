"""Dashboard queries: filters on scored rows and one result table per chart."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    isnull,
    lit,
    max_by,
    percentile,
    row_number,
    struct,
    to_date,
    when,
)

from axlewatch.functions.clock import get_bucket_start
from axlewatch.functions.numeric import percent, total
from axlewatch.functions.rows import unpivot_structs
from axlewatch.functions.windows import unit_window
from axlewatch.operators.scoring import score_without_forest, split_tags
from axlewatch.settings import DEFAULT_DETECTOR, DetectorSettings

DEFAULT_THRESHOLD = 2
DEFAULT_UNIT_COUNT = 5
TOP_UNITS, TOP_MINUTES, TOP_TYPES = 10, 20, 10

KEY_READINGS = ("temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean")
KEY_SENSORS = (*KEY_READINGS, "battery_volt_mean")
MAP_READINGS = ("avg_lat", "avg_lon", "temp_motor1_1_mean", "avg_speed")


@dataclass(frozen=True)
class View:
    """A user's dashboard filters. An incomplete date range or empty unit list is ignored."""

    start: date | None = None
    end: date | None = None
    units: tuple[int, ...] = ()
    threshold: int = DEFAULT_THRESHOLD

    @property
    def in_range(self) -> Column:
        """Whether a row's ``date`` is in the inclusive range. Enables partition pruning."""
        if self.start is None or self.end is None:
            return lit(True)
        return col("date").between(self.start, self.end)

    @property
    def selected(self) -> Column:
        """Whether a row matches both the date range and the unit filter."""
        return (
            self.in_range & col("locoid").isin(*self.units)
            if self.units
            else self.in_range
        )


def meets_threshold(threshold: int = DEFAULT_THRESHOLD) -> Column:
    """Return whether a row's anomaly score is at least ``threshold``."""
    return col("anomaly_score") >= threshold


def filter_by_units(df: DataFrame, units: DataFrame) -> DataFrame:
    """Filter by unit with a semi join, for lists too large for ``View.units``.

    All rows are kept if ``units`` is empty.
    """
    if units.isEmpty():
        return df
    return df.join(units.select("locoid").distinct(), "locoid", "left_semi")


def lowest_units(df: DataFrame, count: int = DEFAULT_UNIT_COUNT) -> DataFrame:
    """Return the ``count`` lowest unit IDs, which a view selects by default."""
    return df.select("locoid").distinct().orderBy("locoid").limit(count)


def filter_bounds(scored: DataFrame, view: View) -> DataFrame:
    """Return the sidebar filter bounds as a single row.

    It holds the overall date bounds, the unit count in range, and the view's max unit ID and score.
    """
    return scored.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        count_distinct(when(view.in_range, col("locoid"))).alias("total_units"),
        F.max(when(view.selected, col("locoid"))).alias("last_unit"),
        F.max(when(view.selected, col("anomaly_score"))).alias("max_score"),
    )


def fleet_kpis(scored: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Return the fleet KPIs as a single row."""
    anomalies = count_if(meets_threshold(threshold))
    return scored.agg(
        count_distinct("locoid").alias("units_reporting"),
        F.count("*").alias("minutes"),
        anomalies.alias("anomalies"),
        percent(anomalies, F.count("*")).alias("anomaly_pct"),
        total("fault_count").alias("total_faults"),
        avg("temp_motor1_1_mean").alias("avg_motor_temp"),
    )


def daily_anomaly_rate(scored: DataFrame) -> DataFrame:
    """Return the percentage of anomalous minutes for each date that has data."""
    return (
        scored.groupBy(to_date("ts").alias("date"))
        .agg(F.count("*").alias("minutes"), F.sum("is_anomaly").alias("anomalies"))
        .withColumn("anomaly_rate", percent(col("anomalies"), col("minutes")))
    )


def _top_n(df: DataFrame, order_by: list[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows, with their rank in ``place``.

    The limit is applied first, so the unpartitioned window only processes those rows.
    """
    rank = row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(count).select(rank, "*")


def top_units_by_anomalies(scored: DataFrame, count: int = TOP_UNITS) -> DataFrame:
    """Return the units with the most anomalous minutes, breaking ties by lowest unit ID."""
    anomaly_counts = scored.groupBy("locoid").agg(
        F.sum("is_anomaly").alias("anomalies")
    )
    return _top_n(anomaly_counts, [desc("anomalies"), asc("locoid")], count)


def within_whiskers(value: Column, q1: Column, q3: Column) -> Column:
    """Return whether a value lies between ``q1 - 1.5 * IQR`` and ``q3 + 1.5 * IQR``."""
    return value.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def temperature_box_stats(features: DataFrame) -> DataFrame:
    """Return motor temperature box plot statistics per unit, with whiskers within 1.5 * IQR."""
    temp = col("temp_motor1_1_mean")
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    is_inlier = within_whiskers(temp, q1, q3)
    return (
        features.filter(temp.isNotNull())
        .withColumn(
            "quartiles", percentile(temp, [0.25, 0.5, 0.75]).over(unit_window())
        )
        .groupBy("locoid")
        .agg(
            F.count("*").alias("n"),
            first(q1).alias("q1"),
            first(median).alias("median"),
            first(q3).alias("q3"),
            F.min(when(is_inlier, temp)).alias("lower_whisker"),
            F.max(when(is_inlier, temp)).alias("upper_whisker"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def unit_timeline(
    scored: DataFrame, unit_id: int | None, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return a unit's key readings in time order, ``marked`` if the score meets the threshold."""
    return (
        scored.filter(col("locoid") == unit_id)
        .select(
            "locoid", "ts", *KEY_READINGS, meets_threshold(threshold).alias("marked")
        )
        .orderBy("ts")
    )


def timeline_downsample(scored: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Downsample temperature timelines for plotting.

    Keeps the first, last, minimum and maximum points of each time bucket, plus any anomalies.
    """
    temp = col("temp_motor1_1_mean")
    ts = col("ts")
    bucket_window = Window.partitionBy("locoid", "period")
    key_timestamps = array(
        F.min(ts).over(bucket_window),
        F.max(ts).over(bucket_window),
        F.min(struct(temp, ts)).over(bucket_window)["ts"],
        F.min(struct(-temp, ts)).over(bucket_window)["ts"],
    )
    return (
        scored.filter(temp.isNotNull())
        .withColumn("period", get_bucket_start("ts", width_minutes))
        .withColumn("outline", key_timestamps)
        .filter("is_anomaly = 1 OR array_contains(outline, ts)")
        .select("locoid", ts, temp, "is_anomaly")
    )


def latest_unit_position(scored: DataFrame) -> DataFrame:
    """Return each unit's last known position and readings, with the status of its latest minute.

    Each reading is the latest non-null value, so a position can be older than ``ts``.
    """

    def latest_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("ts"))).alias(name)

    return (
        scored.groupBy("locoid")
        .agg(
            F.max("ts").alias("ts"),
            *map(latest_non_null, MAP_READINGS),
            max_by("anomaly_score", "ts").alias("anomaly_score"),
            when(max_by("is_anomaly", "ts") == 1, "red")
            .otherwise("green")
            .alias("status"),
        )
        .filter("avg_lat IS NOT NULL AND avg_lon IS NOT NULL")
    )


def top_anomalies(
    scored: DataFrame, threshold: int = DEFAULT_THRESHOLD, count: int = TOP_MINUTES
) -> DataFrame:
    """Return the highest-scoring minutes, breaking ties by lowest unit ID, then earliest time."""
    return (
        scored.filter(meets_threshold(threshold))
        .select("ts", "locoid", "anomaly_score", "anomaly_types", *KEY_READINGS)
        .orderBy(desc("anomaly_score"), "locoid", "ts")
        .limit(count)
    )


def score_histogram(
    scored: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Count minutes per score at or above ``threshold``, with and without the isolation forest.

    Scores with a count of zero are included.
    """
    counts = scored.agg(
        *(
            struct(
                count_if(col("anomaly_score") == score).alias("minutes"),
                count_if(score_without_forest(settings) == score).alias(
                    "minutes_without_forest"
                ),
            ).alias(str(score))
            for score in range(settings.max_score + 1)
        )
    )
    return (
        unpivot_structs(counts, [], "anomaly_score")
        .withColumn("anomaly_score", col("anomaly_score").cast("int"))
        .filter(meets_threshold(threshold))
    )


def top_anomaly_types(
    scored: DataFrame, threshold: int = DEFAULT_THRESHOLD, count: int = TOP_TYPES
) -> DataFrame:
    """Return the most frequent anomaly types among minutes that meet the threshold."""
    type_counts = (
        scored.filter(meets_threshold(threshold))
        .select(explode(split_tags()).alias("anomaly_type"))
        .groupBy("anomaly_type")
        .agg(F.count("*").alias("minutes"))
    )
    return _top_n(type_counts, [desc("minutes"), asc("anomaly_type")], count)


def sampling_and_gps_by_unit(features: DataFrame) -> DataFrame:
    """Return each unit's mean samples per minute and percentage of samples with a GPS fix."""
    return features.groupBy("locoid").agg(
        avg("sample_count").alias("avg_samples_per_min"),
        (avg("gps_availability") * 100).alias("gps_availability_pct"),
    )


def missing_by_sensor(features: DataFrame) -> DataFrame:
    """Return the count and percentage of null minutes for each key sensor in the table."""

    def compute_null_stats(name: str) -> Column:
        null_count = count_if(isnull(name))
        return struct(
            null_count.alias("missing_minutes"),
            percent(null_count, F.count("*")).alias("missing_pct"),
        ).alias(name)

    counts = features.agg(
        *(compute_null_stats(name) for name in KEY_SENSORS if name in features.columns)
    )
    return unpivot_structs(counts, [], "sensor")
