"""Compute metrics for a batch of dashboard requests without joining them to minute-level rows.

Scored minutes are first rolled up to one row per unit and date. Each distinct (selected unit, date
range) pair is aggregated once. Joining on both unit and date spreads a frequently requested unit
over many tasks, which avoids skew. A request for all units joins one fleet-wide row per date in
its range.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.functions.numeric import percent
from axlewatch.functions.windows import unit_window
from axlewatch.operators.views import (
    DEFAULT_THRESHOLD,
    DEFAULT_UNIT_COUNT,
    meets_threshold,
)
from axlewatch.settings import DEFAULT_DETECTOR
from axlewatch.sources.scratch import checkpoint_dataframe

_SUM_COLUMNS = ("minutes", "faults", "temp_sum", "temp_count")


class RequestViews:
    """Computes KPIs and filter bounds from scored minutes for a batch of requests.

    ``requests`` has ``request_id``, ``start_date``, ``end_date`` and ``score_threshold``, and
    ``request_units`` has the ``locoid`` values selected per request. As with a single view, an
    incomplete date range means all dates and an empty unit selection means all units.
    """

    def __init__(
        self,
        scored: DataFrame,
        requests: DataFrame,
        request_units: DataFrame,
        max_score: int = DEFAULT_DETECTOR.max_score,
    ) -> None:
        self._levels = [f"reaching_{score}" for score in range(max_score + 1)]
        threshold_counts = (
            count_if(meets_threshold(score)).alias(name)
            for score, name in enumerate(self._levels)
        )
        unit_days = scored.groupBy("locoid", to_date("ts").alias("date")).agg(
            count("*").alias("minutes"),
            F.sum("fault_count").alias("faults"),
            F.sum("temp_motor1_1_mean").alias("temp_sum"),
            count("temp_motor1_1_mean").alias("temp_count"),
            F.max("anomaly_score").alias("max_score"),
            *threshold_counts,
        )
        reused_dfs = [
            unit_days,
            request_units.select("request_id", "locoid").distinct(),
            requests,
        ]
        self._unit_days, self._ticked, requests = run_concurrently(
            scored.sparkSession,
            *(partial(checkpoint_dataframe, df) for df in reused_dfs),
        )
        self._requests = request_ranges(requests, self._unit_days)

    def kpis(self) -> DataFrame:
        """Return the KPIs for each request."""
        count_cols = ["units_reporting", "minutes", "anomalies"]
        return (
            self._requests.join(self._view_totals(), "request_id", "left")
            .fillna(0, [*count_cols, "faults"])
            .select(
                "request_id",
                *count_cols,
                percent(col("anomalies"), col("minutes")).alias("anomaly_pct"),
                col("faults").alias("total_faults"),
                try_divide("temp_sum", "temp_count").alias("avg_motor_temp"),
            )
        )

    def filter_bounds(self) -> DataFrame:
        """Return each request's sidebar bounds: dates, unit count, default units and max score."""
        sorted_units = sort_array(array_distinct(flatten(collect_list("lowest_units"))))
        default_units = F.slice(sorted_units, 1, DEFAULT_UNIT_COUNT)
        range_stats = (
            explode_date_range(self._requests.select("start", "end").distinct())
            .join(self._fleet_days, "date")
            .join(self._lowest_units_by_date(), "date")
            .groupBy("start", "end")
            .agg(
                F.sum(_units_first_seen_in_range()).alias("units_in_range"),
                array_min(default_units).alias("first_default_unit"),
                array_max(default_units).alias("last_default_unit"),
            )
        )
        return (
            self._requests.join(range_stats, ["start", "end"], "left")
            .join(self._view_totals(), "request_id", "left")
            .fillna(0, ["units_in_range"])
            .select(
                "request_id",
                "min_date",
                "max_date",
                "units_in_range",
                "first_default_unit",
                "last_default_unit",
                "max_score",
            )
        )

    def _view_totals(self) -> DataFrame:
        """Return totals for each request that matches at least one row."""
        anomaly_count = get(array(*self._levels), greatest("threshold", lit(0)))
        aggs = [
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.sum(anomaly_count).alias("anomalies"),
            F.max("max_score").alias("max_score"),
        ]
        requested_units = self._requests.join(self._ticked, "request_id")
        unit_range_key = ["locoid", "start", "end"]
        unit_range_totals = (
            explode_date_range(requested_units.select(*unit_range_key).distinct())
            .join(self._unit_days, ["locoid", "date"])
            .groupBy(*unit_range_key)
            .agg(*self._merged_totals())
        )
        selected_unit_totals = (
            requested_units.join(unit_range_totals, unit_range_key)
            .groupBy("request_id")
            .agg(count("*").alias("units_reporting"), *aggs)
        )
        fleet_totals = (
            explode_date_range(
                self._requests.join(self._ticked, "request_id", "left_anti")
            )
            .join(self._fleet_days, "date")
            .groupBy("request_id")
            .agg(F.sum(_units_first_seen_in_range()).alias("units_reporting"), *aggs)
        )
        return selected_unit_totals.unionByName(fleet_totals)

    def _merged_totals(self) -> list[Column]:
        sums = [F.sum(name).alias(name) for name in (*_SUM_COLUMNS, *self._levels)]
        return [*sums, F.max("max_score").alias("max_score")]

    @cached_property
    def _fleet_days(self) -> DataFrame:
        """Fleet-wide daily totals. ``returns`` holds unit counts by previous reporting date."""
        aggs = self._merged_totals()
        last_seen = lag("date").over(unit_window().orderBy("date"))
        return (
            self._unit_days.withColumn("last_seen", last_seen)
            .groupBy("date", "last_seen")
            .agg(count("*").alias("units"), *aggs)
            .groupBy("date")
            .agg(collect_list(struct("last_seen", "units")).alias("returns"), *aggs)
        )

    def _lowest_units_by_date(self) -> DataFrame:
        # Spark applies the row_number limit within each task before the shuffle.
        rank = row_number().over(Window.partitionBy("date").orderBy("locoid"))
        return (
            self._unit_days.withColumn("place", rank)
            .filter(col("place") <= DEFAULT_UNIT_COUNT)
            .groupBy("date")
            .agg(collect_list("locoid").alias("lowest_units"))
        )


def request_ranges(requests: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Resolve each request's ``threshold`` and clamp its range to the dates in ``daily_df``."""
    date_bounds = daily_df.agg(F.min("date"), F.max("date")).first()
    min_date, max_date = (lit(bound).cast("date") for bound in date_bounds)
    start = col("start_date")
    end = col("end_date")
    has_range = start.isNotNull() & end.isNotNull()
    return requests.select(
        "request_id",
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        when(has_range & (start > min_date), start).otherwise(min_date).alias("start"),
        when(has_range & (end < max_date), end).otherwise(max_date).alias("end"),
        coalesce("score_threshold", lit(DEFAULT_THRESHOLD)).alias("threshold"),
    )


def explode_date_range(ranges: DataFrame) -> DataFrame:
    """Explode each row into one row per ``date`` from ``start`` to ``end``, inclusive."""
    dates = when(col("start") <= col("end"), sequence("start", "end"))
    return ranges.withColumn("date", explode(dates))


def _units_first_seen_in_range() -> Column:
    """Count the units on a date that did not appear earlier in the range.

    Summing this over the range gives the distinct unit count.
    """

    def add_new_units(acc: Column, group: Column) -> Column:
        return acc + when(group["last_seen"] >= col("start"), 0).otherwise(
            group["units"]
        )

    return aggregate("returns", lit(0).cast("bigint"), add_new_units)
