"""Build the five dashboard pages for a batch of requests in a few passes over the scored table.

Requests with the same dates and units share a *selection*, and those that also have the same
threshold share a *view*. Each page table has the same columns as its counterpart in
:mod:`~axlewatch.operators.views`, keyed by ``selection_id`` or, if it depends on the threshold, by
``view_id``.

Only the timeline joins requests to the full minute-level data. For the other pages, minutes are
pre-aggregated by unit and date, and each distinct (unit, date range) pair is computed once.
Whole-fleet selections use fleet-wide daily aggregates for pages that do not list units.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from axlewatch.functions.numeric import percent, sorted_quantile, total
from axlewatch.functions.rows import fingerprint, stack_rows
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.scoring import score_without_forest, split_tags
from axlewatch.operators.view_requests import (
    RequestViews,
    request_ranges,
    explode_date_range,
)
from axlewatch.operators.views import (
    KEY_READINGS,
    KEY_SENSORS,
    MAP_READINGS,
    TOP_MINUTES,
    TOP_TYPES,
    TOP_UNITS,
    within_whiskers,
)
from axlewatch.settings import DEFAULT_DETECTOR, DetectorSettings
from axlewatch.sources.scratch import staged

_RANGE_KEY = ["start", "end"]
_OUTCOME_COLUMNS = [
    "anomaly_score",
    "score_without_forest",
    "is_anomaly",
    "anomaly_types",
]
_MEAN_COLUMNS = ("sample_count", "gps_availability")


class ViewPages:
    """Builds dashboard pages for a batch of requests. See :class:`RequestViews` for the inputs."""

    def __init__(
        self,
        scored: DataFrame,
        requests: DataFrame,
        request_units: DataFrame,
        detector: DetectorSettings = DEFAULT_DETECTOR,
    ) -> None:
        self._scored = with_date(scored)
        self._detector = detector
        self._unit_days = staged(_unit_days(self._scored), "unit-days")

        selected_units = request_units.select("request_id", "locoid").distinct()
        unit_hashes = selected_units.groupBy("request_id").agg(
            fingerprint(["locoid"]).alias("units")
        )
        keyed_requests = (
            request_ranges(requests, self._unit_days)
            .join(unit_hashes, "request_id", "left")
            .withColumn("selection_id", xxhash64(*_RANGE_KEY, "units"))
            .withColumn("view_id", xxhash64("selection_id", "threshold"))
        )
        self._requests = staged(keyed_requests, "requests")
        views = self._requests.select(
            "view_id", "selection_id", *_RANGE_KEY, "threshold"
        ).distinct()
        self._views = staged(views, "views")

        selections = self._requests.groupBy("selection_id", *_RANGE_KEY, "units").agg(
            F.min("request_id").alias("request_id")
        )
        unit_selections = selections.join(selected_units, "request_id").select(
            "selection_id", *_RANGE_KEY, "locoid"
        )
        self._listed = staged(unit_selections, "listed-units")
        fleet_selections = selections.filter("units IS NULL").select(
            "selection_id", *_RANGE_KEY
        )
        self._whole_fleet = staged(fleet_selections, "fleet-selections")

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by ``page/table``, plus a ``requests`` lookup of join keys."""
        request_views = RequestViews(
            self._scored,
            self._views.select("view_id", *_RANGE_KEY, "threshold").toDF(
                "request_id", "start_date", "end_date", "score_threshold"
            ),
            self._views.join(self._listed, "selection_id").selectExpr(
                "view_id AS request_id", "locoid"
            ),
            self._detector.max_score,
        )
        return {
            "requests": self._requests.select("request_id", "selection_id", "view_id"),
            "sidebar/bounds": request_views.filter_bounds().withColumnRenamed(
                "request_id", "view_id"
            ),
            "overview/kpis": request_views.kpis().withColumnRenamed(
                "request_id", "view_id"
            ),
            "overview/daily_anomaly_rate": self._daily_anomaly_rate(),
            "overview/top_units": self._top_units(),
            "overview/temperature_boxes": self._temperature_boxes(),
            "timeline/readings": self._timelines(),
            "map/positions": self._positions(),
            "anomalies/top_minutes": self._top_minutes(),
            "anomalies/scores": self._scores(),
            "anomalies/types": self._types(),
            "quality/sampling_and_gps": self._sampling_and_gps(),
            "quality/missing_sensors": self._missing_sensors(),
        }

    @cached_property
    def _units(self) -> DataFrame:
        """Metrics per selection and unit, for units with data in the selection."""
        fleet_ranges = self._whole_fleet.select(*_RANGE_KEY)
        unit_ranges = (
            self._listed.drop("selection_id")
            .distinct()
            .join(fleet_ranges, _RANGE_KEY, "left_anti")
        )
        daily_df = explode_date_range(unit_ranges).join(
            self._unit_days, ["locoid", "date"]
        )
        daily_df = daily_df.unionByName(
            explode_date_range(fleet_ranges).join(self._unit_days, "date")
        )
        metrics = staged(_aggregate_unit_ranges(daily_df), "unit-ranges")
        selected_metrics = self._listed.join(metrics, ["locoid", *_RANGE_KEY])
        return staged(
            selected_metrics.unionByName(self._whole_fleet.join(metrics, _RANGE_KEY)),
            "units",
        )

    @cached_property
    def _outcomes(self) -> DataFrame:
        """Minute counts grouped by selection, date and detector outcome."""
        by_unit = (
            self._scored.withColumn(
                "score_without_forest", score_without_forest(self._detector)
            )
            .groupBy("locoid", "date", *_OUTCOME_COLUMNS)
            .agg(F.count("*").alias("minutes"))
        )
        by_unit = staged(by_unit, "unit-outcomes")
        minutes = F.sum("minutes").alias("minutes")
        daily_df = self._days_of_selections(
            by_unit, by_unit.groupBy("date", *_OUTCOME_COLUMNS).agg(minutes)
        )
        return staged(
            daily_df.groupBy("selection_id", "date", *_OUTCOME_COLUMNS).agg(minutes),
            "outcomes",
        )

    def _days_of_selections(self, unit_df: DataFrame, fleet_df: DataFrame) -> DataFrame:
        """Join selections to daily rows: per unit if units are selected, otherwise fleet-wide."""
        columns = ["selection_id", *fleet_df.columns]
        unit_rows = (
            explode_date_range(self._listed)
            .join(unit_df, ["locoid", "date"])
            .select(columns)
        )
        fleet_rows = (
            explode_date_range(self._whole_fleet).join(fleet_df, "date").select(columns)
        )
        return unit_rows.union(fleet_rows)

    def _reaching(self, df: DataFrame) -> DataFrame:
        return df.join(self._views, "selection_id").filter("anomaly_score >= threshold")

    def _daily_anomaly_rate(self) -> DataFrame:
        minutes = F.sum("minutes")
        anomalies = F.expr("sum(minutes * is_anomaly)")
        return self._outcomes.groupBy("selection_id", "date").agg(
            minutes.alias("minutes"),
            anomalies.alias("anomalies"),
            percent(anomalies, minutes).alias("anomaly_rate"),
        )

    def _top_units(self) -> DataFrame:
        units = self._units.select("selection_id", "locoid", "anomalies")
        return _top_n_per_group(
            units, ["selection_id"], [desc("anomalies"), "locoid"], TOP_UNITS
        )

    def _temperature_boxes(self) -> DataFrame:
        return self._units.select("selection_id", "locoid", "box.*").filter("n > 0")

    def _timelines(self) -> DataFrame:
        """Return readings for each view's lowest selected unit ID with data in the date range.

        Views with no selected units produce no rows.
        """
        selected_units = self._units.join(
            self._whole_fleet, "selection_id", "left_anti"
        )
        first_units = selected_units.groupBy("selection_id").agg(
            F.min("locoid").alias("locoid")
        )
        marked = F.expr("anomaly_score >= threshold AS marked")
        return (
            explode_date_range(self._views.join(first_units, "selection_id"))
            .join(self._minutes("anomaly_score", *KEY_READINGS), ["locoid", "date"])
            .select("view_id", "locoid", "ts", *KEY_READINGS, marked)
        )

    def _minutes(self, *columns: str) -> DataFrame:
        return self._scored.select("date", "ts", "locoid", *columns)

    def _positions(self) -> DataFrame:
        return self._units.selectExpr(
            "selection_id",
            "locoid",
            "latest.ts",
            *(f"last_{name}.{name}" for name in MAP_READINGS),
            "latest.anomaly_score",
            "IF(latest.is_anomaly = 1, 'red', 'green') AS status",
        ).filter("avg_lat IS NOT NULL AND avg_lon IS NOT NULL")

    def _top_minutes(self) -> DataFrame:
        """Return the highest-scoring minutes for each view.

        A threshold only truncates the ranking, so all views can reuse the daily top N.
        """

        def top_by_score(df: DataFrame, *group_cols: str) -> DataFrame:
            order_by = [desc("anomaly_score"), "locoid", "ts"]
            return _top_n_per_group(
                df.drop("place"), list(group_cols), order_by, TOP_MINUTES
            )

        minutes = self._minutes("anomaly_score", "anomaly_types", *KEY_READINGS)
        by_unit = staged(top_by_score(minutes, "locoid", "date"), "unit-top-minutes")
        by_selection = top_by_score(
            self._days_of_selections(by_unit, top_by_score(by_unit, "date")),
            "selection_id",
        )
        return self._reaching(by_selection).select(
            "view_id", "place", *minutes.drop("date").columns
        )

    def _scores(self) -> DataFrame:
        def sum_minutes_at_level(score_col: str) -> Column:
            return total(when(col(score_col) == col("level"), col("minutes")))

        levels = explode(sequence(lit(0), lit(self._detector.max_score)))
        return (
            self._views.withColumn("level", levels)
            .filter("level >= threshold")
            .join(self._outcomes, "selection_id", "left")
            .groupBy("view_id", "level")
            .agg(
                sum_minutes_at_level("anomaly_score"),
                sum_minutes_at_level("score_without_forest"),
            )
            .toDF("view_id", "anomaly_score", "minutes", "minutes_without_forest")
        )

    def _types(self) -> DataFrame:
        type_counts = (
            self._reaching(
                self._outcomes.withColumn("anomaly_type", explode(split_tags()))
            )
            .groupBy("view_id", "anomaly_type")
            .agg(F.sum("minutes").alias("minutes"))
        )
        return _top_n_per_group(
            type_counts, ["view_id"], [desc("minutes"), "anomaly_type"], TOP_TYPES
        )

    def _sampling_and_gps(self) -> DataFrame:
        avg_samples, gps_availability = (
            try_divide(f"sum_{name}", f"count_{name}") for name in _MEAN_COLUMNS
        )
        return self._units.select(
            "selection_id",
            "locoid",
            avg_samples.alias("avg_samples_per_min"),
            (gps_availability * 100).alias("gps_availability_pct"),
        )

    def _missing_sensors(self) -> DataFrame:
        missing_counts = (total(f"missing_{name}").alias(name) for name in KEY_SENSORS)
        sensor_rows = stack_rows(
            {
                "sensor": name,
                "missing_minutes": col(name),
                "missing_pct": percent(col(name), col("minutes")),
            }
            for name in KEY_SENSORS
        )
        return (
            self._views.select("selection_id")
            .distinct()
            .join(self._units, "selection_id", "left")
            .groupBy("selection_id")
            .agg(F.sum("minutes").alias("minutes"), *missing_counts)
            .select("selection_id", sensor_rows)
        )


def summarise_pages(pages: dict[str, DataFrame]) -> DataFrame:
    """Return one row per request with a few metrics from each page, as a sanity check."""
    aggs_by_page = {
        "overview/daily_anomaly_rate": {
            "trend_days": F.count("*"),
            "peak_anomaly_rate": F.max("anomaly_rate"),
        },
        "overview/top_units": {"top_unit": min_by("locoid", "place")},
        "overview/temperature_boxes": {"top_median_temp": F.max("median")},
        "timeline/readings": {"timeline_minutes": F.count("*")},
        "map/positions": {
            "map_units": F.count("*"),
            "red_units": count_if(col("status") == "red"),
        },
        "anomalies/top_minutes": {
            "worst_unit": min_by("locoid", "place"),
            "worst_ts": min_by("ts", "place"),
        },
        "anomalies/types": {"top_type": min_by("anomaly_type", "place")},
        "quality/sampling_and_gps": {"least_gps_pct": F.min("gps_availability_pct")},
        "quality/missing_sensors": {
            "missing_temp_pct": F.expr(
                "max(IF(sensor = 'temp_motor1_1_mean', missing_pct, NULL))"
            )
        },
    }
    summary = pages["requests"]
    for join_key in ("selection_id", "view_id"):
        for page in (page for page in aggs_by_page if join_key in pages[page].columns):
            aggs = (expr.alias(name) for name, expr in aggs_by_page[page].items())
            summary = summary.join(
                pages[page].groupBy(join_key).agg(*aggs), join_key, "left"
            )
    metric_cols = [name for page_aggs in aggs_by_page.values() for name in page_aggs]
    count_cols = ["trend_days", "timeline_minutes", "map_units", "red_units"]
    return summary.select("request_id", *metric_cols).fillna(0, count_cols)


def _daily_sum_aggs() -> dict[str, Column]:
    """Return the per-unit daily aggregates that can be summed over a date range."""
    return {
        "minutes": F.count("*"),
        "anomalies": F.sum("is_anomaly"),
        **{f"sum_{name}": F.sum(name) for name in _MEAN_COLUMNS},
        **{f"count_{name}": F.count(name) for name in _MEAN_COLUMNS},
        **{f"missing_{name}": count_if(isnull(name)) for name in KEY_SENSORS},
    }


def _daily_latest_aggs() -> dict[str, Column]:
    """Return aggregates for a unit's latest minute and latest non-null readings of the day.

    Each struct starts with ``ts``, so ``max`` picks the most recent one.
    """
    non_null_readings = {
        name: when(isnotnull(name), struct("ts", name)) for name in MAP_READINGS
    }
    return {
        "latest": F.max(struct("ts", "anomaly_score", "is_anomaly")),
        **{
            f"last_{name}": F.max(reading)
            for name, reading in non_null_readings.items()
        },
    }


def _unit_days(scored: DataFrame) -> DataFrame:
    aggs = (
        _daily_sum_aggs()
        | _daily_latest_aggs()
        | {"temps": collect_list("temp_motor1_1_mean")}
    )
    return scored.groupBy("locoid", "date").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def _aggregate_unit_ranges(daily_df: DataFrame) -> DataFrame:
    """Roll up daily aggregates by unit and date range.

    The size of each temperature array is bounded by the length of its date range.
    """
    temps, inliers, q1, q3 = map(col, ("temps", "inside", "q1", "q3"))
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    box_stats = struct(
        size(temps).cast("bigint").alias("n"),
        *quartiles,
        array_min(inliers).alias("lower_whisker"),
        array_max(inliers).alias("upper_whisker"),
        (size(temps) - size(inliers)).cast("bigint").alias("outliers"),
    )
    return (
        daily_df.groupBy("locoid", *_RANGE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _daily_sum_aggs()),
            *(F.max(name).alias(name) for name in _daily_latest_aggs()),
            sort_array(flatten(collect_list(temps))).alias("temps"),
        )
        .withColumns({name: sorted_quantile(temps, q) for name, q in quartiles.items()})
        .withColumn(
            "inside", F.filter(temps, lambda value: within_whiskers(value, q1, q3))
        )
        .withColumn("box", box_stats)
        .drop("temps", "inside", *quartiles)
    )


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their rank in ``place``.

    Spark applies the limit before the shuffle.
    """
    rank = (
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .alias("place")
    )
    return df.select(*group_cols, rank, *df.drop(*group_cols).columns).filter(
        col("place") <= count
    )
