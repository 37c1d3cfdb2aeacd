"""Build the tables for the five dashboard pages, given a date range, units and threshold."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewatch.functions.rows import union_all
from axlewatch.operators import views
from axlewatch.settings import DEFAULT_DETECTOR, DetectorSettings


def dashboard_tables(
    scored: DataFrame,
    start: date | None = None,
    end: date | None = None,
    units: Sequence[int] | None = None,
    threshold: int = views.DEFAULT_THRESHOLD,
    detector: DetectorSettings = DEFAULT_DETECTOR,
) -> dict[str, DataFrame]:
    """Return lazy DataFrames keyed by ``page/table``. ``scored`` must have a ``date`` column.

    ``units=None`` selects the five lowest unit IDs in the range, which is the dashboard default;
    an empty list means all units. The timeline shows the first selected unit, and is empty if no
    unit is selected.
    """
    view = views.View(start, end, threshold=threshold)
    if units is None:
        units = [
            row.locoid
            for row in views.lowest_units(scored.filter(view.in_range)).collect()
        ]
    view = replace(view, units=tuple(units))
    filtered_df = scored.filter(view.selected)
    return {
        "sidebar/bounds": views.filter_bounds(scored, view),
        "overview/kpis": views.fleet_kpis(filtered_df, threshold),
        "overview/daily_anomaly_rate": views.daily_anomaly_rate(filtered_df),
        "overview/top_units": views.top_units_by_anomalies(filtered_df),
        "overview/temperature_boxes": views.temperature_box_stats(filtered_df),
        "timeline/readings": views.unit_timeline(
            filtered_df, next(iter(units), None), threshold
        ),
        "map/positions": views.latest_unit_position(filtered_df),
        "anomalies/top_minutes": views.top_anomalies(filtered_df, threshold),
        "anomalies/scores": views.score_histogram(filtered_df, threshold, detector),
        "anomalies/types": views.top_anomaly_types(filtered_df, threshold),
        "quality/sampling_and_gps": views.sampling_and_gps_by_unit(filtered_df),
        "quality/missing_sensors": views.missing_by_sensor(filtered_df),
    }


def headline_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Combine the sidebar bounds and overview KPIs into a single row."""
    combined_df = union_all([tables["sidebar/bounds"], tables["overview/kpis"]])
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
