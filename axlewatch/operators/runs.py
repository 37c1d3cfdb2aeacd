"""Sessionize rows into runs separated by time gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from axlewatch.functions.clock import add_minutes
from axlewatch.functions.numeric import indicator


def group_into_runs(
    df: DataFrame,
    keys: Sequence[str],
    max_gap_minutes: int,
    start_col: str = "ts",
    end_col: str = "ts",
) -> GroupedData:
    """Group by ``keys`` and a ``run`` ID that increments after each gap over ``max_gap_minutes``.

    Rows are timestamps or intervals and may overlap. ``keys`` must include the unit and rows must
    be aggregated to minute granularity or coarser, so the time range bounds each task's sort size.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = indicator(col(start_col) > add_minutes(prev_max_end, max_gap_minutes))
    return (
        df.withColumn("after_gap", is_new_run)
        .withColumn("run", F.sum("after_gap").over(window))
        .groupBy(*keys, "run")
    )
