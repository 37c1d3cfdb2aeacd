"""Window specifications partitioned by unit.

Use these only on rows already aggregated to a minute or coarser, never on raw samples. A unit may
log any number of samples, but has at most 525,600 one-minute buckets a year, so partitions stay
small regardless of skew in the raw data.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, lag


def unit_window() -> WindowSpec:
    """Return a window partitioned by unit."""
    return Window.partitionBy("locoid")


def ordered_unit_window() -> WindowSpec:
    """Return a window partitioned by unit and ordered by ascending timestamp."""
    return unit_window().orderBy("ts")


def whole(window: WindowSpec) -> WindowSpec:
    """Give an ordered window an unbounded frame. Spark evaluates both windows in the same pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_by_unit(column: Column | str) -> Column:
    """Return ``column`` from the unit's previous bucket, regardless of the time gap."""
    return lag(column).over(ordered_unit_window())


def change(column: str) -> Column:
    """Return the signed delta from the unit's previous bucket, or null if either value is null."""
    return col(column) - lag_by_unit(column)
