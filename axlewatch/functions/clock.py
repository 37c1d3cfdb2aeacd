"""Arithmetic on timezone-naive (``timestamp_ntz``) columns.

``date_trunc`` and ``timestampdiff`` use the session time zone, which shifts timestamps around
daylight-saving transitions. These helpers are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, window

# The origin is a Monday so that weekly buckets start on Mondays.
BUCKET_ORIGIN = datetime(2000, 1, 3)

_ORIGIN_MINUTES = (BUCKET_ORIGIN - datetime(1970, 1, 1)) // timedelta(minutes=1)


def get_bucket_start(time_col: str, width_minutes: int = 1) -> Column:
    """Return the tumbling window start for ``time_col``. Selecting it drops null-timestamp rows."""
    offset = _ORIGIN_MINUTES % width_minutes
    return window(time_col, f"{width_minutes} minutes", startTime=f"{offset} minutes")[
        "start"
    ]


def timestamp_literal(value: date | None) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add a whole number of minutes, which may be negative, to ``timestamp``."""
    return timestamp + expr("INTERVAL 1 MINUTE") * minutes


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return ((end - start).cast("bigint") / 60).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(20, 6)").cast("double")
