"""Numeric column expressions that return null instead of errors or misleading values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    coalesce,
    cos,
    floor,
    get,
    lit,
    percentile,
    radians,
    shiftright,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0


def finite_sql(column: str) -> str:
    """Build a SQL expression that replaces NaN and infinities in ``column`` with null.

    Spark orders NaN above every number, so it would otherwise exceed every upper threshold.
    """
    return f"IF(abs({column}) < FLOAT('inf'), {column}, NULL)"


def double(value: float | None) -> Column:
    """Return a literal of type double, even if ``value`` is None."""
    return lit(value).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def share(condition: Column) -> Column:
    """Return the fraction of rows in the group for which ``condition`` is true."""
    return avg(indicator(condition))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def exact_median(column: Column | str) -> Column:
    """Return the exact median. Unlike ``F.median``, this aggregate supports ordered windows."""
    return percentile(column, 0.5)


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def rounded(value: Column, decimals: int = 1) -> Column:
    """Round ``value`` to ``decimals`` places as a double, with ties rounded away from zero."""
    factor = 10.0**decimals
    return F.round(value.cast("double") * factor) / factor


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return a quantile of a sorted array without nulls, or null if it is empty.

    Uses the same linear interpolation as ``F.percentile``.
    """
    rank = (F.size(values) - 1) * float(quantile)
    lo = floor(rank).cast("int")
    hi = ceil(rank).cast("int")
    lower = get(values, lo)
    upper = get(values, hi)
    return when(lower == upper, lower).otherwise(
        (hi - rank) * lower + (rank - lo) * upper
    )


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres between two positions given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
