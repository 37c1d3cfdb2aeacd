"""Distributed exact quantiles for many groups, without requiring a group to fit in one task.

Spark's ``percentile`` buffers all of a group's values in one task. This module instead scans the
input once to build per-group value counts, then tracks the range containing each group's quantile.
Each iteration builds a histogram over that range and narrows it to the bin containing the target
rank. Only counts are aggregated, and the driver only checks whether any range has yet to converge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, nanvl, try_divide, when

from axlewatch.functions.rows import union_all
from axlewatch.sources.scratch import staged

BINS = 512


def quantile_by_group(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.5, bins: int = BINS
) -> DataFrame:
    """Compute the count ``n`` and linearly interpolated ``quantile`` of ``value`` per group.

    Keys must be non-null, and values must be finite or null. Groups with only nulls are omitted.
    ``df`` is scanned once. Its value counts are scanned about ``log(largest group size, bins)``
    times, plus one or two extra passes.
    """
    return _quantiles(_value_counts(df, keys), keys, fraction, bins)


def median_and_mad_by_group(
    df: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute each group's count ``n``, exact ``median`` and median absolute deviation ``mad``."""
    counts_df = _value_counts(df, keys)
    median_df = staged(
        _quantiles(counts_df, keys, 0.5, bins).toDF(*keys, "n", "median"), "medians"
    )
    abs_dev_df = counts_df.join(median_df, list(keys)).withColumn(
        "value", expr("abs(value - median)")
    )
    mad_df = _quantiles(abs_dev_df, keys, 0.5, bins).select(
        *keys, col("quantile").alias("mad")
    )
    return median_df.join(mad_df, list(keys))


def _value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct non-null value per group, as ``copies``."""
    df = df.select(*keys, col("value").cast("double")).filter("value IS NOT NULL")
    return staged(df.groupBy(*keys, "value").agg(count("*").alias("copies")), "tally")


def _quantiles(
    counts_df: DataFrame, keys: Sequence[str], fraction: float, bins: int
) -> DataFrame:
    if not 0 <= fraction <= 1 or bins < 2:
        raise ValueError(
            "a quantile takes a fraction from 0 to 1, and at least two bins"
        )
    counts_df = counts_df.select(*keys, "value", "copies")
    ranges_df = (
        counts_df.groupBy(*keys)
        .agg(
            F.sum("copies").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns({"size": col("n"), "rank": (col("n") - 1) * float(fraction)})
    )
    results = []
    while True:
        ranges_df = staged(ranges_df, "quantile-ranges")
        results.append(
            ranges_df.filter("low = high").select(
                *keys, "n", col("low").alias("quantile")
            )
        )
        unresolved_df = ranges_df.filter("low < high")
        if unresolved_df.isEmpty():
            return union_all(results)
        ranges_df = _narrow_ranges(
            _histograms(counts_df, unresolved_df, keys, bins), keys
        )


def _histograms(
    df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], bins: int
) -> DataFrame:
    """Bin each range's value counts and return ``low``, ``high`` and ``size`` per non-empty bin.

    A range with at most ``bins`` values gets one bin per distinct value. The maximum always gets
    its own bin, which guarantees that ranges shrink.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    bin_idx = floor(nanvl(try_divide(value - low, high - low), lit(1.0)) * bins)
    bin_key = (
        when(col("size") <= bins, value)
        .when(value == high, bins + 1)
        .otherwise(bin_idx)
    )
    bin_size = F.sum("copies").alias("size")
    return (
        df.join(ranges_df, list(keys))
        .filter(value.between(low, high))
        .groupBy(*keys, "n", "rank", bin_key.alias("bin"))
        .agg(F.min(value).alias("low"), F.max(value).alias("high"), bin_size)
    )


def _narrow_ranges(histograms_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each range to the target rank's bin, or interpolate if the rank is between bins."""
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("low"))
    interpolation_sql = (
        "(ceil(rank) - rank) * min(high) + (rank - floor(rank)) * max(low)"
    )
    return (
        histograms_df.withColumn("start", cumulative_count - col("size"))
        .filter("start <= ceil(rank) AND floor(rank) < start + size")
        .groupBy(*keys, "n", "rank")
        .agg(
            expr(f"IF(count(*) = 1, min(low), {interpolation_sql}) AS next_low"),
            expr(f"IF(count(*) = 1, max(high), {interpolation_sql}) AS next_high"),
            F.sum("size").alias("size"),
            F.min("start").alias("start"),
        )
        .select(*keys, "n", "next_low", "next_high", "size", col("rank") - col("start"))
        .toDF(*keys, "n", "low", "high", "size", "rank")
    )
