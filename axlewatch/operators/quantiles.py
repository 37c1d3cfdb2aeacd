"""Compute exact quantiles over entire tables by iterative histogram refinement.

Spark's ``percentile`` collects all distinct values of a group in one task, which works per unit
but does not scale to the fleet. Here each pass counts values into a fixed number of bins, and the
next pass refines only the bin containing the target rank. A trillion rows take about five passes.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    lit,
    nanvl,
    posexplode,
    when,
)

BINS = 4_096


class _Bin(NamedTuple):
    """A histogram bin, with the minimum, maximum and count of its values."""

    low: float
    high: float
    values: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fraction: float, bins: int = BINS
) -> dict[str, float | None]:
    """Return each column's linearly interpolated quantile, or ``None`` if it has no values.

    Values must be finite or null. ``df`` is scanned several times, so it should be materialised.
    """
    values = df.select(posexplode(array(*columns).cast("array<double>")))
    quantiles: dict[str, float | None] = dict.fromkeys(columns)
    search_ranges = dict.fromkeys(range(len(columns)), (-math.inf, math.inf))
    ranks = {}
    while search_ranges:
        histograms = _histograms(values, search_ranges, bins)
        search_ranges = {}
        for index, histogram in histograms.items():
            cum_counts = list(accumulate(bin_.values for bin_ in histogram))
            rank = ranks.get(index, fraction * (cum_counts[-1] - 1))
            first = bisect(cum_counts, math.floor(rank))
            last = bisect(cum_counts, math.ceil(rank))
            lower, upper = histogram[first], histogram[last]
            if first == last and lower.low < lower.high:
                search_ranges[index] = (lower.low, lower.high)
                ranks[index] = rank - (cum_counts[first] - lower.values)
            else:
                quantiles[columns[index]] = lower.high + (upper.low - lower.high) * (
                    rank % 1
                )
    return quantiles


def _histograms(
    values: DataFrame, ranges: Mapping[int, tuple[float, float]], bins: int
) -> dict[int, list[_Bin]]:
    """Return the non-empty bins within each column's range, in ascending order.

    Each range endpoint gets its own bin, which guarantees that every pass narrows the search.
    """
    bounds = [list(ranges.get(index, (None, None))) for index in range(max(ranges) + 1)]
    column_bounds = get(lit(bounds).cast("array<array<double>>"), "pos")
    value = col("col")
    low = column_bounds[0]
    high = column_bounds[1]
    equal_width_bin = floor(nanvl((value - low) / (high - low), lit(0.0)) * bins)
    bin_index = (
        when(value == low, -1).when(value == high, bins + 1).otherwise(equal_width_bin)
    )
    counts = (
        values.filter(value.between(low, high))
        .groupBy("pos", bin_index)
        .agg(F.min(value), F.max(value), count("*"))
    )
    histograms = defaultdict(list)
    for index, _, *bin_stats in sorted(counts.collect()):
        histograms[index].append(_Bin(*bin_stats))
    return histograms
