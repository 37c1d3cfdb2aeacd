"""Deltas between consecutive samples: reset-aware counter increases and equipment activations.

Samples can be heavily skewed towards one unit, so no task sorts a unit's full history. Deltas are
computed within short time slices, then across boundaries from the previous slice's last reading.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from axlewatch.functions.clock import get_bucket_start
from axlewatch.functions.numeric import indicator
from axlewatch.functions.rows import unpivot_structs

COUNTERS = ("xenergkwh_plus", "xenergkwh_minus", "odometerk")
EQUIPMENT_FLAGS = ("panto_up", "compressor_on", "sanding_on")

SLICE_MINUTES = 15


def daily_counters(
    samples_df: DataFrame, counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Compute each counter's daily increase per unit. Resets are excluded and counted instead."""
    return (
        _step_totals(samples_df, {name: col(name) for name in counters})
        .groupBy(
            "locoid", to_date("slice").alias("date"), col("series").alias("counter")
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("rise").alias("growth"),
            F.sum("falls").alias("resets"),
        )
    )


def flag_duty_cycles(
    samples_df: DataFrame, flags: Sequence[str] = EQUIPMENT_FLAGS
) -> DataFrame:
    """Compute the fraction of timestamps each 0/1 flag is on and its activation count, per unit."""
    states = {name: when(col(name).isin(0, 1), col(name)) for name in flags}
    return (
        _step_totals(samples_df, states)
        .groupBy("locoid", col("series").alias("flag"))
        .agg(
            F.sum("readings").alias("instants"),
            (F.sum("summed") / F.sum("readings")).alias("on_share"),
            F.sum("rise").cast("bigint").alias("switch_ons"),
        )
    )


def _step_totals(samples_df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Aggregate reading count, sum, total increase and decrease count per unit, slice and series.

    Readings are deduplicated by taking the maximum value per timestamp. Each delta is attributed
    to the later of its two readings, regardless of the time gap between them.
    """
    deduplicated_df = samples_df.groupBy("locoid", "devicetime").agg(
        *(F.max(value).cast("double").alias(name) for name, value in series.items())
    )
    preceding_window = (
        Window.partitionBy("locoid", "slice")
        .orderBy("devicetime")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = {
        f"{name}_step": col(name) - last(name, ignorenulls=True).over(preceding_window)
        for name in series
    }
    slices_df = (
        deduplicated_df.withColumn(
            "slice", get_bucket_start("devicetime", SLICE_MINUTES)
        )
        .withColumns(deltas)
        .groupBy("locoid", "slice")
        .agg(*map(_slice_summary, series))
    )
    series_window = Window.partitionBy("locoid", "series").orderBy("slice")
    boundary_delta = col("opening") - lag("closing").over(series_window)
    return (
        unpivot_structs(slices_df, ["locoid", "slice"], "series")
        .filter("readings > 0")
        .withColumns(
            {
                "rise": col("rise") + _positive_delta(boundary_delta),
                "falls": col("falls") + indicator(boundary_delta < 0),
            }
        )
    )


def _positive_delta(delta: Column) -> Column:
    return greatest(delta, lit(0.0))


def _slice_summary(name: str) -> Column:
    delta = col(f"{name}_step")
    reading_ts = when(col(name).isNotNull(), col("devicetime"))
    return struct(
        count(name).alias("readings"),
        F.sum(name).alias("summed"),
        F.sum(_positive_delta(delta)).alias("rise"),
        count_if(delta < 0).alias("falls"),
        min_by(name, reading_ts).alias("opening"),
        max_by(name, reading_ts).alias("closing"),
    ).alias(name)
