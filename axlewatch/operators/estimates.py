"""Approximate statistics computed in bounded memory with mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
    xxhash64,
)

from axlewatch.functions.clock import get_bucket_start
from axlewatch.functions.rows import unpivot_structs
from axlewatch.operators.baselines import baseline_columns, z_score
from axlewatch.schema import CHANNELS
from axlewatch.settings import DEFAULT_MAD, MadSettings
from axlewatch.sources.scratch import staged

# An approximate quantile is an observed value with relative rank error <= 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# KLL sketches ingest raw samples several times faster. They are randomised, and at this size the
# rank error is below 0.1% with high probability.
KLL_SIZE = 4_000
SKETCH_MERGE_GROUPS = 512

# HyperLogLog sketches with 2**14 registers take 8 kB and have a standard error of 0.8%.
DISTINCT_PRECISION = 14

CHANNEL_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def temperature_quartiles(features: DataFrame) -> DataFrame:
    """Summarise motor temperature per unit: exact count, min and max, and approximate quartiles."""
    value = col("temp_motor1_1_mean")
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        features.filter(value.isNotNull())
        .groupBy("locoid")
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min_temp"),
            quartiles[0].alias("q25_temp"),
            quartiles[1].alias("median_temp"),
            quartiles[2].alias("q75_temp"),
            F.max(value).alias("max_temp"),
        )
    )


def median_mad(features: DataFrame, settings: MadSettings = DEFAULT_MAD) -> DataFrame:
    """Estimate the median and MAD per unit and feature, with an exact outlier count against them.

    All three steps are aggregations, so no task holds a unit's full history in memory.
    """
    values = staged(features.select("locoid", *settings.features), "values")

    def aggregate_by_unit(
        stats_df: DataFrame | None, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        df = values if stats_df is None else values.join(stats_df, "locoid")
        keys = ["locoid"] if stats_df is None else stats_df.columns
        return df.groupBy(*keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )

    def approx_median(value: Column) -> Column:
        return percentile_approx(value, 0.5, QUANTILE_ACCURACY)

    base_stats, mads, summaries = {}, {}, {}
    for name in settings.features:
        value, baseline = col(name), baseline_columns(name)
        base_stats |= {
            f"{name}_n": F.count(value),
            f"{name}_median": approx_median(value),
        }
        mads[f"{name}_mad"] = approx_median(F.abs(value - baseline["median"]))
        fields = baseline | {
            "outliers": count_if(z_score(name, settings) > settings.threshold)
        }
        summaries[name] = struct(
            *(column.alias(field) for field, column in fields.items())
        )

    medians = staged(aggregate_by_unit(None, base_stats), "medians")
    baselines = staged(aggregate_by_unit(medians, mads), "baselines")
    unit_stats = aggregate_by_unit(baselines, summaries).select("locoid", *summaries)
    return unpivot_structs(unit_stats, ["locoid"], "feature").filter("n > 0")


def channel_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate the fleet-wide median and tail percentiles of every declared channel in one scan.

    Each task's sketches exceed a megabyte, so they are merged in two stages, not all in one task.
    """
    fractions = ", ".join(f"{fraction}D" for fraction in CHANNEL_PERCENTILES.values())

    def build_partial_sketch(name: str) -> Column:
        return expr(
            f"(count({name}) AS n, kll_sketch_agg_float({name}, {KLL_SIZE}) AS sketch)"
        )

    def build_summary_sql(name: str) -> str:
        count = f"coalesce(sum({name}.n), 0)"
        sketch = f"kll_merge_agg_float({name}.sketch, {KLL_SIZE})"
        quantiles = f"kll_sketch_get_quantile_float({sketch}, array({fractions}))"
        return f"({count} AS n, IF({count} > 0, {quantiles}, NULL) AS found) AS {name}"

    summaries = (
        samples.select(*CHANNELS)
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(*(build_partial_sketch(name).alias(name) for name in CHANNELS))
        .selectExpr(*map(build_summary_sql, CHANNELS))
    )
    return unpivot_structs(summaries, [], "channel").selectExpr(
        "channel",
        "n",
        *(
            f"DOUBLE(found[{index}]) AS {name}"
            for index, name in enumerate(CHANNEL_PERCENTILES)
        ),
    )


def distinct_coverage(samples: DataFrame) -> DataFrame:
    """Estimate distinct units and unit minutes per date, plus rolling 7-day distinct units."""
    daily_sketches = (
        samples.select("locoid", get_bucket_start("devicetime").alias("ts"))
        .groupBy(to_date("ts").alias("date"))
        .agg(
            F.count("*").alias("samples"),
            hll_sketch_agg("locoid", DISTINCT_PRECISION).alias("unit_sketch"),
            hll_sketch_agg(xxhash64("locoid", "ts"), DISTINCT_PRECISION).alias(
                "minute_sketch"
            ),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    week_window = Window.orderBy(unix_date("date")).rangeBetween(-6, 0)
    return daily_sketches.select(
        "date",
        "samples",
        hll_sketch_estimate("unit_sketch").alias("units"),
        hll_sketch_estimate("minute_sketch").alias("unit_minutes"),
        hll_sketch_estimate(hll_union_agg("unit_sketch").over(week_window)).alias(
            "units_7d"
        ),
    )
