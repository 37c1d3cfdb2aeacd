"""Sensor health checks for stuck, inconsistent and redundant sensors."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    regr_count,
    sort_array,
    when,
)

from axlewatch.functions.clock import get_bucket_start
from axlewatch.functions.numeric import sorted_median
from axlewatch.functions.rows import stack_rows
from axlewatch.operators.features import BUCKET_KEY, is_moving
from axlewatch.operators.measures import MOTORS
from axlewatch.operators.runs import group_into_runs
from axlewatch.settings import DEFAULT_LIMITS, FOREST_FEATURES, RuleLimits

# Channels used by the rule and MAD layers.
MONITORED_CHANNELS = ("xtempmotor1_1", "xuprim_1", "xadrucktr_1", "xu_battery")


def stuck_sensor_runs(
    samples_df: DataFrame,
    channels: Sequence[str] = MONITORED_CHANNELS,
    min_minutes: int = 10,
) -> DataFrame:
    """Find runs of consecutive minutes in which a channel reports a constant value."""
    constant_minutes_df = (
        samples_df.groupBy("locoid", get_bucket_start("devicetime").alias("ts"))
        .agg(
            *(
                when(F.min(name) == F.max(name), F.min(name)).alias(name)
                for name in channels
            )
        )
        .unpivot(BUCKET_KEY, list(channels), "channel", "value")
        .filter("value IS NOT NULL")
    )
    return (
        group_into_runs(
            constant_minutes_df, ["locoid", "channel", "value"], max_gap_minutes=1
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("minutes"),
        )
        .filter(col("minutes") >= min_minutes)
        .select("locoid", "channel", "start_ts", "end_ts", "minutes", "value")
    )


def motor_temperature_imbalance(
    features_df: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Summarize temperature offsets from each minute's six-motor median, per unit and motor."""
    mean_temps = array(*(f"temp_motor{motor}_mean" for motor in MOTORS))
    stacked_motors = stack_rows(
        {
            "motor": motor,
            "offset": col(f"temp_motor{motor}_mean") - col("median"),
            "peak": col(f"temp_motor{motor}_max"),
        }
        for motor in MOTORS
    )
    return (
        features_df.withColumn("means", sort_array(array_compact(mean_temps)))
        .withColumn("median", sorted_median(col("means")))
        .select("locoid", stacked_motors)
        .filter(col("offset").isNotNull())
        .groupBy("locoid", "motor")
        .agg(
            count("*").alias("minutes"),
            avg("offset").alias("mean_offset"),
            F.max("offset").alias("max_offset"),
            count_if(col("peak") > limits.temp_motor_max).alias("overheated_minutes"),
        )
    )


def feature_correlations(
    df: DataFrame, feature_cols: Sequence[str] = FOREST_FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations over moving minutes with both features non-null."""
    pairs = list(combinations(sorted(feature_cols), 2))
    stack_args = ", ".join(
        f"{pair_id}, DOUBLE({a}), DOUBLE({b})" for pair_id, (a, b) in enumerate(pairs)
    )
    # Unlike corr, this returns null for a constant feature instead of dividing by zero.
    correlation = expr(
        "try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))"
    )
    correlations_df = (
        df.filter(is_moving())
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy("pair")
        .agg(regr_count("a", "b").alias("n"), correlation.alias("correlation"))
    )
    pairs_df = df.sparkSession.tvf.posexplode(lit([list(pair) for pair in pairs]))
    return (
        pairs_df.selectExpr("pos AS pair", "col[0] AS feature_a", "col[1] AS feature_b")
        .join(correlations_df, "pair", "left")
        .fillna(0, ["n"])
        .drop("pair")
    )
