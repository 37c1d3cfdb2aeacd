"""Fault code analysis: episodes, rankings, and how well alarms predict faults."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    last,
    row_number,
    struct,
    try_divide,
    when,
)

from axlewatch.functions.clock import get_bucket_start, minutes_between, add_minutes
from axlewatch.functions.numeric import percent, total
from axlewatch.functions.rows import null_as_false, unpivot_structs
from axlewatch.functions.windows import lag_by_unit, ordered_unit_window, whole
from axlewatch.operators.runs import group_into_runs
from axlewatch.operators.scoring import all_tags, has_tag
from axlewatch.settings import DEFAULT_DETECTOR, DetectorSettings

FAULT_HORIZON_MINUTES = 10


def fault_minutes(samples: DataFrame) -> DataFrame:
    """Aggregate fault samples by unit, code and minute. Codes of 0 and below are not faults."""
    return (
        samples.filter("faultnum > 0")
        .groupBy("locoid", "faultnum", get_bucket_start("devicetime").alias("ts"))
        .agg(
            F.min("devicetime").alias("start_time"),
            F.max("devicetime").alias("end_time"),
            count("*").alias("samples"),
        )
    )


def fault_episodes(samples: DataFrame, max_gap_minutes: int = 2) -> DataFrame:
    """Sessionise fault samples by unit and code, splitting on gaps over ``max_gap_minutes``."""
    runs = group_into_runs(
        fault_minutes(samples),
        ["locoid", "faultnum"],
        max_gap_minutes,
        "start_time",
        "end_time",
    )
    return runs.agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("samples").alias("samples"),
    ).drop("run")


def fault_code_ranking(samples: DataFrame) -> DataFrame:
    """Rank fault codes by affected unit minutes and report each code's most affected unit."""
    code_stats = (
        fault_minutes(samples)
        .groupBy("faultnum", "locoid")
        .agg(F.sum("samples").alias("unit_samples"), count("*").alias("unit_minutes"))
        .groupBy("faultnum")
        .agg(
            F.sum("unit_samples").alias("samples"),
            F.sum("unit_minutes").alias("minutes"),
            count("*").alias("units"),
            F.min(struct(-col("unit_minutes"), "locoid"))["locoid"].alias("top_unit"),
        )
    )
    # Fault codes are 16-bit integers, so this unpartitioned window has at most 32,767 rows.
    window = Window.orderBy(desc("minutes"), "faultnum")
    sum_minutes = F.sum("minutes")
    return code_stats.select(
        "faultnum",
        row_number().over(window).alias("place"),
        "samples",
        "minutes",
        "units",
        "top_unit",
        percent(sum_minutes.over(window), sum_minutes.over(whole(window))).alias(
            "cumulative_pct"
        ),
    )


def _fault_ts() -> Column:
    return when(col("fault_count") > 0, col("ts"))


def fault_follows(horizon_minutes: int = FAULT_HORIZON_MINUTES) -> Column:
    """Return whether the unit logs a fault 1 to ``horizon_minutes`` minutes after a feature row."""
    next_fault = F.min(_fault_ts()).over(
        ordered_unit_window().rowsBetween(1, horizon_minutes)
    )
    return null_as_false(next_fault <= add_minutes(col("ts"), horizon_minutes))


def fault_warning_lead_times(
    scored: DataFrame, lookback_minutes: int = 60
) -> DataFrame:
    """Return each fault onset with the unit's latest anomaly in the lookback period, if any."""
    preceding_window = ordered_unit_window().rowsBetween(Window.unboundedPreceding, -1)
    anomaly = when(col("is_anomaly") == 1, struct("ts", "anomaly_types"))
    lead_minutes = minutes_between(col("warning.ts"), col("ts"))
    return (
        scored.withColumns(
            {
                "warning": last(anomaly, ignorenulls=True).over(preceding_window),
                "continues": null_as_false(
                    lag_by_unit(_fault_ts()) == add_minutes(col("ts"), -1)
                ),
            }
        )
        .filter("fault_count > 0 AND NOT continues")
        .withColumn("warning", when(lead_minutes <= lookback_minutes, col("warning")))
        .select(
            "locoid",
            "ts",
            "max_faultnum",
            col("warning.ts").alias("warning_ts"),
            lead_minutes.alias("lead_minutes"),
            col("warning.anomaly_types").alias("warning_types"),
        )
    )


def tag_fault_precision(
    scored: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Compute each tag's precision as a fault predictor and its lift over the fleet base rate."""
    tag_set_counts = (
        scored.withColumn("is_followed", fault_follows())
        .groupBy("anomaly_types")
        .agg(count("*").alias("minutes"), count_if("is_followed").alias("followed"))
    )
    tag_stats = tag_set_counts.agg(
        try_divide(F.sum("followed"), F.sum("minutes")).alias("base_rate"),
        *(
            struct(
                total(when(has_tag(tag), col("minutes"))).alias("tagged"),
                total(when(has_tag(tag), col("followed"))).alias("followed"),
            ).alias(tag)
            for tag in all_tags(settings)
        ),
    )
    precision = try_divide("followed", "tagged")
    return unpivot_structs(tag_stats, ["base_rate"], "tag").select(
        "tag",
        "tagged",
        "followed",
        precision.alias("followed_share"),
        "base_rate",
        try_divide(precision, "base_rate").alias("lift"),
    )
