"""Fault-free survival analysis and feature drift detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lead, product

from axlewatch.functions.clock import timestamp_literal
from axlewatch.functions.windows import ordered_unit_window, whole
from axlewatch.operators.features import is_moving
from axlewatch.settings import DEFAULT_FOREST, ForestSettings


def fault_free_survival(features: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of spells (runs of a unit's fault-free minutes).

    A spell is ``failed`` if a fault follows it, and ``unfinished`` (right-censored) if it reaches
    the end of the unit's history. ``survival`` is the probability of lasting more than
    ``spell_minutes`` reported minutes.
    """
    is_faulty = col("fault_count") > 0
    time_window = ordered_unit_window()
    lengths = (
        features.select(
            "locoid",
            "fault_count",
            count_if(is_faulty).over(time_window).alias("spell"),
            lead(is_faulty, default=False).over(time_window).alias("fails"),
        )
        .filter(~is_faulty)
        .groupBy("locoid", "spell")
        .agg(count("*").alias("spell_minutes"), bool_or("fails").alias("fails"))
        .groupBy("spell_minutes")
        .agg(
            count_if("fails").alias("failed"),
            count_if(~col("fails")).alias("unfinished"),
        )
    )
    # Unpartitioned windows are safe here: one row per spell length, bounded by the data's time span.
    by_length = Window.orderBy("spell_minutes")
    spells = col("failed") + col("unfinished")
    at_risk = (
        F.sum(spells).over(whole(by_length)) - F.sum(spells).over(by_length) + spells
    )
    return lengths.select(
        "spell_minutes", at_risk.alias("at_risk"), "failed", "unfinished"
    ).select(
        "*",
        product(1 - col("failed") / col("at_risk")).over(by_length).alias("survival"),
    )


def feature_drift(
    features: DataFrame, since: date, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compare each unit's model feature distributions before and from ``since``, while moving.

    ``drift`` is the Kolmogorov-Smirnov distance, from 0 for equal distributions to 1. Values are
    compared as 32-bit floats, so that rounding noise in equal means does not count as drift.
    """
    is_after = col("ts") >= timestamp_literal(since)
    float_columns = (col(name).cast("float") for name in settings.features)
    values = (
        features.filter(is_moving(settings.moving_share))
        .select("locoid", is_after.alias("after"), *float_columns)
        .unpivot(["locoid", "after"], None, "feature", "value")
        .filter("value IS NOT NULL")
    )
    # Compute each period's cumulative count up to the current value, including ties.
    value_window = Window.partitionBy("locoid", "feature").orderBy("value")
    counts = {}
    for period, in_period in {"before": ~col("after"), "after": col("after")}.items():
        counts[f"upto_{period}"] = count_if(in_period).over(value_window)
        counts[f"n_{period}"] = count_if(in_period).over(whole(value_window))

    def median(period: str) -> Column:
        low, high = (
            f"min(IF(2 * upto_{period} {op} n_{period}, value, NULL))"
            for op in (">=", ">")
        )
        return expr(f"(DOUBLE({low}) + DOUBLE({high})) / 2 AS median_{period}")

    drift = expr("max(abs(upto_before / n_before - upto_after / n_after)) AS drift")
    return (
        values.withColumns(counts)
        .filter("n_before > 0 AND n_after > 0")
        .groupBy("locoid", "feature", "n_before", "n_after")
        .agg(median("before"), median("after"), drift)
    )
