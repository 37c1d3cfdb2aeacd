"""Per-unit time series operations: trip segmentation, gap detection and interpolation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from axlewatch.functions.clock import minutes_between, add_minutes, timestamp_literal
from axlewatch.functions.windows import change, lag_by_unit
from axlewatch.operators.features import is_moving
from axlewatch.operators.runs import group_into_runs
from axlewatch.sources.scratch import checkpoint_dataframe


def trip_segments(scored_df: DataFrame, max_stop_minutes: int = 5) -> DataFrame:
    """Group each unit's moving minutes into trips, splitting on gaps over ``max_stop_minutes``."""
    return (
        group_into_runs(scored_df.filter(is_moving()), ["locoid"], max_stop_minutes)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("moving_minutes"),
            F.sum("distance_km").alias("distance_km"),
            F.sum("energy_consumption").alias("energy_kwh"),
            F.max("max_speed").alias("top_speed"),
            F.sum("is_anomaly").alias("anomalies"),
        )
        .drop("run")
    )


def reporting_gaps(features_df: DataFrame) -> DataFrame:
    """Find gaps in each unit's data. A gap flagged ``while_moving`` is not an end-of-shift stop."""
    gap_start = add_minutes(lag_by_unit("ts"), 1)
    return features_df.select(
        "locoid",
        gap_start.alias("gap_start"),
        col("ts").alias("gap_end"),
        minutes_between(gap_start, col("ts")).alias("missing_minutes"),
        (lag_by_unit(is_moving()) & is_moving()).alias("while_moving"),
    ).filter("missing_minutes > 0")


def silent_units(features_df: DataFrame) -> DataFrame:
    """Find units whose current reporting gap exceeds all earlier ones, e.g. after a logger failure.

    The current gap is measured up to the fleet's latest minute. Anomaly detection cannot catch
    these units because they send no data to evaluate.
    """
    missing_minutes = minutes_between(lag_by_unit("ts"), col("ts")) - 1
    units_df = checkpoint_dataframe(
        features_df.withColumn("missing", coalesce(missing_minutes, lit(0)))
        .groupBy("locoid")
        .agg(
            F.max("ts").alias("last_seen"),
            F.max("missing").alias("longest_gap_minutes"),
        )
    )
    (latest_ts,) = units_df.agg(F.max("last_seen")).first()
    gap = minutes_between(col("last_seen"), timestamp_literal(latest_ts))
    return units_df.withColumn("silent_minutes", gap).filter(
        "silent_minutes > longest_gap_minutes"
    )


def interpolate_temperature(
    features_df: DataFrame, max_gap_minutes: int = 10
) -> DataFrame:
    """Return per-minute motor temperatures, linearly interpolated across short gaps."""
    temps_df = features_df.selectExpr(
        "locoid", "ts", "temp_motor1_1_mean AS temperature"
    ).dropna()
    gap, offset = col("gap"), col("back")
    minutes_to_fill = when(gap <= max_gap_minutes, gap - 1).otherwise(0)
    temp_delta = when(offset > 0, col("rise") * offset / gap).otherwise(0.0)
    return (
        temps_df.withColumns(
            {
                "gap": minutes_between(lag_by_unit("ts"), col("ts")),
                "rise": change("temperature"),
            }
        )
        .withColumn("back", explode(sequence(lit(0), minutes_to_fill)))
        .select(
            "locoid",
            add_minutes(col("ts"), -offset).alias("ts"),
            (col("temperature") - temp_delta).alias("temperature"),
            (offset > 0).alias("interpolated"),
        )
    )
