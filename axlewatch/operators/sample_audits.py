"""Data quality audits for samples: cleaning impact, duplicates and channel profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    to_date,
)

from axlewatch.functions.numeric import finite_sql
from axlewatch.operators.cleaning import (
    nullify_non_finite,
    drop_null_timestamps,
    is_zero_fix,
)
from axlewatch.schema import CHANNELS


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Count the values cleaning nullifies, per unit and date. Samples it drops have a null date."""
    # Comparisons with null evaluate to null, so only NaN and infinite values are counted.
    non_finite_sql = " + ".join(
        f"IF(abs({name}) >= FLOAT('inf'), 1, 0)" for name in CHANNELS
    )
    has_latitude = expr(finite_sql("latitude")).isNotNull()
    return raw_df.groupBy("locoid", to_date("devicetime").alias("date")).agg(
        count("*").alias("samples"),
        count_if(is_zero_fix()).alias("zero_fixes"),
        expr("count_if((latitude <=> 0) != (longitude <=> 0)) AS half_zero_fixes"),
        count_if(has_latitude & ~is_zero_fix()).alias("fixes"),
        expr(f"sum({non_finite_sql}) AS non_finite_readings"),
    )


def duplicate_sample_audit(raw_df: DataFrame) -> DataFrame:
    """Count each unit's duplicate timestamps, and those that conflict or span several files.

    Rows with the same timestamp are compared by 64-bit hashes, so only 40 bytes are shuffled
    instead of the whole sample. The collision probability for two different rows is 1 in 2**64.
    """
    # xxhash64 skips nulls, so replace them with a NaN sentinel to preserve channel positions.
    readings_sql = ", ".join(f"coalesce({name}, FLOAT('NaN'))" for name in CHANNELS)

    def has_multiple_values(hash_col: str) -> Column:
        return F.min(hash_col) != F.max(hash_col)

    return (
        nullify_non_finite(drop_null_timestamps(raw_df))
        .selectExpr(
            "locoid",
            "devicetime",
            f"xxhash64(faultnum, {readings_sql}) AS content",
            "xxhash64(source_file) AS origin",
        )
        .groupBy("locoid", "devicetime")
        .agg(
            count("*").alias("rows"),
            has_multiple_values("content").alias("conflicts"),
            has_multiple_values("origin").alias("crosses_files"),
        )
        .groupBy("locoid")
        .agg(
            F.sum("rows").alias("samples"),
            count("*").alias("instants"),
            count_if(col("rows") > 1).alias("repeated_instants"),
            count_if("conflicts").alias("conflicting_instants"),
            count_if("crosses_files").alias("cross_file_instants"),
        )
    )


def channel_profile(samples_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Profile each schema channel's completeness, value range and out-of-range readings.

    ``channels_df`` has one row per ``channel`` with a ``low_limit`` and a ``high_limit``. Only rows
    for the 36 schema channels are collected to the driver. Missing, null or NaN limits are ignored.
    """
    limits_df = channels_df.filter(col("channel").isin(*CHANNELS)).replace(
        float("nan"), None
    )
    limits = {row.channel: row for row in limits_df.collect()}

    def get_limit(limit_col: str) -> Column:
        values = [
            limits[name][limit_col] if name in limits else None for name in CHANNELS
        ]
        return lit(values).cast("array<double>")[col("pos")]

    value = col("col").cast("double")
    profiles_df = (
        samples_df.select(posexplode(array(*CHANNELS)))
        .groupBy("pos")
        .agg(
            count(value).alias("filled"),
            count_if(value.isNull()).alias("missing"),
            F.min(value).alias("min_value"),
            avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
            count_if(value < get_limit("low_limit")).alias("below_limit"),
            count_if(value > get_limit("high_limit")).alias("above_limit"),
        )
    )
    names_df = samples_df.sparkSession.tvf.posexplode(lit(list(CHANNELS))).toDF(
        "pos", "channel"
    )
    return (
        names_df.join(profiles_df, "pos", "left")
        .fillna(0, ["filled", "missing", "below_limit", "above_limit"])
        .drop("pos")
    )


def store_inventory(samples_df: DataFrame) -> DataFrame:
    """Summarize stored samples by source file and date, to help detect replaced files."""
    return samples_df.groupBy("source_file", "date").agg(
        count("*").alias("row_count"),
        F.min("devicetime").alias("first_time"),
        F.max("devicetime").alias("last_time"),
        count("latitude").alias("fixes"),
        avg("xtempmotor1_1").alias("avg_temp"),
    )


def date_inventory(samples_df: DataFrame) -> DataFrame:
    """Summarize stored samples by date, to help detect missing or duplicate rows."""
    remark = col("remark") if "remark" in samples_df.columns else lit(None)
    return samples_df.groupBy("date").agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("source_files"),
        count_distinct("locoid").alias("units"),
        F.min("devicetime").alias("first_time"),
        F.max("devicetime").alias("last_time"),
        avg("xtempmotor1_1").alias("avg_temp"),
        count(remark).alias("remarks"),
    )
