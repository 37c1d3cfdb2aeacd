"""Aggregate cleaned samples into one row of features per unit and time bucket.

All measures come from a single aggregation. Spark's partial aggregation means each task shuffles
only one row per bucket, regardless of the sampling rate. Buckets without samples are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
    when,
)

from axlewatch.functions.clock import get_bucket_start
from axlewatch.functions.windows import change
from axlewatch.operators.measures import (
    MEASURE_NAMES,
    Measure,
    Total,
    select_measures,
    required_totals,
)
from axlewatch.settings import DEFAULT_FEATURES, MOVING_SHARE, FeatureSettings

BUCKET_KEY = ["locoid", "ts"]
FEATURE_COLUMNS = (
    *BUCKET_KEY,
    *MEASURE_NAMES,
    "energy_efficiency",
    "temp_motor1_1_rate",
)

# SQL templates for aggregating samples into each kind of total.
_TOTAL_SQL = {
    "rows": "count(*)",
    "count": "count({channel})",
    "sum": "sum({channel})",
    "min": "min({channel})",
    "max": "max({channel})",
    "squares": "regr_sxx({channel}, {channel})",
    "positive": "count_if({channel} > 0)",
    "moving": "count_if({channel} > {speed})",
}

# SQL templates for merging two partial totals, a and b. Kinds not listed here are summed.
_COMBINED_SQL = {
    "min": "least({a}, {b})",
    "max": "greatest({a}, {b})",
    "squares": "{a} + {b} + pow({mean_a} - {mean_b}, 2) * try_divide({n_a} * {n_b}, {n_a} + {n_b})",
}


def build_features(
    samples: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Build the feature table (58 columns by default) from cleaned samples."""
    buckets = measure_buckets(samples, select_measures(settings.measures), settings)
    return with_derived_features(buckets, settings)


def measure_buckets(
    samples: DataFrame,
    measures: Sequence[Measure],
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Compute ``measures`` per ``locoid`` and bucket start ``ts``."""
    return measures_from_totals(bucket_totals(samples, measures, settings), measures)


def bucket_totals(
    samples: DataFrame,
    measures: Sequence[Measure],
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Compute the totals (mergeable aggregates) that ``measures`` require, per unit and bucket."""

    def build_agg_expr(total: Total) -> Column:
        sql = _TOTAL_SQL[total.kind].format(
            channel=total.channel, speed=settings.moving_speed
        )
        return expr(f"{sql} AS {total.name}")

    ts = get_bucket_start("devicetime", settings.width_minutes).alias("ts")
    return samples.groupBy("locoid", ts).agg(
        *map(build_agg_expr, required_totals(measures))
    )


def add_totals(
    df: DataFrame, struct_col: str, measures: Sequence[Measure]
) -> DataFrame:
    """Merge each row's totals with those in the nullable struct column ``struct_col``."""

    def combine(total: Total) -> Column:
        count_col, sum_col = (
            Total(kind, total.channel).name for kind in ("count", "sum")
        )
        terms = {}
        for side, prefix in {"a": "", "b": f"{struct_col}."}.items():
            terms[side] = f"{prefix}{total.name}"
            terms[f"n_{side}"] = f"DOUBLE({prefix}{count_col})"
            terms[f"mean_{side}"] = (
                f"try_divide({prefix}{sum_col}, {prefix}{count_col})"
            )
        merge_sql = _COMBINED_SQL.get(total.kind, "{a} + {b}").format(**terms)
        return expr(f"coalesce({merge_sql}, {terms['a']}, {terms['b']})")

    return df.withColumns(
        {total.name: combine(total) for total in required_totals(measures)}
    )


def merge_totals(partials: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Merge partial totals into one row per unit and bucket."""

    def build_merge_expr(total: Total) -> Column:
        agg_func = total.kind if total.kind in ("min", "max") else "sum"
        correction = (
            f" + {_between_group_squares_sql(total.channel)}"
            if total.kind == "squares"
            else ""
        )
        return expr(f"{agg_func}({total.name}){correction} AS {total.name}")

    return partials.groupBy(*BUCKET_KEY).agg(
        *map(build_merge_expr, required_totals(measures))
    )


def _between_group_squares_sql(channel: str) -> str:
    """Return SQL for the count-weighted between-group sum of squares of a bucket's partial totals.

    Uses co-moments for numerical stability. Raw sums of squares would be simpler, but lose the
    precision needed to distinguish a constant signal from a nearly constant one.
    """
    n_col, sum_col = (Total(kind, channel).name for kind in ("count", "sum"))
    mean = f"try_divide({sum_col}, {n_col})"
    grand_mean = f"try_divide(sum({sum_col}), sum({n_col}))"
    return f"greatest(regr_sxy({sum_col}, {mean}) - {grand_mean} * regr_sxy({n_col}, {mean}), 0)"


def roll_up_totals(
    totals: DataFrame, measures: Sequence[Measure], width_minutes: int
) -> DataFrame:
    """Roll totals up into wider buckets, whose width must be a multiple of the current width."""
    return merge_totals(
        totals.withColumn("ts", get_bucket_start("ts", width_minutes)), measures
    )


def measures_from_totals(totals: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Compute ``measures`` from their totals."""
    return totals.selectExpr(*BUCKET_KEY, *(measure.sql for measure in measures))


def with_derived_features(
    buckets: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add energy efficiency and temperature rate, each only if its input columns are present."""
    return with_temperature_rate(with_energy_efficiency(buckets, settings))


def with_energy_efficiency(
    buckets: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add ``energy_efficiency`` in kWh/km; null unless the distance exceeds ``min_distance_km``."""
    if not {"energy_consumption", "distance_km"}.issubset(buckets.columns):
        return buckets
    # Compare as floats: widened to a double, a distance of 0.1 would exceed a limit of 0.1.
    exceeds_min_distance = col("distance_km") > lit(settings.min_distance_km).cast(
        "float"
    )
    efficiency = when(
        exceeds_min_distance, try_divide("energy_consumption", "distance_km")
    )
    return buckets.withColumn("energy_efficiency", efficiency.cast("float"))


def with_temperature_rate(buckets: DataFrame) -> DataFrame:
    """Add the change in mean motor temperature since the unit's previous bucket, across any gap."""
    if "temp_motor1_1_mean" not in buckets.columns:
        return buckets
    return buckets.withColumn("temp_motor1_1_rate", change("temp_motor1_1_mean"))


def is_moving(threshold: float = MOVING_SHARE) -> Column:
    """Return whether the unit's moving fraction of the bucket exceeds ``threshold``."""
    return col("pct_moving") > threshold


def feature_table_summary(features: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, distinct unit count and time range."""
    return features.agg(
        count("*").alias("total_rows"),
        count_distinct("locoid").alias("unique_locos"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
    )
