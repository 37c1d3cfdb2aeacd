"""Prepare minute features for an isolation forest: select, impute and standardise them per unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    row_number,
    stddev_pop,
    xxhash64,
)

from axlewatch.functions.numeric import exact_median
from axlewatch.functions.windows import unit_window, whole
from axlewatch.operators.features import BUCKET_KEY, is_moving
from axlewatch.settings import DEFAULT_FOREST, ForestSettings


def input_feature_names(features: DataFrame, settings: ForestSettings) -> list[str]:
    """Return the configured feature columns that are present in the DataFrame."""
    return [name for name in settings.features if name in features.columns]


def scaling_column_names(feature_cols: Sequence[str]) -> list[str]:
    """Return the names of the imputation and scaling parameter columns for ``feature_cols``."""
    return [
        f"{name}_{suffix}"
        for name in feature_cols
        for suffix in ("fill", "centre", "spread")
    ]


def select_moving_rows(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Select keys and model features for moving buckets. Parked units carry no useful signal."""
    cast_exprs = (
        f"DOUBLE({name}) AS {name}" for name in input_feature_names(features, settings)
    )
    return features.filter(is_moving(settings.moving_share)).selectExpr(
        *BUCKET_KEY, *cast_exprs
    )


def training_rows(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return the moving rows of units that have enough of them for training."""
    moving_df = select_moving_rows(features, settings)
    with_counts = _with_unit_row_count(moving_df, unit_window())
    return with_counts.filter(has_enough_rows(settings)).select(*moving_df.columns)


def impute_training_rows(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return training rows with nulls replaced by each feature's exact per-unit median."""
    feature_cols = input_feature_names(features, settings)
    imputed = _impute_by_unit(
        select_moving_rows(features, settings), feature_cols, unit_window()
    )
    return imputed.filter(has_enough_rows(settings)).select(*BUCKET_KEY, *feature_cols)


def training_matrix(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return training rows with features imputed and standardised per unit."""
    feature_cols = input_feature_names(features, settings)
    scaled = _standardise_by_unit(
        impute_training_rows(features, settings), feature_cols, unit_window()
    )
    return scaled.select(*BUCKET_KEY, *feature_cols)


def build_feature_vectors(features: DataFrame, settings: ForestSettings) -> DataFrame:
    """Build a feature vector for every moving row, including units with too few training rows.

    Each row has its raw ``value`` array, the imputed and standardised ``point``, ``draw`` (its
    0-based position in a seeded random ordering of the unit), and the unit's ``training_rows`` and
    scaling parameters. All windows share one ordering, so Spark sorts once and makes two passes.
    """
    feature_cols = input_feature_names(features, settings)
    sample_window = unit_window().orderBy("draw_key", "ts")
    full_window = whole(sample_window)
    numbered = (
        _repartition_by_unit(select_moving_rows(features, settings))
        .withColumns({"draw_key": draw_key(settings), "value": array(*feature_cols)})
        .withColumn("draw", row_number().over(sample_window) - 1)
    )
    scaled = _standardise_by_unit(
        _impute_by_unit(numbered, feature_cols, full_window), feature_cols, full_window
    )
    return scaled.select(
        *BUCKET_KEY,
        "value",
        point(feature_cols),
        "draw",
        "training_rows",
        *scaling_column_names(feature_cols),
    )


def has_enough_rows(settings: ForestSettings) -> Column:
    """Return whether a row's unit has enough training rows for a per-unit forest."""
    return col("training_rows") > settings.min_rows


def _repartition_by_unit(df: DataFrame) -> DataFrame:
    """Repartition by unit, as the windows require, with an explicit partition count.

    Otherwise Spark coalesces partitions by size, but a forest needs far more compute per byte than
    other workloads.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "locoid"
    )


def _with_unit_row_count(df: DataFrame, window: WindowSpec) -> DataFrame:
    return df.withColumn("training_rows", count("*").over(window))


def _impute_by_unit(
    df: DataFrame, feature_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    medians = {f"{name}_fill": exact_median(name).over(window) for name in feature_cols}
    return fill(_with_unit_row_count(df, window).withColumns(medians), feature_cols)


def _standardise_by_unit(
    df: DataFrame, feature_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    means = {f"{name}_centre": avg(name).over(window) for name in feature_cols}
    stddevs = {f"{name}_spread": stddev_pop(name).over(window) for name in feature_cols}
    return standardise(df.withColumns(means | stddevs), feature_cols)


def fill(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Impute nulls in each feature from its ``_fill`` column."""
    return df.withColumns(
        {name: expr(f"coalesce({name}, {name}_fill)") for name in feature_cols}
    )


def standardise(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Z-score each feature using its ``_centre`` and ``_spread``; 0 if it is constant or null."""
    return df.withColumns(
        {
            name: expr(
                f"IF({name}_spread > 0, ({name} - {name}_centre) / {name}_spread, 0)"
            )
            for name in feature_cols
        }
    )


def point(feature_cols: Sequence[str]) -> Column:
    """Assemble the features into a float array.

    Downcasting drops the last digits, which depend on summation order, so results are reproducible.
    """
    return array(*feature_cols).cast("array<float>").alias("point")


def pool_size(settings: ForestSettings) -> int:
    """Return the maximum number of rows sampled across all trees, which is all a fit needs."""
    return settings.trees * settings.rows_per_tree


def draw_key(settings: ForestSettings) -> Column:
    """Return a seeded 64-bit sampling key that is independent of row order and partitioning."""
    return xxhash64(lit(settings.seed), *BUCKET_KEY)
