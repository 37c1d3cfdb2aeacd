"""Fleet-wide isolation forest, which also covers units with little history."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count

from axlewatch.functions.numeric import double, indicator
from axlewatch.functions.windows import unit_window
from axlewatch.models import forest_inputs
from axlewatch.models.isolation_trees import Forest, to_matrix
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.operators.quantiles import exact_quantiles
from axlewatch.settings import DEFAULT_FOREST, ForestSettings
from axlewatch.sources.scratch import checkpoint_dataframe

# Extra candidates to sample so that even a very small training pool is always filled.
_OVERSAMPLE_MARGIN = 1_000


def fleet_forest_scores(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Score all moving buckets with one fleet-wide forest and flag the top scores as anomalies.

    ``short_history`` marks units with too few rows for a per-unit forest. Only the training pool,
    whose size is fixed by the settings, is collected to the driver; scoring is a map over all rows.
    """
    feature_cols = forest_inputs.input_feature_names(features, settings)
    moving_df = checkpoint_dataframe(
        forest_inputs.select_moving_rows(features, settings)
    )
    points = _impute_and_standardise(moving_df, feature_cols).select(
        *BUCKET_KEY, forest_inputs.point(feature_cols)
    )
    pool = _sample_training_pool(points, moving_df.count(), settings)
    score = double(None)
    if len(pool):
        forest = Forest.fit(
            to_matrix(pool["point"]),
            settings.trees,
            settings.rows_per_tree,
            [settings.seed],
        )

        @arrow_udf("double")
        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(forest.scores(to_matrix(batch)))

        score = score_batch("point")

    scored = checkpoint_dataframe(
        points.select(*BUCKET_KEY, score.alias("isolation_score"))
    )
    (threshold,) = exact_quantiles(
        scored, ["isolation_score"], 1 - settings.contamination
    ).values()
    return scored.select(
        *BUCKET_KEY,
        (count("*").over(unit_window()) <= settings.min_rows).alias("short_history"),
        "isolation_score",
        indicator(col("isolation_score") > double(threshold)).alias("anomaly_ml"),
    )


def _sample_training_pool(
    points: DataFrame, row_count: int, settings: ForestSettings
) -> pa.Table:
    """Collect the rows with the lowest sampling keys out of ``row_count`` input rows.

    Keys are uniformly distributed, so prefiltering on them leaves about twice the pool size to
    sort. Without the filter, every task would send a full pool to the final merge task.
    """
    pool_size = forest_inputs.pool_size(settings)
    sample_key = forest_inputs.draw_key(settings)
    fraction = (2 * pool_size + _OVERSAMPLE_MARGIN) / max(row_count, 1)
    candidates = points.filter(sample_key <= (fraction - 0.5) * 2.0**64)
    return candidates.orderBy(sample_key, *BUCKET_KEY).limit(pool_size).toArrow()


def _impute_and_standardise(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    medians = exact_quantiles(df, feature_cols, 0.5)
    fill_values = {f"{name}_fill": double(median) for name, median in medians.items()}
    imputed = forest_inputs.fill(df.withColumns(fill_values), feature_cols)
    moments = imputed.selectExpr(
        *(f"avg({name}) AS {name}_centre" for name in feature_cols),
        *(f"stddev_pop({name}) AS {name}_spread" for name in feature_cols),
    ).first()
    scaling_params = {name: double(value) for name, value in moments.asDict().items()}
    return forest_inputs.standardise(imputed.withColumns(scaling_params), feature_cols)
