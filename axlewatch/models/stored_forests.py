"""Store per-unit isolation forests as table rows, so new data can be scored without refitting.

A model row has the unit's ``training_rows``, each feature's imputation and scaling parameters, the
``score_cut`` threshold and the serialised ``forest``. The last two are null if the unit has too
few training rows.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile, struct, when

from axlewatch.functions.clock import get_bucket_start
from axlewatch.functions.numeric import double, indicator
from axlewatch.models import forest_inputs
from axlewatch.models.isolation_trees import Forest, to_matrix
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.settings import DEFAULT_FOREST, ForestSettings
from axlewatch.sources.scratch import checkpoint_dataframe, staged

# Maximum number of minutes per unit that a task scores in one batch.
_PERIOD_MINUTES = 64 * 24 * 60


def fit_unit_models(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit and return one model row for each unit that has moving buckets in ``features``."""
    scaling_cols = forest_inputs.scaling_column_names(
        forest_inputs.input_feature_names(features, settings)
    )
    vectors = checkpoint_dataframe(
        forest_inputs.build_feature_vectors(features, settings).select(
            *BUCKET_KEY,
            "draw",
            "point",
            "training_rows",
            when(col("draw") == 0, struct(*scaling_cols)).alias("scaling"),
        )
    )
    training = vectors.filter(forest_inputs.has_enough_rows(settings))
    forests = staged(_fit_forests(training, settings), "forests")
    cutoff = percentile("isolation_score", 1 - settings.contamination).alias(
        "score_cut"
    )
    cutoffs = (
        _score(training.select(*BUCKET_KEY, "point"), forests)
        .groupBy("locoid")
        .agg(cutoff)
    )
    unit_stats = vectors.filter("draw = 0").select(
        "locoid", "training_rows", "scaling.*"
    )
    return unit_stats.join(cutoffs, "locoid", "left").join(forests, "locoid", "left")


def score_with_models(
    features: DataFrame, models: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Score each moving bucket with its unit's model; score and cutoff are null without one."""
    names = forest_inputs.input_feature_names(features, settings)
    moving_df = forest_inputs.select_moving_rows(features, settings).join(
        models.drop("forest"), "locoid", "left"
    )
    vectors = checkpoint_dataframe(
        forest_inputs.standardise(forest_inputs.fill(moving_df, names), names).select(
            *BUCKET_KEY, "training_rows", "score_cut", forest_inputs.point(names)
        )
    )
    return _score(vectors, models.select("locoid", "forest").dropna()).select(
        *BUCKET_KEY,
        coalesce("training_rows", lit(0)).alias("training_rows"),
        "isolation_score",
        "score_cut",
        indicator(col("isolation_score") > col("score_cut")).alias("anomaly_ml"),
    )


def _fit_forests(training: DataFrame, settings: ForestSettings) -> DataFrame:
    n_trees = settings.trees
    rows_per_tree = settings.rows_per_tree
    seed = settings.seed

    def fit_forest(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        unit_id = key[0].as_py()
        matrix = to_matrix(pool.sort_by("draw")["point"])
        forest = Forest.fit(matrix, n_trees, rows_per_tree, (seed, unit_id))
        return pa.table({"locoid": [unit_id], "forest": [forest.to_bytes()]})

    pools = training.filter(col("draw") < forest_inputs.pool_size(settings))
    return (
        pools.select("locoid", "draw", "point")
        .groupBy("locoid")
        .applyInArrow(fit_forest, "locoid bigint, forest binary")
    )


def _score(vectors: DataFrame, forests: DataFrame) -> DataFrame:
    """Replace each row's ``point`` with its ``isolation_score``, batched by unit and period."""

    def score_batch(batch: pa.Table, model: pa.Table) -> pa.Table:
        scores = pa.nulls(len(batch), pa.float64())
        if len(model):
            forest = Forest.from_bytes(model["forest"][0].as_py())
            scores = pa.array(forest.scores(to_matrix(batch["point"])))
        return batch.drop_columns(["point", "period"]).append_column(
            "isolation_score", scores
        )

    group_keys = ["locoid", "period"]
    with_period = vectors.withColumn("period", get_bucket_start("ts", _PERIOD_MINUTES))
    models = with_period.select(*group_keys).distinct().join(forests, "locoid")
    schema = vectors.drop("point").withColumn("isolation_score", double(None)).schema
    return (
        with_period.groupBy(*group_keys)
        .cogroup(models.toDF("unit", "start", "forest").groupBy("unit", "start"))
        .applyInArrow(score_batch, schema)
    )
