"""The third detection layer: one isolation forest per unit, fitted on the rows that it scores.

A unit's rows are split into slices of bounded size. The unit's *pool*, the bounded random subset
that the trees sample from, is replicated to every slice, so each slice fits the same forest.
Fitting is cheap compared with scoring, and this avoids both loading a long history into Python
memory and distributing a model.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    percentile,
    posexplode,
    sequence,
    sort_array,
    when,
)

from axlewatch.functions.numeric import indicator
from axlewatch.functions.windows import unit_window
from axlewatch.models import forest_inputs
from axlewatch.models.isolation_trees import Forest, to_matrix
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.settings import DEFAULT_FOREST, ForestSettings

POOLS_PER_SLICE = 4

_EXPLANATION_SCHEMA = (
    "value array<double>, point array<float>, levels_saved array<double>"
)


def isolation_forest_scores(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compute each training row's ``isolation_score``; ``anomaly_ml`` flags a unit's top scores."""
    return _scored(features, settings, explain=False)


def explain_flags(
    features: DataFrame, top_n: int = 3, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return the ``top_n`` features that contribute most to isolating each flagged bucket.

    ``levels_saved`` is how much splits on the feature reduce the bucket's mean path length, and
    ``share`` is its fraction of all such reductions. ``value`` is the reading, null if it was
    missing, and ``standard_score`` is its z-score relative to the unit's mean.
    """
    feature_names = forest_inputs.input_feature_names(features, settings)
    flagged = _scored(features, settings, explain=True).filter("anomaly_ml = 1")
    contributions = arrays_zip("levels_saved", "feature", "value", "point")
    top_contributions = F.slice(sort_array(contributions, asc=False), 1, top_n)
    total = aggregate(
        "levels_saved", lit(0.0), lambda acc, x: acc + greatest(x, lit(0.0))
    )
    return (
        flagged.withColumns({"feature": lit(feature_names), "all_saved": total})
        .select("*", posexplode(top_contributions).alias("index", "reason"))
        .select(
            *BUCKET_KEY,
            "isolation_score",
            (col("index") + 1).alias("place"),
            "reason.feature",
            "reason.value",
            col("reason.point").cast("double").alias("standard_score"),
            "reason.levels_saved",
            expr("try_divide(greatest(reason.levels_saved, 0), all_saved) AS share"),
        )
    )


def _scored(features: DataFrame, settings: ForestSettings, explain: bool) -> DataFrame:
    """Return every training row with its isolation score and anomaly flag.

    With ``explain``, each slice also computes feature contributions for its top k rows by score,
    where k is the maximum number of flags for the whole unit. This covers all its flagged rows.
    """
    pool_size = forest_inputs.pool_size(settings)
    contamination = settings.contamination
    n_trees = settings.trees
    rows_per_tree = settings.rows_per_tree
    seed = settings.seed

    def score_slice(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        pool = batch.filter(pc.less(batch["draw"], pool_size)).sort_by("draw")
        forest = Forest.fit(
            to_matrix(pool["point"]), n_trees, rows_per_tree, (seed, key[0].as_py())
        )
        rows = batch.filter(batch["is_own"])
        matrix = to_matrix(rows["point"])
        scores = forest.scores(matrix)
        columns = {
            "locoid": rows["locoid"],
            "ts": rows["ts"],
            "isolation_score": scores,
        }
        if explain:
            sorted_idx = np.argsort(-scores)
            top_idx = sorted_idx[
                : math.ceil(contamination * rows["training_rows"][0].as_py())
            ]
            ranks = pc.index_in(np.arange(len(rows)), pa.array(top_idx))
            columns |= {
                name: rows[name].take(top_idx).take(ranks)
                for name in ("value", "point")
            }
            contributions = pa.array(forest.levels_saved(matrix[top_idx]).tolist())
            columns["levels_saved"] = contributions.take(ranks)
        return pa.table(columns)

    inputs = [*BUCKET_KEY, "slice", "is_own", "draw", "point"]
    schema = f"{features.select(*BUCKET_KEY).schema.toNullable().toDDL()}, isolation_score double"
    if explain:
        inputs += ["value", "training_rows"]
        schema += f", {_EXPLANATION_SCHEMA}"
    slices = (
        _slice_training_rows(features, settings)
        .select(*inputs)
        .groupBy("locoid", "slice")
    )
    scored = slices.applyInArrow(score_slice, schema)
    cutoff = percentile("isolation_score", 1 - contamination).over(unit_window())
    return scored.withColumn("anomaly_ml", indicator(col("isolation_score") > cutoff))


def _slice_training_rows(features: DataFrame, settings: ForestSettings) -> DataFrame:
    """Assign each training row to a ``slice``.

    Pool rows are replicated to all of their unit's slices, with ``is_own`` true in exactly one.
    """
    pool_size = forest_inputs.pool_size(settings)
    slice_size = POOLS_PER_SLICE * pool_size
    primary_slice = floor(col("draw") / slice_size)
    last_slice = floor((col("training_rows") - 1) / slice_size)
    range_end = when(col("draw") < pool_size, last_slice).otherwise(primary_slice)
    return (
        forest_inputs.build_feature_vectors(features, settings)
        .filter(forest_inputs.has_enough_rows(settings))
        .withColumn("slice", explode(sequence(primary_slice, range_end)))
        .withColumn("is_own", col("slice") == primary_slice)
    )
