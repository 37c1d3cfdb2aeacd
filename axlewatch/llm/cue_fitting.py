"""Fit a noisy-OR classifier over all features (cues) of the examples using column generation.

The log-likelihood is concave in the feature *weights*, ``-log(1 - probability)``, and nearly all
weights are zero at its maximum. Spark therefore sums each feature's gradient over the examples and
adds the best features of each toxic example to an active set. Only the active weights are optimised,
using counts of feature combinations. This repeats until no other feature improves the likelihood.

A toxic text's gradient decays once its features predict it well. Otherwise, a heavily duplicated
text would keep pushing its probability up by assigning weight to its harmless words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    rank,
    sort_array,
)

from axlewatch.functions.rows import aggregate_for_skewed_join
from axlewatch.llm.batches import find_run_starts, slice_batches
from axlewatch.llm.cues import NoisyOr, extract_features
from axlewatch.llm.joins import create_literal_table
from axlewatch.sources.scratch import staged

# Pseudo-count of clean texts added to every feature, which drives redundant weights to zero.
_PRIOR_CLEAN_TEXTS = 1.0
# Upper bound on the probability that a text with no features is toxic, regardless of the labels.
_MAX_LEAK_PROBABILITY = 0.45
# A feature is only added if the ratio of its toxic gradient to its clean-text penalty exceeds this.
_MIN_GAIN = 1.1
# The total weight at which a text's gradient decays (86% probability), and the decay's steepness.
_EXPLAINED, _SHARPNESS = 2.0, 8
_NEGLIGIBLE_WEIGHT = 1e-3
_ITERATIONS = 600


def fit_noisy_or(examples: DataFrame) -> NoisyOr:
    """Fit the classifier on a materialized table of ``example`` (unique), ``toxic`` and ``text``."""
    n_texts, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    candidates = staged(
        _build_candidate_features(examples, n_toxic / max(n_texts, 1)), "evidence"
    )
    penalty_by_feature: dict[int, float] = {}
    while True:
        features = np.array(sorted(penalty_by_feature), np.int64)
        penalties = [
            *map(penalty_by_feature.get, features.tolist()),
            n_texts - n_toxic + _PRIOR_CLEAN_TEXTS,
        ]
        weights = _fit_weights(
            features,
            np.array(penalties),
            _count_feature_sets(candidates, features),
            n_toxic,
        )
        new_features = _select_new_features(candidates, features, weights)
        if not new_features:
            keep_mask = weights[:-1] >= _NEGLIGIBLE_WEIGHT
            probabilities = -np.expm1(-weights)
            return NoisyOr(
                features[keep_mask],
                probabilities[:-1][keep_mask],
                float(probabilities[-1]),
            )
        penalty_by_feature |= new_features


def _build_candidate_features(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return one row per toxic ``example`` and candidate feature ``cue``.

    ``resistance`` is the feature's penalty: its smoothed count of clean texts. A candidate occurs in
    multiple toxic texts and has a toxic rate at least a third of the way from ``base_rate`` to 1.
    """
    min_toxic_rate = base_rate + (1 - base_rate) / 3
    candidates = (
        examples.mapInArrow(_count_features, "cue long, seen long, toxic long")
        .groupBy("cue")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter((col("toxic") > 1) & (col("toxic") >= col("seen") * min_toxic_rate))
        .select(
            "cue", (col("seen") - col("toxic") + _PRIOR_CLEAN_TEXTS).alias("resistance")
        )
    )
    toxic_features = examples.filter("toxic").mapInArrow(
        _explode_features, "example long, cue long"
    )
    return toxic_features.join(candidates, "cue")


def _count_feature_sets(
    candidates: DataFrame, features: np.ndarray
) -> list[tuple[list[int], int]]:
    """Count the toxic examples with each distinct combination of the active ``features``."""
    active = create_literal_table(
        candidates.sparkSession, zip(features.tolist()), "cue long"
    )
    feature_set = sort_array(collect_list("cue")).alias("cues")
    per_example = candidates.join(active, "cue").groupBy("example").agg(feature_set)
    return (
        sorted(per_example.groupBy("cues").count().collect()) if len(features) else []
    )


def _select_new_features(
    candidates: DataFrame, features: np.ndarray, weights: np.ndarray
) -> dict[int, float]:
    """Return penalties for new features whose gain exceeds ``_MIN_GAIN`` and is an example's highest."""
    rows = zip(features.tolist(), weights[:-1].tolist(), strict=True)
    active = create_literal_table(
        candidates.sparkSession, rows, "cue long, weight double"
    )
    example_window = Window.partitionBy("example")
    total_weight = coalesce(F.sum("weight").over(example_window), lit(0.0)) + float(
        weights[-1]
    )
    gradient = expr(f"exp(-pow(total / {_EXPLAINED}, {_SHARPNESS})) / expm1(total)")
    with_totals = candidates.join(active, "cue", "left").withColumn(
        "total", total_weight
    )
    # Cast to float so features that occur in the same examples tie despite rounding error.
    gain = F.sum(gradient / col("resistance")).cast("float").alias("gain")
    gains = aggregate_for_skewed_join(
        with_totals.filter("weight IS NULL"), ["cue"], gain
    )
    top_features = (
        candidates.join(gains.filter(col("gain") > _MIN_GAIN), "cue")
        .withColumn("place", rank().over(example_window.orderBy(desc("gain"))))
        .filter("place = 1")
    )
    return dict(top_features.select("cue", "resistance").distinct().collect())


def _fit_weights(
    features: np.ndarray,
    penalties: np.ndarray,
    feature_set_counts: list[tuple],
    n_toxic: int,
) -> np.ndarray:
    """Return maximum-likelihood weights for the sorted ``features``, followed by the leak weight.

    The leak term applies to every example. Each multiplicative update scales a weight by the ratio
    of its gradient to its penalty, damped by the gradient's elasticity.
    """
    feature_sets = [*(feature_set for feature_set, _ in feature_set_counts), []]
    counts = [count for _, count in feature_set_counts]
    counts = np.array([*counts, n_toxic - sum(counts) + _NEGLIGIBLE_WEIGHT])
    feature_indices = np.concatenate(
        [
            np.append(features.searchsorted(feature_set), len(features))
            for feature_set in feature_sets
        ]
    )
    set_indices = np.arange(len(feature_sets)).repeat(
        [len(feature_set) + 1 for feature_set in feature_sets]
    )

    weights = np.full(len(penalties), 0.1)
    for _ in range(_ITERATIONS):
        totals = np.minimum(
            np.bincount(set_indices, weights[feature_indices]), 2 * _EXPLAINED
        )
        decay = (totals / _EXPLAINED) ** _SHARPNESS
        gradient = counts * np.exp(-decay) / np.expm1(totals)
        elasticity = totals / -np.expm1(-totals) + _SHARPNESS * decay
        gradient_sums, damping = (
            np.bincount(feature_indices, values[set_indices])
            for values in (gradient, gradient * elasticity)
        )
        factors = np.minimum(
            (gradient_sums / penalties) ** (gradient_sums / damping), 2
        )
        weights = np.maximum(weights * factors, 1e-12)
        weights[-1] = min(weights[-1], -np.log1p(-_MAX_LEAK_PROBABILITY))
    return weights


def _explode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices, features = extract_features(batch["text"])
        yield pa.record_batch(
            {"example": batch["example"].take(row_indices), "cue": features}
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices, features = extract_features(batch["text"])
        sort_order = np.argsort(features)
        run_starts = find_run_starts(features[sort_order])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            row_indices[sort_order]
        ]
        yield pa.record_batch(
            {
                "cue": features[sort_order[run_starts]],
                "seen": np.diff(run_starts, append=len(features)),
                "toxic": np.add.reduceat(is_toxic, run_starts, dtype=np.int64),
            }
        )
