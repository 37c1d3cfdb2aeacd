"""Learn operating regimes by k-means on speed, traction current and brake pressure.

MLlib's k-means samples its initial centres per partition, so its result depends on partitioning.
Here the centres are initialised from a coarse, fixed-size histogram of all minutes, then refined on
the full data with one aggregation per iteration.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    stddev_pop,
)

from axlewatch.functions.rows import any_of
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.sources.scratch import checkpoint_dataframe

REGIME_FEATURES = ("avg_speed", "current_i_mean", "pressure_brake_mean")

_SCALED_COLUMNS = tuple(f"{name}_scaled" for name in REGIME_FEATURES)

# Histogram cells are 0.25 standard deviations wide near the mean and widen away from it,
# with at most 49 along each axis.
_CELLS_PER_STDDEV = 4
_MAX_CELL_INDEX = 24

_RANDOM_STARTS = 8
_MAX_PASSES = 100
_CONVERGENCE_FRACTION = 0.998


@dataclass(frozen=True)
class Regimes:
    """The regime of each complete row (``minutes``) and regime means in raw units (``centres``)."""

    minutes: DataFrame
    centres: DataFrame


def fit_regimes(features: DataFrame, num_clusters: int = 4, seed: int = 42) -> Regimes:
    """Cluster the minutes that have all three features. Regimes are numbered by ascending speed."""
    complete_df = checkpoint_dataframe(
        features.select(*BUCKET_KEY, *REGIME_FEATURES).dropna()
    )
    points = _standardise(complete_df)
    cells, weights = _histogram(points)
    regime = lit(0)
    if len(cells):
        centres, means = _run_kmeans(
            points, _initial_centres(cells, weights, num_clusters, seed), num_clusters
        )
        speed_ranks = np.argsort(np.lexsort(means.T[::-1]))
        regime = lit(speed_ranks.tolist())[_nearest_centre(centres)]
    assignments = points.withColumn("regime", regime).drop(*_SCALED_COLUMNS)
    return Regimes(
        assignments,
        assignments.groupBy("regime").agg(
            count("*").alias("minutes"),
            *(avg(name).alias(name) for name in REGIME_FEATURES),
        ),
    )


def _standardise(df: DataFrame) -> DataFrame:
    moments = df.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in REGIME_FEATURES)
    )
    scaled_cols = {
        f"{name}_scaled": (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in moments.first().asDict().items()
    }
    return df.withColumns(scaled_cols)


def _histogram(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and row count of each non-empty cell, in deterministic order."""

    def to_cell_index(axis: str) -> Column:
        cell = floor(asinh(axis) * _CELLS_PER_STDDEV)
        return greatest(least(cell, lit(_MAX_CELL_INDEX)), lit(-_MAX_CELL_INDEX))

    cells = points.groupBy(*map(to_cell_index, _SCALED_COLUMNS)).agg(
        *map(avg, _SCALED_COLUMNS), count("*")
    )
    cell_stats = np.array(sorted(cells.collect()), dtype=float).reshape(
        -1, 2 * len(_SCALED_COLUMNS) + 1
    )
    return cell_stats[:, len(_SCALED_COLUMNS) : -1], cell_stats[:, -1]


def _initial_centres(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Cluster the histogram from speed-quantile and random starts, keeping the lowest inertia."""
    speed_order = np.argsort(cells[:, 0], kind="stable")
    cells = cells[speed_order]
    weights = weights[speed_order]
    speed_bins = (np.cumsum(weights) - weights / 2) * num_clusters // weights.sum()
    initialisations = [_weighted_means(cells, weights, speed_bins)]
    rng = np.random.default_rng(seed)
    for _ in range(_RANDOM_STARTS):
        initialisations.append(
            rng.choice(
                cells, min(num_clusters, len(cells)), False, weights / weights.sum()
            )
        )

    results = []
    for centres in initialisations:
        for _ in range(_MAX_PASSES):
            distances = ((cells[:, None] - centres) ** 2).sum(axis=2)
            prev_centres = centres
            centres = _weighted_means(cells, weights, distances.argmin(axis=1))
            if np.array_equal(prev_centres, centres):
                break
        results.append((weights @ distances.min(axis=1), centres))
    return min(results, key=lambda result: result[0])[1]


def _weighted_means(
    cells: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    member_weights = (labels == np.unique(labels)[:, None]) * weights
    return member_weights @ cells / member_weights.sum(axis=1, keepdims=True)


def _run_kmeans(
    points: DataFrame, centres: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until almost no cluster assignments change.

    Returns the centres that define the clusters, and the cluster means. While there are too few
    clusters, the point farthest from its nearest centre seeds a new one.
    """
    prev_centres = None
    for _ in range(_MAX_PASSES):
        is_unchanged = (
            lit(False)
            if prev_centres is None
            else col("group") == _nearest_centre(prev_centres)
        )
        distance = array_min(_squared_distances(centres))
        clusters = sorted(
            points.withColumns(
                {"group": _nearest_centre(centres), "distance": distance}
            )
            .groupBy("group")
            .agg(
                count("*").alias("minutes"),
                count_if(is_unchanged).alias("staying"),
                array(*map(avg, _SCALED_COLUMNS)).alias("mean"),
                any_of(F.min(axis) < F.max(axis) for axis in _SCALED_COLUMNS).alias(
                    "divisible"
                ),
                F.max("distance").alias("reach"),
                array(*(max_by(axis, "distance") for axis in _SCALED_COLUMNS)).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        num_unchanged = sum(cluster.staying for cluster in clusters)
        if num_unchanged >= _CONVERGENCE_FRACTION * sum(
            cluster.minutes for cluster in clusters
        ):
            return prev_centres, centres
        means = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.divisible]
        if len(clusters) < num_clusters and splittable:
            new_centre = max(splittable, key=lambda cluster: cluster.reach).farthest
            prev_centres = None
            centres = np.array([*means, new_centre])
        else:
            prev_centres = centres[[cluster.group for cluster in clusters]]
            centres = np.array(means)
    raise RuntimeError(f"the regimes did not settle in {_MAX_PASSES} passes")


def _squared_distances(centres: np.ndarray) -> Column:
    """Return an array of squared distances from a row to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - ({coord!r}D), 2)"
            for axis, coord in zip(_SCALED_COLUMNS, centre, strict=True)
        )
        for centre in centres.tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre(centres: np.ndarray) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
