"""Test near-duplicate embedding clustering against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from axlewatch.llm.embedding_duplicates import (
    _count_dense_neighbours,
    cluster_embeddings,
)
from axlewatch.llm.sorted_passes import (
    SortedNeighbourhoodSettings,
    find_neighbour_edges,
)
from tests.llm.corpus import make_df, to_sorted_tuples, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """Return randomly oriented unit vectors with the given cosine similarities to ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return unit_vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def find_duplicates_brute_force(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's ID, its neighbour count and the minimum ID in its connected component."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    ids = np.arange(len(vectors))
    previous_labels, labels = None, ids
    while not np.array_equal(previous_labels, labels):
        previous_labels = labels
        labels = np.where(adjacency, labels, len(ids)).min(axis=1)
    return np.column_stack([ids, adjacency.sum(axis=1) - 1, labels])


def collect_duplicate_groups(
    spark, vectors: np.ndarray, settings: SortedNeighbourhoodSettings
) -> np.ndarray:
    groups_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), settings
    )
    return np.array(sorted(groups_df.collect()))


def test_recalls_pairs_just_above_threshold_and_rejects_pairs_just_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1_000, 48))
    vectors = np.vstack(
        [base_vectors, rotate_vectors(rng, base_vectors, [0.950001, 0.949999] * 500)]
    )
    actual = collect_duplicate_groups(
        spark, vectors, SortedNeighbourhoodSettings(window=24)
    )
    expected = find_duplicates_brute_force(vectors)
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.98 * expected[:, 1].sum() == 0.98 * 1_000
    assert (actual == expected)[actual[:, 1] == expected[:, 1]].all()


def test_counts_all_neighbours_in_dense_clusters_larger_than_window(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((2, 32))
    tight_cluster = rotate_vectors(rng, centres[:1].repeat(200, axis=0), 0.999)
    loose_cluster = rotate_vectors(
        rng, centres[1:].repeat(400, axis=0), rng.uniform(0.968, 1, 400)
    )
    angles = np.arange(8) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    noise = rng.standard_normal((100, 32))
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            loose_cluster[:50],
            chain,
            noise,
            noise[:1].repeat(300, axis=0),
        ]
    )
    vectors = rng.permutation(vectors)
    actual = collect_duplicate_groups(
        spark, vectors, SortedNeighbourhoodSettings(window=16, passes=8, crowd_links=4)
    )
    assert np.array_equal(actual, find_duplicates_brute_force(vectors))


def test_dense_cluster_tiles_are_distributed_across_tasks(spark, planned_as_large):
    vectors = rotate_vectors(np.random.default_rng(2), np.ones((200, 16)), 0.975)
    rows = [
        (0, point_id, 1, vector) for point_id, vector in enumerate(vectors.tolist())
    ]
    schema = dict.fromkeys(["component", "point", "weight"], pa.int64())
    cluster_df = make_df(spark, rows, **schema, vector=pa.list_(pa.float64()))
    counts_df = _count_dense_neighbours(
        cluster_df, SortedNeighbourhoodSettings(window=2)
    ).select("*", spark_partition_id())
    point_ids, neighbour_counts, partition_ids = np.array(counts_df.collect()).T
    assert np.array_equal(
        np.bincount(point_ids, neighbour_counts),
        find_duplicates_brute_force(vectors)[:, 1],
    )
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3


def test_pass_compares_exact_window_without_enumerating_dense_cluster_pairs(spark):
    rows = [(n, n, [1.0, n / 1e6]) for n in range(500)]
    schema = {
        "point": pa.int64(),
        "tie_break": pa.int64(),
        "vector": pa.list_(pa.float64()),
    }
    points_df = make_df(spark, rows, **schema)
    edges_df = find_neighbour_edges(
        points_df, SortedNeighbourhoodSettings(window=5, passes=1, crowd_links=100)
    )
    assert edges_df.filter("direct").count() == 5 * 500 - (1 + 2 + 3 + 4 + 5)
    assert (
        find_neighbour_edges(
            points_df, SortedNeighbourhoodSettings(window=50, passes=1)
        ).count()
        < 2 * 500
    )


def test_handles_edge_case_rows(spark):
    # These two vectors have a cosine similarity of exactly 19 / 20.
    rows = [(1, [1.0]), (2, [19.0, 5.0, 3.0, 2.0, 1.0])]
    rows += [
        (3, [0.0, 1e200]),
        (4, [0.0, 1e-200]),
        (4, [0.0, 1e-200]),
        (None, [-0.0, 2.0]),
    ]
    rows += [
        (None, [0.0, 0.0, 1.0]),
        (None, [0.0, 0.0, 1.0]),
        (1, [-1.0]),
        (5, [1.0] * 5_000),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
    ] * 2
    expected = [(1, 1, 1), (2, 1, 1), (3, 3, 3), (4, 3, 3), (4, 3, 3), (None, 3, 3)]
    expected += [(None, 1, None), (None, 1, None), (1, 0, 1), (5, 0, 5)]
    expected += [(vec_id, 0, vec_id) for vec_id, _ in enumerate(invalid_vectors, 10)]
    result_df = cluster_embeddings(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []
