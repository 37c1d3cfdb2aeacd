"""Tests for connected components against a pure-Python reference implementation."""

from itertools import pairwise

import numpy as np
import pytest

from axlewatch.operators.components import connected_components
from axlewatch.operators.geography import hotspot_regions
from tests.builders import collect_sorted_tuples

RNG = np.random.default_rng(5)


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return {node: min(nodes) for nodes in components for node in nodes - {min(nodes)}}


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 1), (2, 3), (3, 2), (2, 3)],
        list(pairwise(RNG.permutation(500).tolist())),
        list(map(tuple, RNG.integers(-150, 150, (200, 2)).tolist())),
    ],
    ids=["no edges", "loops and repeats", "a long shuffled chain", "a random graph"],
)
def test_maps_nodes_to_min_id_in_component(spark, edges):
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        find_connected_components(edges).items()
    )


def test_regions_merge_diagonally_but_not_across_antimeridian(spark):
    hotspots = [(0, 0), (-1, 1), (1, -1), (5, 1440), (5, -1440), (6, -1440)]
    cells = [(*cell, 10, 5) for cell in hotspots] + [(2, -2, 1_000, 0)]
    grid_df = spark.createDataFrame(
        cells, "cell_lat int, cell_lon int, minutes long, anomalies long"
    )
    assert collect_sorted_tuples(hotspot_regions(grid_df)) == sorted(
        [(*cell, -1, 1, 3, 15) for cell in hotspots[:3]]
        + [(5, 1440, 5, 1440, 1, 5)]
        + [(*cell, 5, -1440, 2, 10) for cell in hotspots[4:]]
    )
