"""Cluster near-duplicate embeddings with multi-pass sorted neighbourhood search on projections.

Identical vectors are deduplicated into one weighted *point*. The passes produce edges between
points, and the connected components are the clusters. In a dense region of near duplicates, a
window cannot hold all neighbours of a point, so the edges within each such region are then counted
exactly, without being materialized.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from axlewatch.functions.rows import null_as_false, aggregate_for_skewed_join
from axlewatch.llm.cosines import VectorBatch, iter_row_chunks
from axlewatch.llm.sorted_passes import (
    SortedNeighbourhoodSettings,
    find_neighbour_edges,
)
from axlewatch.operators.components import connected_components
from axlewatch.sources.scratch import staged, compute_and_stage

_WINDOWS_PER_TILE = 8
# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    settings: SortedNeighbourhoodSettings = SortedNeighbourhoodSettings(),
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity.

    Returns ``vec_id``, ``n_links`` and ``component_id`` for each input row. ``n_links`` is the
    number of other rows directly linked to it, and ``component_id`` is the minimum id in its
    connected component. The threshold is inclusive: pairs below it are never linked, and identical
    vectors always are. Null, empty and zero vectors, and those with a null or non-finite element,
    have no links. Shorter vectors are treated as zero-padded. Rows with duplicate or null ids are
    each evaluated by their own vector, and a cluster with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    fingerprint = struct(*(xxhash64(lit(seed), vector).alias(seed) for seed in "ab"))
    vectors = embeddings.select(
        "vec_id",
        vector.alias("vector"),
        when(is_valid, fingerprint).alias("fingerprint"),
    )
    clusters = compute_and_stage(
        vectors.sparkSession,
        lambda: _cluster_linked_vectors(vectors, settings),
        "groups",
    )
    return vectors.join(clusters, "fingerprint", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _cluster_linked_vectors(
    vectors: DataFrame, settings: SortedNeighbourhoodSettings
) -> DataFrame:
    """Return ``fingerprint``, ``n_links`` and ``component_id`` for vectors with any link."""
    points = (
        vectors.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("weight"),
            F.min("vec_id").alias("least_id"),
        )
        .selectExpr(
            "*", "monotonically_increasing_id() AS point", "fingerprint.a AS tie_break"
        )
    )
    points = staged(points, "points")
    edges = find_neighbour_edges(points, settings)
    components = staged(
        connected_components(edges).toDF("point", "component"), "components"
    )
    clustered_points = points.join(components, "point", "left").withColumn(
        "component", coalesce("component", "point")
    )

    dense_ids = staged(
        edges.filter("NOT direct").selectExpr("a AS point").distinct(), "crowded"
    )
    neighbour_counts = _count_direct_neighbours(edges, points, dense_ids)
    if not dense_ids.isEmpty():
        dense_points = clustered_points.join(dense_ids, "point").select(
            "component", "point", "weight", "vector"
        )
        neighbour_counts = neighbour_counts.union(
            _count_dense_neighbours(staged(dense_points, "crowds"), settings)
        )
    totals = neighbour_counts.groupBy("point").agg(F.sum("partners").alias("partners"))
    linked = (
        clustered_points.join(totals, "point", "left")
        .withColumn("n_links", expr("weight - 1 + coalesce(partners, 0)"))
        .filter("n_links > 0")
    )
    linked = staged(
        linked.select("fingerprint", "n_links", "component", "least_id"), "linked"
    )
    component_ids = aggregate_for_skewed_join(
        linked, ["component"], F.min("least_id").alias("component_id")
    )
    return linked.join(component_ids, "component").select(
        "fingerprint", "n_links", "component_id"
    )


def _count_direct_neighbours(
    edges: DataFrame, points: DataFrame, dense_ids: DataFrame
) -> DataFrame:
    """Return each endpoint of a direct edge with the other endpoint's weight as ``partners``.

    Edges with both endpoints in ``dense_ids`` are excluded.
    """
    direct_edges = edges.filter("direct")
    dense_edges = direct_edges.join(dense_ids.toDF("a"), "a", "left_semi").join(
        dense_ids.toDF("b"), "b"
    )
    both_directions = (
        "inline(array(struct(a AS point, b AS other), struct(b AS point, a AS other)))"
    )
    return (
        direct_edges.join(dense_edges, ["a", "b"], "left_anti")
        .selectExpr(both_directions)
        .join(points.selectExpr("point AS other", "weight AS partners"), "other")
        .select("point", "partners")
    )


def _count_dense_neighbours(
    dense_points: DataFrame, settings: SortedNeighbourhoodSettings
) -> DataFrame:
    """Return partial ``partners`` counts that sum to each point's neighbour weight in its region.

    *Core* points lie within half the maximum link angle of the dense region's centroid, so they
    are all linked to each other and need no comparison. Pairs involving a non-core (*rim*) point
    are compared in tiles of bounded size.
    """
    dense_points = staged(_with_core_flag(dense_points, settings.threshold), "cores")
    tile_size = settings.window * _WINDOWS_PER_TILE
    component_stats = aggregate_for_skewed_join(
        dense_points,
        ["component"],
        expr("sum(IF(in_core, weight, 0)) AS core_weight"),
        ceil(count_if("in_core") / tile_size).alias("core_blocks"),
        ceil(count_if(~col("in_core")) / tile_size).alias("rim_blocks"),
    )
    dense_points = dense_points.join(component_stats, "component")
    block_expr = (
        "IF(in_core, rim_blocks + pmod(draw, core_blocks), pmod(draw, rim_blocks))"
    )
    other_blocks_expr = "sequence(0L, rim_blocks + IF(in_core, 0, core_blocks) - 1)"
    # Repartition to avoid skew: the join may leave a whole dense region in one task, and groupBy
    # alone would not redistribute its tiles.
    tile_counts = (
        dense_points.filter("rim_blocks > 0")
        .repartition("point")
        .withColumn("draw", xxhash64("point"))
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({other_blocks_expr}) AS other"
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("component", "low", "high", "block", "point", "weight", "vector")
        .repartition("component", "low", "high")
        .groupBy("component", "low", "high")
        .applyInArrow(
            lambda tile: _count_tile_neighbours(
                tile.sort_by("block"), settings.threshold
            ),
            "point long, partners long",
        )
    )
    return tile_counts.union(
        dense_points.filter("in_core").selectExpr("point", "core_weight - weight")
    )


def _with_core_flag(dense_points: DataFrame, threshold: float) -> DataFrame:
    def dot(left: str, right: str) -> Column:
        products = zip_with(
            left, right, lambda x, y: coalesce(x.cast("double") * y, lit(0))
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    # Treat a point as non-core if squaring its elements would overflow or lose precision.
    norm = sqrt(dot("vector", "vector"))
    with_norms = dense_points.withColumn(
        "length", when(norm.between(1e-100, 1e100), norm)
    )
    dimension_sums = (
        with_norms.select("component", "length", posexplode("vector"))
        .groupBy("component", "pos")
        .agg(F.sum(col("col") / col("length")).alias("sum"))
    )
    centroid = sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre")
    norm_product = col("length") * sqrt(dot("centre", "centre"))
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN
    return (
        with_norms.join(
            aggregate_for_skewed_join(dimension_sums, ["component"], centroid),
            "component",
        )
        .withColumn(
            "in_core",
            null_as_false(
                try_divide(dot("vector", "centre"), norm_product) >= min_cosine
            ),
        )
        .drop("length", "centre")
    )


def _count_tile_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    """Return weighted neighbour counts between a tile's two blocks, or within its single block."""
    vectors = VectorBatch.of(tile["vector"])
    weights = tile["weight"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    first_block_size = np.count_nonzero(blocks == tile["low"][0].as_py())
    neighbour_counts = np.zeros(len(tile), np.int64)
    for chunk in iter_row_chunks(first_block_size):
        candidates = slice(chunk.start if is_single_block else first_block_size, None)
        adjacency = vectors.reach(threshold, chunk, candidates)
        adjacency = np.triu(adjacency, 1) if is_single_block else adjacency
        neighbour_counts[chunk] += adjacency @ weights[candidates]
        neighbour_counts[candidates] += weights[chunk] @ adjacency
    return pa.table({"point": tile["point"], "partners": neighbour_counts})
