"""The distributed stage of the Chosen Path similarity join: node assignments to verified edges.

Nodes that fit in one task are compared exhaustively. Larger nodes are split repeatedly while that
reduces the number of candidate pairs. The remaining dense nodes hold near-duplicates, which are
linked through a pivot. Each comparison emits a spanning forest rather than all pairs in a cluster.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    expr,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from axlewatch.functions.rows import aggregate_for_skewed_join
from axlewatch.llm.batches import as_list, flatten_bytes, slice_batches
from axlewatch.llm.joins import prefilter_by_keys
from axlewatch.llm.path_forest import PathForest
from axlewatch.llm.shingles import cluster_similar_sets
from axlewatch.sources.scratch import staged


def find_spanning_edges(
    members: DataFrame,
    fetch_shingles: Callable[[DataFrame], DataFrame],
    split_forest: PathForest,
    threshold: Fraction,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect similar sets sharing a node.

    ``members`` has ``node``, ``set_id`` and ``weight``, the fraction of a task's capacity the set uses.
    ``fetch_shingles`` adds ``n_shingles`` and the full ``shingles`` to a DataFrame of ``set_id``.
    """
    assignments = _drop_singleton_nodes(members)
    shingle_sets = staged(
        fetch_shingles(assignments.select("set_id").distinct()), "shingles"
    )

    leaf_dfs, dense_dfs = [], []
    while True:
        leaf_dfs.append(
            assignments.filter("load <= 1").select("cell", "anchor", "set_id", "weight")
        )
        large_nodes = assignments.filter("load > 1")
        if large_nodes.isEmpty():
            break
        assignments, dense_members = _split_large_nodes(
            large_nodes, shingle_sets, split_forest
        )
        dense_dfs.append(dense_members)

    cells = _merge_leaves_into_cells(reduce(DataFrame.union, leaf_dfs))
    if not dense_dfs:
        return _compare_within_cells(cells, shingle_sets, threshold).select("a", "b")
    pivot_edges, block_pairs = _link_dense_nodes(
        reduce(DataFrame.union, dense_dfs), shingle_sets, threshold
    )
    return pivot_edges.union(
        _compare_within_cells(cells.union(block_pairs), shingle_sets, threshold)
    ).select("a", "b")


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add the node's ``size`` and ``load`` to each remaining member.

    ``cell`` is equal for nodes with the same members, and ``anchor`` is the minimum ``set_id``.
    """
    node_stats = members.groupBy("node").agg(
        count("*").alias("size"),
        F.sum("weight").alias("load"),
        bit_xor(xxhash64("set_id")).alias("cell"),
        F.min("set_id").alias("anchor"),
    )
    node_stats = staged(node_stats.filter("size > 1"), "nodes")
    members_with_stats = prefilter_by_keys(
        members, ["node"], node_stats.select("node")
    ).join(node_stats, "node")
    return staged(members_with_stats, "members")


def _merge_leaves_into_cells(leaves: DataFrame) -> DataFrame:
    """Merge leaves that share an anchor, provided the result still fits in one task.

    Different trees produce nearly identical groups, so merging avoids shuffling a set once per tree.
    """
    merged = leaves.drop("cell").distinct()
    loads = aggregate_for_skewed_join(merged, ["anchor"], F.sum("weight").alias("load"))
    return (
        leaves.join(loads.filter("load > 2"), "anchor", "left")
        .selectExpr("IF(load IS NULL, anchor, cell) AS cell", "set_id")
        .distinct()
    )


def _split_large_nodes(
    large_nodes: DataFrame, shingle_sets: DataFrame, forest: PathForest
) -> tuple[DataFrame, DataFrame]:
    """Split nodes where that at least halves the pair count; return child and unsplit node members."""

    def assign_child_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            rows = zip(
                as_list(batch["shingles"]), as_list(batch["parent"]), strict=True
            )
            nodes = [
                forest.descend(np.frombuffer(data, np.uint64), parent)
                for data, parent in rows
            ]
            yield batch.drop_columns("shingles").append_column("nodes", pa.array(nodes))

    branches = (
        large_nodes.join(shingle_sets, "set_id")
        .selectExpr("node AS parent", "size AS before", "set_id", "weight", "shingles")
        .mapInArrow(
            assign_child_nodes,
            "parent long, before long, set_id long, weight double, nodes array<long>",
        )
    )
    branches = staged(branches, "branches")
    children = _drop_singleton_nodes(
        branches.withColumn("node", explode("nodes")).drop("nodes")
    )
    pair_counts = children.groupBy("parent", "before").agg(
        F.sum(col("size") - 1.0).alias("pairs")
    )
    dense_nodes = staged(
        pair_counts.filter("2 * pairs / before > before - 1").select("parent"),
        "dense-nodes",
    )
    return (
        children.join(dense_nodes, "parent", "left_anti").drop("parent", "before"),
        branches.join(dense_nodes, "parent").selectExpr(
            "parent AS node", "set_id", "weight"
        ),
    )


def _link_dense_nodes(
    dense_members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return edges and cells left to compare, which together give all-pairs connectivity.

    A node's pivot is the member that appears in the most dense nodes, and nodes with the same pivot
    form one group. Each block of a group is first compared together with the pivot. Members connected
    to the pivot need no comparison with each other, so only edges involving the rest remain to be found.
    """
    node_counts = dense_members.groupBy("set_id").count()
    pivot = max_by("set_id", struct("count", "set_id")).alias("pivot")
    pivots = aggregate_for_skewed_join(
        dense_members.join(node_counts, "set_id"), ["node"], pivot
    )
    pivot_groups = (
        dense_members.join(pivots, "node")
        .select("pivot", "set_id", "weight")
        .distinct()
    )
    pivot_groups = staged(pivot_groups, "crowds")

    block_counts = aggregate_for_skewed_join(pivot_groups, ["pivot"], _num_blocks())
    pivot_cells = (
        pivot_groups.join(block_counts, "pivot")
        .select("pivot", "set_id", xxhash64("pivot", _block_id()).alias("cell"))
        .select("pivot", "cell", explode(array("pivot", "set_id")).alias("set_id"))
        .distinct()
    )
    pivot_edges = staged(
        _compare_within_cells(pivot_cells, shingle_sets, threshold), "pivot-links"
    )

    linked = pivot_edges.filter("b = pivot").selectExpr(
        "pivot", "a AS set_id", "true AS joined"
    )
    is_unlinked = col("joined").isNull() & (col("set_id") != col("pivot"))
    pivot_groups = pivot_groups.join(linked, ["pivot", "set_id"], "left").withColumn(
        "apart", is_unlinked
    )
    pivot_groups = staged(pivot_groups, "marked-crowds")
    unresolved = pivot_groups.join(
        aggregate_for_skewed_join(pivot_groups.filter("apart"), ["pivot"]),
        "pivot",
        "left_semi",
    )
    candidates = staged(
        _filter_by_overlap(unresolved, shingle_sets, threshold), "linkable"
    )
    return pivot_edges, _build_block_pairs(candidates)


def _filter_by_overlap(
    pivot_groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members that share enough shingles with their pivot group to possibly have a match.

    A member's shared shingle count gives an upper bound, ``reach``, on the size of its matches. The
    smaller set of any matching pair has a ``reach`` of at least its own size and is flagged
    ``central``. Pages that only share a template are not, so they are never paired with each other.
    """

    def unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            data, offsets = flatten_bytes(batch["shingles"])
            shingle_lists = pa.ListArray.from_arrays(
                (offsets // 8).astype(np.int32), data.view(np.int64)
            )
            yield batch.set_column(2, "shingles", shingle_lists)

    members = pivot_groups.join(shingle_sets, "set_id")
    unshared_counts = (
        members.select("pivot", "set_id", "shingles")
        .mapInArrow(unpack_shingles, "pivot long, set_id long, shingles array<long>")
        .withColumn("shingle", explode_outer("shingles"))
        .groupBy("pivot", "shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("pivot", "set_id")
        .count()
    )
    min_sizes = aggregate_for_skewed_join(
        members, ["pivot"], F.min("n_shingles").alias("least")
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        members.join(unshared_counts, ["pivot", "set_id"], "left")
        .join(min_sizes, "pivot")
        .withColumn("shared", expr("n_shingles - coalesce(count, 0)"))
        .withColumn(
            "reach",
            expr(f"shared * {numerator + denominator} DIV {numerator} - n_shingles"),
        )
        .filter(
            f"reach >= least AND shared * {denominator} >= n_shingles * {numerator}"
        )
        .selectExpr(
            "pivot", "set_id", "weight", "apart", "reach >= n_shingles AS central"
        )
    )


def _build_block_pairs(candidates: DataFrame) -> DataFrame:
    """Build two-block cells covering pairs with at least one ``apart`` and one ``central`` flag."""
    candidates = candidates.withColumn("kind", expr("INT(apart) + 2 * INT(central)"))
    block_counts = aggregate_for_skewed_join(
        candidates, ["pivot", "kind"], _num_blocks()
    )
    pair_key = expr("sort_array(array(4 * block + kind, 4 * other_block + other_kind))")
    return (
        candidates.join(block_counts, ["pivot", "kind"])
        .withColumn("block", _block_id())
        .join(block_counts.toDF("pivot", "other_kind", "other_blocks"), "pivot")
        .filter("(kind | other_kind) = 3")
        .withColumn("other_block", expr("explode(sequence(0L, other_blocks - 1))"))
        .select(xxhash64("pivot", pair_key).alias("cell"), "set_id")
    )


def _num_blocks() -> Column:
    return ceil(F.sum("weight")).alias("blocks")


def _block_id() -> Column:
    return pmod(xxhash64("set_id"), col("blocks"))


def _compare_within_cells(
    cells: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Cluster the sets in each ``cell`` and link each set ``a`` to its cluster's first set ``b``.

    If ``cells`` has a ``pivot`` column, the pivot sorts first.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "shingles"):
            yield from zip(*map(as_list, batch.columns), strict=True)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell_rows in groupby(iter_rows(batches), itemgetter(0)):
            _, pivots, set_ids, packed_shingles = zip(*cell_rows, strict=True)
            roots = cluster_similar_sets(
                [np.frombuffer(data, np.uint64) for data in packed_shingles], threshold
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            if len(non_roots):
                pivots = np.array(pivots)
                set_ids = np.array(set_ids)
                edge_columns = [
                    pivots[non_roots],
                    set_ids[non_roots],
                    set_ids[roots[non_roots]],
                ]
                yield pa.record_batch(edge_columns, ["pivot", "a", "b"])

    pivot = col("pivot") if "pivot" in cells.columns else col("set_id").alias("pivot")
    return (
        cells.join(shingle_sets, "set_id")
        .select("cell", pivot, "set_id", "shingles")
        .repartition("cell")
        .sortWithinPartitions("cell", col("set_id") != col("pivot"), "set_id")
        .mapInArrow(emit_edges, "pivot long, a long, b long")
    )
