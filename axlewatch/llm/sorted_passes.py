"""Multi-pass sorted neighbourhood search for similar vectors, using random hyperplane LSH.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Each pass sorts
the vectors by a 64-bit key, where each bit records the vector's side of a random hyperplane.
Vectors at a small angle tend to share their leading bits and sort close together, so each is
compared only with a window of the following vectors. Independent passes improve recall.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from axlewatch.functions.rows import union_all
from axlewatch.llm.cosines import (
    VectorBatch,
    find_connected_components,
    iter_row_chunks,
)
from axlewatch.sources.scratch import staged, compute_and_stage

_WINDOWS_PER_BLOCK = 8
# Each pass shuffles the vectors once, so limit how many passes run at a time.
_PASSES_PER_BATCH = 4
# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortedNeighbourhoodSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    Each pass compares a vector with the next ``window`` vectors. If ``passes`` is not set, enough
    passes run to find a pair at the threshold with probability ``recall``, assuming uniformly
    distributed vectors; closer pairs have higher recall. A vector with at least ``crowd_links``
    edges in one window may have more neighbours than the window holds, and is considered *dense*.
    """

    threshold: float = 0.95
    window: int = 512
    recall: float = 0.99
    passes: int | None = None
    crowd_links: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        if (
            min(
                self.window, self.crowd_links, 1 if self.passes is None else self.passes
            )
            < 1
        ):
            raise ValueError("window, crowd_links and passes must be at least 1")

    def passes_for(self, num_vectors: int) -> int:
        """Return the number of passes to run for ``num_vectors`` vectors.

        Assumes a pass finds a pair if it shares a key prefix as long as half a window shares.
        """
        if self.passes or num_vectors <= self.window + 1:
            return self.passes or 1
        bit_match_prob = 1 - math.acos(self.threshold) / math.pi
        collision_prob = bit_match_prob ** math.log2(2 * num_vectors / self.window)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def find_neighbour_edges(
    points: DataFrame, settings: SortedNeighbourhoodSettings
) -> DataFrame:
    """Find similarity edges among staged rows of ``point`` (unique), ``tie_break`` and ``vector``.

    Returns distinct ``(a, b, direct)`` rows from all passes. Direct edges are verified pairs.
    Pairs of dense points are too numerous to list, so each dense ``a`` instead gets an indirect
    edge to a point ``b``, possibly itself, that is reachable through verified pairs.
    """
    spark = points.sparkSession
    num_points = points.count()

    def run_passes(passes: Sequence[int]) -> DataFrame:
        def find_edges() -> DataFrame:
            ranks = _ranks(
                _compute_sort_keys(points, passes, settings.seed), num_points
            )
            return _compare_windows(points, ranks, settings)

        return compute_and_stage(spark, find_edges, "pass-links")

    pass_batches = batched(range(settings.passes_for(num_points)), _PASSES_PER_BATCH)
    return staged(union_all(map(run_passes, pass_batches)).distinct(), "links")


def _compute_sort_keys(
    points: DataFrame, passes: Sequence[int], seed: int
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = VectorBatch.of(batch["vector"])
            id_columns = batch.drop_columns("vector")
            for pass_id in passes:
                pass_rows = id_columns.append_column(
                    "pass", pa.array(np.full(len(batch), pass_id))
                )
                yield pass_rows.append_column(
                    "key", pa.array(vectors.sign_keys([seed, pass_id]))
                )

    return (
        points.select("point", "tie_break", "vector")
        .mapInArrow(hash_vectors, "point long, tie_break long, pass long, key long")
        .withColumn("tie_break", xxhash64("tie_break", "pass"))
    )


def _ranks(keys: DataFrame, num_points: int) -> DataFrame:
    """Return each ``point``'s zero-based ``rank`` per ``pass``. Sorts only keys, not vectors."""
    # Stage first, since a global sort reads its input an extra time to choose partition ranges.
    sorted_df = staged(keys, "keys").orderBy("pass", "key", "tie_break")
    indexed_df = sorted_df.select(
        "point", "pass", monotonically_increasing_id().alias("row")
    )
    indexed_df = staged(indexed_df, "sorted-keys")
    partition_id = shiftright("row", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    partition_offset = get(
        from_json(lit(str(list(offsets))), "array<long>"), partition_id
    )
    global_index = partition_offset + col("row").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.select(
        "point", "pass", (global_index % max(num_points, 1)).alias("rank")
    )


def _compare_windows(
    points: DataFrame, ranks: DataFrame, settings: SortedNeighbourhoodSettings
) -> DataFrame:
    """Find edges in equal-sized blocks of each pass. Each block overlaps the next by one window."""
    block_size = settings.window * _WINDOWS_PER_BLOCK
    rank = col("rank")
    first_block = floor(greatest(rank - settings.window, lit(0)) / block_size)

    def compare_block(block: pa.Table) -> pa.Table:
        return _find_block_edges(block.sort_by("rank"), block_size, settings)

    ranks_by_point = ranks.groupBy("point").agg(
        collect_list(struct("pass", "rank")).alias("places")
    )
    return (
        points.join(ranks_by_point, "point")
        .select("point", "vector", inline("places"))
        .withColumn("block", explode(sequence(first_block, floor(rank / block_size))))
        .groupBy("pass", "block")
        .applyInArrow(compare_block, "a long, b long, direct boolean")
    )


def _find_block_edges(
    block: pa.Table, block_size: int, settings: SortedNeighbourhoodSettings
) -> pa.Table:
    vectors = VectorBatch.of(block["vector"])
    point_ids = block["point"].to_numpy()
    pair_chunks = []
    for chunk in iter_row_chunks(min(block_size, len(block))):
        candidates = slice(chunk.start, chunk.stop + settings.window)
        pairs = np.stack(
            np.nonzero(vectors.reach(settings.threshold, chunk, candidates))
        )
        rank_gap = pairs[1] - pairs[0]
        pair_chunks.append(
            (
                pairs[:, (rank_gap > 0) & (rank_gap <= settings.window)] + chunk.start
            ).astype("i4")
        )
    pairs = np.concatenate(pair_chunks, axis=1)

    is_dense = np.bincount(pairs.ravel(), minlength=len(block)) >= settings.crowd_links
    is_dense_pair = is_dense[pairs].all(axis=0)
    direct_edges = np.sort(point_ids[pairs[:, ~is_dense_pair]], axis=0)
    roots = find_connected_components(len(block), *pairs[:, is_dense_pair])
    a, b = np.concatenate(
        [direct_edges, [point_ids[is_dense], point_ids[roots[is_dense]]]], axis=1
    )
    return pa.table(
        {"a": a, "b": b, "direct": np.arange(len(a)) < direct_edges.shape[1]}
    )
