"""Exact phrase counts from a word-level suffix tree built in independent partitions.

The tree is partitioned vertically, as in Mansour et al., "ERA: Efficient Serial and Parallel Suffix
Tree Construction for Very Long Strings" (2011). A scan measures the subtree under each first word.
Prefixes whose subtree exceeds the memory budget are extended by one word and measured again; the
rest are packed into groups that fit the budget. Each group's subtrees are built by a single task.

Prefixes are counted in a bounded number of hash *slots*, so the plan stays small regardless of
vocabulary size. Slots only determine partitioning; leaves are still compared by their words.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from axlewatch.llm.batches import find_run_starts, slice_batches
from axlewatch.llm.suffix_leaves import PACKED_SCHEMA, TOTALS_SCHEMA, Leaves
from axlewatch.llm.text import text_or_empty

# Building a subtree takes about 300 bytes per leaf.
LEAVES_PER_GROUP = 400_000
UNKNOWN_LANGUAGE = "und"

_FEWEST_SLOT_BITS, _MOST_SLOT_BITS = 14, 22
_SLOTS_PER_GROUP = 32
_GROUPS_PER_TASK = 4
_BUFFER_BYTES = 64 * 1024 * 1024
_UNASSIGNED = -1


class PrefixPartitionPlan(NamedTuple):
    """Maps each prefix to the group that builds its subtree.

    ``tables[k]`` maps each slot of ``k + 1``-word prefixes to a group, unless those prefixes must
    be extended, and ``ends[k]`` is the exclusive upper bound of its group ids. Leaves not assigned
    by any table are complete subtrees, and are hash-partitioned across the remaining ``groups``.
    """

    tables: tuple[np.ndarray, ...] = ()
    ends: tuple[int, ...] = ()
    groups: int = 0

    def placed(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Look up each leaf's group by its prefix hashes, or ``_UNASSIGNED`` if no table has it."""
        groups = np.full(len(hashes[0]), _UNASSIGNED, np.int32)
        for table, prefix_hashes in zip(self.tables, hashes, strict=False):
            unassigned = groups == _UNASSIGNED
            groups[unassigned] = table[
                _hash_to_slot(prefix_hashes[unassigned], len(table))
            ]
        return groups

    def groups_of(self, leaves: Leaves) -> np.ndarray:
        hashes = leaves.prefix_hashes()
        groups = self.placed(hashes)
        unassigned = groups == _UNASSIGNED
        groups[unassigned] = self.ends[-1] + _hash_to_slot(
            hashes[-1][unassigned], self.groups - self.ends[-1]
        )
        return groups

    def prefix_words(self, group: int, depth: int) -> int:
        """Return a group's prefix length. Its counts for shorter phrases are only partial."""
        return next(
            (length for length, end in enumerate(self.ends, 1) if group < end), depth
        )


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 1,
    leaves_per_group: int = LEAVES_PER_GROUP,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in each language.

    Returns ``lang``, ``phrase``, ``length`` and an exact ``count``. Texts are read in full,
    ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, and then into words on
    spaces and tabs. A phrase is up to ``max_words`` consecutive words in one segment. Overlapping
    occurrences and duplicate rows all count. The empty phrase holds each language's total word
    count, regardless of ``min_count``. A null text has no words, a null ``lang`` becomes ``und``,
    other columns are ignored, and empty input produces empty output.
    """
    texts = _select_texts(documents)
    plan = partition_prefixes(documents, max_words, leaves_per_group)

    def partition_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (leaves.merged() for leaves in _iter_leaves(batches, max_words))
        yield from _buffer_leaves(
            leaves.packed(plan.groups_of(leaves)) for leaves in merged
        )

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, group_batches in groupby(_split_by_group(batches), _get_group_id):
            prefix_length = plan.prefix_words(group, max_words)
            min_counts = [1] * prefix_length + [min_count] * (
                max_words + 1 - prefix_length
            )
            yield from _merge_leaves(
                group_batches, max_words, leaves_per_group
            ).node_totals(min_counts)

    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(plan.groups, parallelism), math.ceil(plan.groups / _GROUPS_PER_TASK)
    )
    return (
        texts.mapInArrow(partition_leaves, PACKED_SCHEMA)
        .repartitionById(num_partitions, col("group"))
        .sortWithinPartitions("group")
        .mapInArrow(build_subtrees, TOTALS_SCHEMA)
        .groupBy("lang", "phrase", "length")
        .agg(F.sum("count").alias("count"))
        .filter((col("count") >= min_count) | (col("length") == 0))
    )


def partition_prefixes(
    documents: DataFrame, depth: int, leaves_per_group: int
) -> PrefixPartitionPlan:
    """Group prefixes so that no group has more than ``leaves_per_group`` distinct leaves.

    The bound is guaranteed for table-assigned groups, and holds on average for the others.
    """
    if depth < 2 or leaves_per_group < 2:
        raise ValueError("a tree needs a depth, and a group a budget, of at least 2")
    # A group accepts slots until it is half full, and no accepted slot exceeds half the budget.
    half_budget = leaves_per_group // 2
    plan = PrefixPartitionPlan()
    slot_bits = _FEWEST_SLOT_BITS
    while True:
        leaf_counts = _count_leaves_per_slot(
            _select_texts(documents), depth, plan, 1 << slot_bits
        )
        assigned_counts = np.where(leaf_counts <= half_budget, leaf_counts, 0)
        groups = (
            plan.groups + (np.cumsum(assigned_counts) - assigned_counts) // half_budget
        )
        table = np.where(leaf_counts <= half_budget, groups, _UNASSIGNED).astype(
            np.int32
        )
        end = int(groups[-1]) + 1
        plan = PrefixPartitionPlan((*plan.tables, table), (*plan.ends, end), end)

        overflow_groups = math.ceil((leaf_counts - assigned_counts).sum() / half_budget)
        if not overflow_groups or len(plan.tables) == depth - 1:
            return plan._replace(groups=end + overflow_groups)
        slot_bits = min(
            max((overflow_groups * _SLOTS_PER_GROUP).bit_length(), slot_bits),
            _MOST_SLOT_BITS,
        )


def _select_texts(documents: DataFrame) -> DataFrame:
    lang = make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE)))
    return documents.select(lang.alias("lang"), text_or_empty())


def _iter_leaves(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Leaves]:
    for batch in slice_batches(batches):
        yield from Leaves.of_texts(batch, depth)


def _hash_to_slot(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(num_slots)) >> np.uint64(32)).view(
        np.int64
    )


def _count_leaves_per_slot(
    texts: DataFrame, depth: int, plan: PrefixPartitionPlan, num_slots: int
) -> np.ndarray:
    """Count the unassigned leaves that tasks would send to each slot at the next prefix length."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_counts = np.zeros(num_slots, np.int64)
        for leaves in _iter_leaves(batches, depth):
            hashes = leaves.prefix_hashes()
            unassigned = plan.placed(hashes) == _UNASSIGNED
            slots = _hash_to_slot(hashes[len(plan.tables)][unassigned], num_slots)
            keys = np.sort(
                slots << 40 | (hashes[-1][unassigned] >> np.uint64(24)).view(np.int64)
            )
            np.add.at(leaf_counts, keys[find_run_starts(keys)] >> 40, 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(leaf_counts), "load": leaf_counts[leaf_counts > 0]}
        )

    totals_df = (
        texts.mapInArrow(count_partition, "slot long, load long")
        .groupBy("slot")
        .sum("load")
    )
    slots, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    leaf_counts = np.zeros(num_slots, np.int64)
    leaf_counts[slots] = totals
    return leaf_counts


def _buffer_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer packed leaves up to a byte limit, so each task emits a few large rows per group."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield _concat_by_group(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _concat_by_group(buffer)


def _concat_by_group(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches).sort_by(
        [("group", "ascending"), ("lang", "ascending")]
    )
    lang_ids = rows["lang"].dictionary_encode().indices.to_numpy()
    starts = find_run_starts(rows["group"].to_numpy().astype(np.int64) << 32 | lang_ids)
    offsets = np.append(starts, len(rows)).astype(np.int32)
    result = rows.select(["group", "lang"]).take(starts)
    for name, separator in (("words", " "), ("counts", b"")):
        runs = pa.ListArray.from_arrays(offsets, rows[name])
        result = result.append_column(name, pc.binary_join(runs, separator))
    return result


def _split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [*find_run_starts(batch["group"].to_numpy()), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _get_group_id(part: pa.RecordBatch) -> int:
    return part["group"][0].as_py()


def _merge_leaves(
    batches: Iterator[pa.RecordBatch], depth: int, max_unmerged: int
) -> Leaves:
    """Merge a group's leaves incrementally, since common phrases arrive from every task."""

    def merge_buffer(buffer: list[pa.RecordBatch]) -> Leaves:
        return Leaves.unpacked(pa.Table.from_batches(buffer), depth).merged()

    buffer, num_unmerged = [], 0
    for batch in batches:
        if num_unmerged > max_unmerged:
            leaves = merge_buffer(buffer)
            buffer, num_unmerged = [
                leaves.packed(np.zeros_like(leaves.lang)).cast(batch.schema)
            ], 0
        buffer.append(batch)
        num_unmerged += pc.sum(pc.binary_length(batch["counts"])).as_py() // 8
    return merge_buffer(buffer)
