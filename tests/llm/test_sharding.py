"""Tests for exact shard sizes and shuffle uniformity."""

import math
from collections import Counter
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.llm.sharding import (
    sample_hypergeometric_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import documents, to_sorted_tuples


def matrix(row_sums: list[int], col_sums: list[int], seed: int) -> np.ndarray:
    margins = np.array(row_sums), np.array(col_sums)
    return np.array(
        [sample_hypergeometric_row(i, *margins, seed) for i in range(len(row_sums))]
    )


def test_separately_sampled_rows_match_margins_at_any_scale():
    row_sums = [5 * 10**11, 0, 7, 10**11]
    col_sums = [3 * 10**11, 0, 3 * 10**11, 7]
    sampled = matrix(row_sums, col_sums, seed=-1)
    assert sampled.min() >= 0
    assert (sampled.sum(axis=1).tolist(), sampled.sum(axis=0).tolist()) == (
        row_sums,
        col_sums,
    )


def test_cells_follow_hypergeometric_distribution():
    observed = Counter(matrix([3, 5, 4], [6, 2, 4], seed)[1, 0] for seed in range(2000))
    for count in range(6):
        probability = math.comb(6, count) * math.comb(6, 5 - count) / math.comb(12, 5)
        assert abs(observed[count] - 2000 * probability) < 4 * math.sqrt(
            2000 * probability
        )


def test_matrix_distribution_matches_uniform_permutations():
    def count_pairs(sources: tuple[int, ...]) -> tuple:
        pairs = Counter(zip(sources, (0, 0, 0, 1, 1, 2), strict=True))
        return tuple(
            pairs[source, target] for source in range(3) for target in range(3)
        )

    expected = Counter(map(count_pairs, permutations((0, 0, 1, 2, 2, 2))))
    observed = Counter(
        tuple(matrix([2, 1, 3], [3, 2, 1], seed).flat) for seed in range(3 * 720)
    )
    assert observed.keys() == expected.keys()
    assert all(
        abs(observed[key] - 3 * n) < 4 * math.sqrt(3 * n) for key, n in expected.items()
    )


def test_shuffle_is_uniform_over_permutations_of_small_table(spark):
    def get_shuffled_ids(seed: int) -> tuple:
        sharded_rows = shuffle_into_shards(
            spark.range(0, 3, 1, 2), shards=2, seed=seed
        ).collect()
        return tuple(row.id for row in sorted(sharded_rows, key=lambda row: row[1:]))

    observed = Counter(
        run_concurrently(
            spark, *(partial(get_shuffled_ids, seed) for seed in range(48))
        )
    )
    assert observed.keys() == set(permutations(range(3)))
    # 20.5 is the chi-squared critical value for five degrees of freedom at p = 0.001.
    assert sum((count - 8) ** 2 / 8 for count in observed.values()) < 20.5


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_shards_are_balanced_and_slots_are_contiguous(spark, size):
    edge_cases = [(None, None), (1, ""), (2, "long " * 200_000), *[(7, "copy")] * 400]
    rows = [*edge_cases, *((i, str(i)) for i in range(1000))][:size]
    df = documents(spark, rows).withColumns({"Shard": lit("old"), "a.b": lit(1)})
    sharded_rows = shuffle_into_shards(df, shards=7).collect()
    assert to_sorted_tuples(row[:2] for row in sharded_rows) == to_sorted_tuples(rows)
    expected_positions = sorted((i % 7, i // 7) for i in range(size))
    assert sorted(row[-2:] for row in sharded_rows) == expected_positions


def test_shuffle_order_is_random_and_reproducible(spark):
    def get_assignments(seed: int) -> np.ndarray:
        sharded_df = shuffle_into_shards(
            spark.range(0, 6000, 1, 3), shards=4, seed=seed
        )
        return np.array(sorted(sharded_df.collect()))

    ids, shards, slots = (first := get_assignments(1)).T
    assert np.array_equal(first, get_assignments(1)) and not np.array_equal(
        first, get_assignments(2)
    )
    assert np.abs(np.bincount(ids // 500 * 4 + shards) - 125).max() < 40
    assert abs(np.corrcoef(ids, slots)[0, 1]) < 0.05
    source_partitions = (ids // 2000)[np.lexsort((slots, shards))]
    assert abs(np.mean(source_partitions[1:] == source_partitions[:-1]) - 1 / 3) < 0.03


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(0, 100, 1, 2), str(tmp_path / "out"), shards=3)
    slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/*/*.parquet")
    ]
    assert sum(map(len, slots)) == 100 and all(
        file_slots == sorted(file_slots) for file_slots in slots
    )
