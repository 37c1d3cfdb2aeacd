"""Uniform random shuffle into exactly sized shards, with one exchange and no global sort.

Follows Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003): permute
each input partition (sender), sample how many rows it sends to each output partition (receiver),
exchange, and permute again. A receiver covers a range of slots in one shard. There are about as
many receivers as senders, each with its own task, so no task has to hold a whole shard.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from axlewatch.sources.scratch import staged

# monotonically_increasing_id puts the row's rank in these low bits and its partition id above them.
_RANK_BITS = 33


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Every permutation is equally likely. Shard sizes differ by at most one, larger shards first.
    The result is deterministic for the same seed and input partitions. Row values are ignored, so
    nulls, duplicates and long texts get no special treatment. Existing ``shard`` and ``slot``
    columns are replaced. With fewer rows than shards, or no rows, the trailing shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    payload_cols = [f"column_{i}" for i in range(len(df.columns))]
    # Materialize the local permutations so counts and ranks stay stable across task retries.
    permuted_df = staged(
        df.toDF(*payload_cols)
        .withColumn("draw", xxhash64(lit(seed), monotonically_increasing_id()))
        .sortWithinPartitions("draw")
        .select(*payload_cols, monotonically_increasing_id().alias("ticket")),
        "permuted",
    )
    counts = dict(
        permuted_df.groupBy(shiftright("ticket", _RANK_BITS)).count().collect()
    )
    sender_sizes = np.array(
        [counts.get(sender, 0) for sender in range(max(counts, default=0) + 1)]
    )

    base_size, remainder = divmod(int(sender_sizes.sum()), shards)
    receivers_per_shard = math.ceil(len(sender_sizes) / shards)
    shard_sizes = base_size + (np.arange(shards) < remainder)
    receiver_sizes = np.diff(
        np.outer(shard_sizes, np.arange(receivers_per_shard + 1)) // receivers_per_shard
    ).ravel()

    first_slot = expr(
        f"receiver % {receivers_per_shard} * ({base_size}L + int(shard < {remainder})) DIV {receivers_per_shard}"
    )
    shuffle_window = Window.partitionBy("receiver").orderBy(
        xxhash64("ticket", lit(seed)), "ticket"
    )
    return (
        permuted_df.withColumn(
            "receiver",
            _assign_receiver(col("ticket"), sender_sizes, receiver_sizes, seed),
        )
        .repartitionById(len(receiver_sizes), "receiver")
        .withColumn("shard", expr(f"int(receiver DIV {receivers_per_shard})"))
        .select(
            *payload_cols, "shard", first_slot + row_number().over(shuffle_window) - 1
        )
        .toDF(*df.columns, "shard", "slot")
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Shuffle rows into a new Parquet table, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df = shuffle_into_shards(df, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")


def _assign_receiver(
    row_id: Column, sender_sizes: np.ndarray, receiver_sizes: np.ndarray, seed: int
) -> Column:
    """Assign each sender's permuted rows to receivers in order, using the sampled row counts."""

    @arrow_udf("int")
    def lookup_receivers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_end_offsets = lru_cache(4)(
            lambda sender: sample_hypergeometric_row(
                sender, sender_sizes, receiver_sizes, seed
            ).cumsum()
        )
        for row_ids in batches:
            senders, ranks = np.divmod(row_ids.to_numpy(), 1 << _RANK_BITS)
            receivers = np.empty_like(ranks)
            for sender in np.unique(senders):
                mask = senders == sender
                receivers[mask] = get_end_offsets(sender).searchsorted(
                    ranks[mask], "right"
                )
            yield pa.array(receivers, pa.int32())

    return lookup_receivers(row_id)


def sample_hypergeometric_row(
    row_idx: int, row_sums: np.ndarray, col_sums: np.ndarray, seed: int
) -> np.ndarray:
    """Sample one row of a hypergeometric matrix with the given row and column sums.

    The rows (senders) are repeatedly bisected, and each split is sampled with its own seed. All
    tasks therefore get rows of the same matrix without materializing or broadcasting it.
    """
    start, end = 0, len(row_sums)
    while end - start > 1:
        mid = (start + end) // 2
        rng = np.random.default_rng([seed % 2**64, start, end])
        first_half_sums = _sample_multivariate_hypergeometric(
            col_sums, int(row_sums[start:mid].sum()), rng
        )
        if row_idx < mid:
            end, col_sums = mid, first_half_sums
        else:
            start, col_sums = mid, col_sums - first_half_sums
    return col_sums


def _sample_multivariate_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a population of one billion. This one adds or removes items with
    binomial draws until the sample has the right size. Each step treats all items equally, so
    every subset of that size is equally likely.
    """
    sample = np.zeros_like(population)
    while shortfall := sample_size - int(sample.sum()):
        pool = population - sample if shortfall > 0 else sample
        sample = sample + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample
