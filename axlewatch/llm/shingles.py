"""Word shingling and exact Jaccard clustering of a bounded number of shingle sets."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlewatch.llm.batches import hash_strings, find_run_starts, mix64, split_words

_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words produces one
    shingle containing all of them, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    ngram_hashes = [word_hashes]
    for end in range(1, shingle_size):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[end:])
    for start, end in pairwise(words.bounds.tolist()):
        length = max(1, min(shingle_size, end - start))
        shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        yield shingles[find_run_starts(shingles)]


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(members) for members in sets])
    intersections = _compute_intersection_sizes(sets, sizes)
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            unvisited = np.flatnonzero(roots < 0)
            intersection_sizes = intersections[frontier][:, unvisited].astype(np.int64)
            union_sizes = sizes[frontier, None] + sizes[unvisited] - intersection_sizes
            is_similar = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            frontier = unvisited[is_similar.any(axis=0)]
    return roots


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets as a binary matrix product."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.arange(len(sets)).repeat(sizes)[order]
    starts = find_run_starts(shingles[order])
    counts = np.diff(starts, append=len(shingles))

    # Shingles found in the same sets share one weighted column. Those in only one set are skipped.
    shared = np.flatnonzero(counts > 1)
    set_hashes = mix64(
        np.arange(1, len(sets) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    signatures = np.add.reduceat(set_hashes[set_ids], starts)[shared]
    _, first_indices, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    shingle_to_column = np.full(len(starts), -1)
    shingle_to_column[shared[first_indices]] = np.arange(len(weights))
    columns = shingle_to_column.repeat(counts)
    set_ids = set_ids[columns >= 0]
    columns = columns[columns >= 0]

    exact_dtype = np.float32 if sizes.max() < 1 << 24 else np.float64
    intersections = np.zeros((len(sets), len(sets)), exact_dtype)
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, len(weights), chunk_size):
        chunk_weights = weights[start : start + chunk_size].astype(exact_dtype)
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        membership = np.zeros((len(sets), len(chunk_weights)), exact_dtype)
        membership[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (membership * chunk_weights) @ membership.T
    return intersections
