"""The NumPy core of an isolation forest (Liu, Ting and Zhou, ICDM 2008), as run inside a task.

All trees grow together, one level at a time, and share one numbering of nodes as in a heap: with T
trees the roots are T to 2T - 1, and node k has the children 2k and 2k + 1. A leaf above the last
level has an infinite threshold and so hands all its rows to the left, which lets every row take the
same number of steps.
"""

import io
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this module along with their code, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRAVERSAL_BATCH_SIZE = 128


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix with a row for each."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def expected_depth(rows: np.ndarray | int) -> np.ndarray:
    """Mean number of random splits that it takes to isolate one of ``rows`` rows."""
    many = np.maximum(rows, 3).astype(np.float64)
    estimate = 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many
    return np.where(rows > 2, estimate, rows == 2)


@dataclass
class Forest:
    """Per node: the ``feature`` and ``threshold`` of its split, and its number of training rows."""

    feature: np.ndarray
    threshold: np.ndarray
    size: np.ndarray
    roots: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, rows_per_tree: int, seed: Sequence[int]
    ) -> Self:
        """Grow each tree on its own draw, without replacement, from the rows of ``points``."""
        random = np.random.default_rng([part % 2**64 for part in seed])
        rows = min(rows_per_tree, len(points))
        values = points.take(
            _sample_row_indices(len(points), trees, rows, random), axis=0
        )
        node = np.repeat(np.arange(trees), rows)

        unused = np.zeros(trees, np.int32)
        features = [unused]
        thresholds = [unused]
        sizes = [unused, np.full(trees, rows)]
        for _ in range(math.ceil(math.log2(rows))):
            feature, threshold, tested = _sample_splits(values, node, sizes[-1], random)
            node = 2 * node + (tested > threshold.take(node))
            features.append(feature)
            thresholds.append(threshold)
            sizes.append(np.bincount(node, minlength=2 * len(feature)))
        return cls(
            np.concatenate(features).astype(np.int32),
            np.concatenate(thresholds).astype(np.float32),
            np.concatenate(sizes).astype(np.int32),
            np.arange(trees, 2 * trees),
        )

    @classmethod
    def from_bytes(cls, stored: bytes) -> Self:
        with np.load(io.BytesIO(stored)) as arrays:
            return cls(**arrays)

    def to_bytes(self) -> bytes:
        """The arrays in NumPy's ``.npz`` format."""
        stored = io.BytesIO()
        np.savez(stored, **asdict(self))
        return stored.getvalue()

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Isolation scores from 0 to 1: about a half or less is ordinary, near 1 stands alone."""
        depths = [
            self._depth.take(path[-1]).mean(axis=1) for path in self._paths(points)
        ]
        return 2.0 ** (-np.concatenate(depths) / max(self._depth[self.roots[0]], 1.0))

    def levels_saved(self, points: np.ndarray) -> np.ndarray:
        """Per row and feature: by how many levels its splits shorten the row's mean path.

        A row's figures add up to the depth of an ordinary row less its own.
        """
        features = points.shape[1]
        parts = []
        for path in self._paths(points):
            nodes = np.stack(path)
            rows = nodes.shape[1]
            cell = self.feature[nodes[:-1]] + features * np.arange(rows)[:, None]
            saved = -np.diff(self._depth[nodes], axis=0)
            parts.append(
                np.bincount(cell.ravel(), saved.ravel(), minlength=rows * features)
            )
        return np.concatenate(parts).reshape(-1, features) / len(self.roots)

    @cached_property
    def _depth(self) -> np.ndarray:
        """Per node: the splits above it plus those that its rows would still need."""
        splits = np.zeros(len(self.size))
        for first in self._level_starts:
            parents = slice(first, 2 * first)
            below = splits[parents] + np.isfinite(self.threshold[parents])
            splits[2 * first : 4 * first] = np.repeat(below, 2)
        return splits + expected_depth(np.arange(self.size.max() + 1)).take(self.size)

    @property
    def _level_starts(self) -> list[int]:
        """The first node of every level that has splits."""
        trees = len(self.roots)
        return [
            trees << level
            for level in range((len(self.feature) // trees).bit_length() - 1)
        ]

    def _paths(self, points: np.ndarray) -> Iterator[list[np.ndarray]]:
        """For a few rows at a time: their node per level, row and tree."""
        feature = self.feature.astype(np.intp)
        for start in range(0, len(points), _TRAVERSAL_BATCH_SIZE):
            chunk = points[start : start + _TRAVERSAL_BATCH_SIZE]
            row_start = np.arange(len(chunk))[:, None] * chunk.shape[1]
            path = [np.tile(self.roots, (len(chunk), 1))]
            for _ in self._level_starts:
                at = path[-1]
                goes_right = chunk.take(
                    row_start + feature.take(at)
                ) > self.threshold.take(at)
                path.append(at + at + goes_right)
            yield path


def _sample_row_indices(
    available: int, trees: int, rows: int, random: np.random.Generator
) -> np.ndarray:
    """``rows`` distinct row numbers for each tree in turn, dealt like hands from shuffled decks."""
    hands_per_deck = available // rows
    decks = np.tile(np.arange(available), (math.ceil(trees / hands_per_deck), 1))
    return random.permuted(decks, axis=1)[:, : hands_per_deck * rows].ravel()[
        : trees * rows
    ]


def _sample_splits(
    values: np.ndarray, node: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node of a level a varying feature and a cut in its range; per row that feature's value.

    A blind draw mostly finds such a feature. Only where it does not are all features measured and
    one of the varying ones drawn, which leaves each of those equally likely.
    """
    features = values.shape[1]
    feature = random.integers(features, size=len(sizes))
    second_draw, fraction = random.random((2, len(sizes)))
    tested = _take_per_row(values, feature.take(node))
    low, high = _min_max_by_group(tested, node, len(sizes))

    missed = (low == high) & (sizes > 1)
    rows = np.flatnonzero(missed.take(node))
    cell = (np.cumsum(missed) - 1)[node[rows], None] * features + np.arange(features)
    lows, highs = (
        bound.reshape(-1, features)
        for bound in _min_max_by_group(
            values[rows].ravel(), cell.ravel(), missed.sum() * features
        )
    )
    varying = np.cumsum(lows < highs, axis=1)
    redrawn = np.argmax(varying > second_draw[missed, None] * varying[:, -1:], axis=1)
    feature[missed] = redrawn
    low[missed], high[missed] = _take_per_row(lows, redrawn), _take_per_row(
        highs, redrawn
    )
    tested[rows] = values[rows, feature[node[rows]]]

    split = np.flatnonzero(low < high)
    low = low[split]
    high = high[split]
    fraction = fraction[split]
    cut = (low * (1 - fraction) + high * fraction).astype(np.float32)
    threshold = np.full(len(sizes), np.inf, np.float32)
    threshold[split] = np.where(cut < high, cut, low)
    return feature, threshold, tested


def _min_max_by_group(
    values: np.ndarray, group: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    low = np.full(groups, np.inf, np.float32)
    high = np.full(groups, -np.inf, np.float32)
    np.minimum.at(low, group, values)
    np.maximum.at(high, group, values)
    return low, high


def _take_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return matrix.take(np.arange(0, matrix.size, matrix.shape[1]) + columns)
