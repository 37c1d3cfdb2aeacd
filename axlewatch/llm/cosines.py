"""Double-precision cosine similarity for bounded batches of vectors within a task."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_ROWS = 256


class VectorBatch(NamedTuple):
    """Non-zero vectors stored as the ``rows`` of a matrix, with their L2 norms in ``lengths``."""

    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch, zero-padding vectors and scaling them by powers of two to avoid overflow."""
        dims = pc.list_value_length(vectors).to_numpy()
        rows = np.zeros((len(dims), dims.max(initial=1)))
        rows[np.arange(rows.shape[1]) < dims[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        return cls(rows, np.linalg.norm(rows, axis=1))

    def reach(self, threshold: float, left: slice, right: slice) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of pairs with cosine similarity >= ``threshold``."""
        dot_products = self.rows[left] @ self.rows[right].T
        return (
            dot_products / np.outer(self.lengths[left], self.lengths[right])
            >= threshold
        )

    def sign_keys(self, seed: list[int]) -> np.ndarray:
        """Return a 64-bit SimHash signature for each vector, one bit per random hyperplane."""
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (self.rows.shape[1], 64)
        )
        return (
            np.packbits(self.rows @ hyperplanes > 0, axis=1)
            .view(">i8")[:, 0]
            .astype(np.int64)
        )


def iter_row_chunks(n_rows: int) -> Iterator[slice]:
    """Yield slices covering ``n_rows`` rows, each small enough to compare with many rows at once."""
    for start in range(0, n_rows, _CHUNK_ROWS):
        yield slice(start, min(start + _CHUNK_ROWS, n_rows))


def find_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its component, given edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
