"""Random trees for a chosen-path similarity join with a guaranteed recall.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each split has
its own hash function and routes a set by its MinHash token. Two sets with similarity ``s`` take the
same branch with probability ``s``. A node has ``1 / threshold`` splits on average, so a pair at the
threshold keeps one shared path in expectation, while less similar pairs are pruned.
"""

import numpy as np

from axlewatch.llm.batches import mix64

_HASH_BATCH_SIZE = 1 << 19

# A tree's structure, as a tuple of the subtrees below its first split. Empty for a leaf.
Shape = tuple


class PathForest:
    """A set of equal-depth trees that can be expanded from any node."""

    def __init__(self, trees: list[Shape], rng: np.random.Generator) -> None:
        paths, n_splits = [], 0
        stack = [((), tree) for tree in trees]
        while stack:
            parent_path, shape = stack.pop()
            path, n_splits = (*parent_path, n_splits), n_splits + 1
            stack += [(path, subtree) for subtree in shape]
            if not shape:
                paths.append(path)
        self._paths = np.array(paths)
        self._salts = rng.integers(0, 2**64, n_splits, np.uint64)

    def descend(self, shingles: np.ndarray, node: int = 0) -> np.ndarray:
        """Return the node ids that a non-empty shingle set reaches from ``node``, one per path."""
        keys = mix64(self._salts + np.uint64(node % 2**64))
        multipliers = (keys.astype(np.uint32) | np.uint32(1))[:, None]
        tokens = shingles.astype(np.uint32)
        step = max(1, _HASH_BATCH_SIZE // len(keys))
        min_hashes = np.minimum.reduce(
            [
                (multipliers * tokens[i : i + step]).min(1)
                for i in range(0, len(tokens), step)
            ]
        )
        return mix64(keys + min_hashes)[self._paths].sum(axis=1).view(np.int64)


def plan_forests(
    threshold: float, recall: float, depth: int, seed: int
) -> tuple[PathForest, PathForest]:
    """Build the root forest and the forest used to split oversized nodes.

    Independent trees are added to the root forest until a pair at the threshold shares a path with
    probability ``recall``, no matter how many times the second forest is applied below it.
    """
    rng = np.random.default_rng(seed)

    def build_tree(levels: int) -> Shape:
        n_splits = int(1 / threshold + rng.random()) if levels > 1 else 0
        return tuple(build_tree(levels - 1) for _ in range(n_splits))

    def compute_recall(trees: list[Shape] | Shape, leaf_recall: float) -> float:
        miss_probability = 1.0
        for shape in trees:
            miss_probability *= 1 - threshold * (
                compute_recall(shape, leaf_recall) if shape else leaf_recall
            )
        return 1 - miss_probability

    def build_forest(target_recall: float, leaf_recall: float) -> PathForest:
        trees = [build_tree(depth)]
        while compute_recall(trees, leaf_recall) < target_recall:
            trees.append(build_tree(depth))
        return PathForest(trees, rng)

    # A forest that preserves this recall from its leaves to its root can be applied recursively.
    subtree_recall = 0.6
    return build_forest(recall, subtree_recall), build_forest(
        subtree_recall, subtree_recall
    )
