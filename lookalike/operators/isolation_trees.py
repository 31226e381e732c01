"""Isolation tree routines that run within a single task: build a tree from a sample, or score a batch of rows.

Implements Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Node n has left child 2n + 1, for
values less than or equal to its threshold, and right child 2n + 2.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "depth": pa.int32(),
        "position": pa.int32(),
        "threshold": pa.float64(),
        "row_count": pa.int32(),
    }
)

# Number of (row, tree) pairs traversed per block; small enough to fit in the CPU cache.
_BLOCK_CELLS = 16_000


def average_path_length(num_rows: int) -> float:
    """Return the expected number of splits needed to isolate one row out of ``num_rows``."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + EULER_GAMMA) - 2 * (num_rows - 1) / num_rows


def build_isolation_tree(sample: np.ndarray, tree_id: int, seed: int) -> pa.Table:
    """Split a sample at random until its rows are isolated or the depth of a balanced tree is reached."""
    rng = np.random.default_rng([seed % 2**64, tree_id])
    max_depth = (len(sample) - 1).bit_length()
    nodes, stack = [], [(0, 0, sample)]
    while stack:
        node_id, depth, rows = stack.pop()
        nodes.append(
            {"tree": tree_id, "node": node_id, "depth": depth, "row_count": len(rows)}
        )
        splittable_features = (
            np.flatnonzero((rows != rows[0]).any(axis=0)) if depth < max_depth else ()
        )
        if len(splittable_features):
            position = splittable_features[rng.integers(len(splittable_features))]
            values, fraction = rows[:, position], rng.random()
            low, high = values.min(), values.max()
            threshold = min(
                max(low * (1 - fraction) + high * fraction, low),
                math.nextafter(high, low),
            )
            nodes[-1].update(position=position, threshold=threshold)
            left_mask = values <= threshold
            stack += [
                (2 * node_id + 2, depth + 1, rows[~left_mask]),
                (2 * node_id + 1, depth + 1, rows[left_mask]),
            ]
    return pa.Table.from_pylist(nodes, NODE_SCHEMA)


class FlattenedForest:
    """A forest's nodes stored as flat arrays, for vectorised traversal across all rows and trees."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        tree, node, depth, size = (
            nodes[name].to_numpy() for name in ("tree", "node", "depth", "row_count")
        )
        is_split = nodes["position"].is_valid().to_numpy()
        node_key = (tree.astype(np.int64) << 32) + node
        self.roots = np.flatnonzero(node == 0)
        self.height = int(depth.max())
        self.position = nodes["position"].fill_null(0).to_numpy().astype(np.intp)
        # A leaf is its own left child and has an infinite threshold, so further traversal steps are no-ops.
        self.threshold = nodes["threshold"].fill_null(np.inf).to_numpy()
        self.left = np.where(
            is_split,
            np.searchsorted(node_key, node_key + node + 1),
            np.arange(len(node)),
        )
        # The mean path length of the sampled rows that pass through each node.
        self.path = (
            depth
            + np.array(
                [average_path_length(num_rows) for num_rows in range(size.max() + 1)]
            )[size]
        )
        for level in reversed(range(self.height)):
            parents = np.flatnonzero(is_split & (depth == level))
            left = self.left[parents]
            right = self.left[parents] + 1
            self.path[parents] = (
                self.path[left] * size[left] + self.path[right] * size[right]
            ) / size[parents]

    def mean_paths(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's path length, averaged over the trees."""
        path_lengths = np.empty(len(matrix))
        for rows in self._blocks(len(matrix)):
            *_, leaves = self._walk(matrix[rows])
            path_lengths[rows] = self.path.take(leaves).mean(axis=1)
        return path_lengths

    def path_effects(
        self, matrix: np.ndarray, feature_groups: np.ndarray
    ) -> np.ndarray:
        """Return how much the splits on each feature group contribute to each row's mean path length.

        A row's contributions sum to its mean path length minus that of the sampled training rows.
        """
        num_groups = int(feature_groups.max()) + 1
        effects = np.zeros((len(matrix), num_groups))
        for rows in self._blocks(len(matrix)):
            visited_nodes = np.stack(list(self._walk(matrix[rows])))
            bins = (
                feature_groups[self.position[visited_nodes[:-1]]]
                + num_groups * np.arange(visited_nodes.shape[1])[:, None]
            )
            deltas = np.diff(self.path[visited_nodes], axis=0)
            effects[rows] = np.bincount(
                bins.ravel(), deltas.ravel(), effects[rows].size
            ).reshape(-1, num_groups)
        return effects / len(self.roots)

    def _blocks(self, row_count: int) -> Iterator[slice]:
        block_size = max(1, _BLOCK_CELLS // len(self.roots))
        return (
            slice(start, start + block_size)
            for start in range(0, row_count, block_size)
        )

    def _walk(self, block: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's current node index in each tree, starting at the roots and descending level by level."""
        values = block.ravel()
        row_offsets = block.shape[1] * np.arange(len(block))[:, None]
        nodes = np.tile(self.roots, (len(block), 1))
        yield nodes
        for _ in range(self.height):
            nodes = self.left.take(nodes) + (
                values.take(row_offsets + self.position.take(nodes))
                > self.threshold.take(nodes)
            )
            yield nodes
