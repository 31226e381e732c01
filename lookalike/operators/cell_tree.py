"""A k-d tree that partitions feature space into leaf cells, each small enough for one task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import deterministic_uniform
from lookalike.operators.vectors import explode_features, to_list_array, to_matrix

# The tree is serialized with every task, so beyond this many cells the cell size grows instead.
MAX_CELLS = 2**19

# An oversized cell is split using a sample of about this size. Nodes with few sampled rows are deferred to
# the next pass, so each pass multiplies the cell count by a few hundred.
_SAMPLE_ROWS = 8192
_MIN_SAMPLE_TO_SPLIT = 32
_TIE_BREAK = 1.001

_SUBTREE_SCHEMA = "cell int, position array<int>, threshold array<double>, left array<int>, rows array<double>"


@dataclass(frozen=True)
class CellTree:
    """Array-backed k-d tree. Node n routes values <= its threshold to ``left[n]``, and others to ``left[n] + 1``.

    Leaves have ``left == 0`` and are the cells. ``whole`` holds the integer-valued dimensions, such as
    dummy variables, in which the two sides of a split are one unit apart.
    """

    position: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    whole: frozenset[int] = frozenset()

    @property
    def is_single_cell(self) -> bool:
        return len(self.left) == 1

    def cell(self) -> Column:
        """Return a column with the cell id of each row's ``features``."""
        if self.is_single_cell:
            return F.lit(0)

        @F.arrow_udf("int")
        def cell(vectors: pa.Array) -> pa.Array:
            return pa.array(self.cells_of(to_matrix(vectors)), pa.int32())

        return cell("features")

    def cells_of(self, matrix: np.ndarray) -> np.ndarray:
        current = np.zeros(len(matrix), np.intp)
        while (active_rows := np.flatnonzero(self.left[current])).size:
            node = current[active_rows]
            current[active_rows] = self.left[node] + (
                matrix[active_rows, self.position[node]] > self.threshold[node]
            )
        return current

    def cells_within(
        self, matrix: np.ndarray, radius: np.ndarray, exclude_cell: int
    ) -> pa.ListArray:
        """Return, for each row, the cells other than ``exclude_cell`` whose bounding box is within its ``radius``."""
        max_sq_dist = np.square(radius) * (1 + 1e-9)
        matched_rows = [np.empty(0, np.intp)]
        matched_cells = [np.empty(0, np.int32)]
        stack = (
            [(0, np.arange(len(matrix)), np.zeros(len(matrix)), {})]
            if len(matrix)
            else []
        )
        while stack:
            node, rows, sq_dist, box = stack.pop()
            if not self.left[node]:
                if node != exclude_cell:
                    matched_rows.append(rows)
                    matched_cells.append(np.full(len(rows), node, np.int32))
                continue
            dim = self.position[node]
            threshold = self.threshold[node]
            values, (low, high) = matrix[rows, dim], box.get(dim, (-np.inf, np.inf))
            left_end, right_start = (
                (np.floor(threshold), np.floor(threshold) + 1)
                if dim in self.whole
                else (threshold, threshold)
            )
            other_dims_sq_dist = sq_dist - np.square(values - values.clip(low, high))
            for child, bounds in enumerate(
                [(low, left_end), (right_start, high)], self.left[node]
            ):
                child_sq_dist = other_dims_sq_dist + np.square(
                    values - values.clip(*bounds)
                )
                in_range = ~(child_sq_dist > max_sq_dist[rows])
                if in_range.any():
                    stack.append(
                        (
                            child,
                            rows[in_range],
                            child_sq_dist[in_range],
                            {**box, dim: bounds},
                        )
                    )
        rows = np.concatenate(matched_rows)
        cells = np.concatenate(matched_cells)
        return to_list_array(
            cells[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(matrix)),
        )

    def nearest_cells(self, matrix: np.ndarray, probes: int) -> np.ndarray:
        """Return each row's approximate ``probes`` nearest cells by bounding-box distance, including its own.

        Runs a vectorized beam search that keeps only each row's nearest nodes at every level. Ties go to the
        node that branches off deeper in the tree, because it is known to match the row in more dimensions.
        """
        low, high = self._extents()
        is_integer = np.isin(self.position, list(self.whole))
        left_end = np.where(is_integer, np.floor(self.threshold), self.threshold)
        nodes, sq_dist = np.zeros((len(matrix), 1), np.intp), np.zeros((len(matrix), 1))
        while self.left[nodes].any():
            values, is_internal = (
                np.take_along_axis(matrix, self.position[nodes], axis=1),
                self.left[nodes] > 0,
            )
            goes_right = values > self.threshold[nodes]
            far_boundary = left_end[nodes] + (is_integer[nodes] & ~goes_right)
            extra_sq_dist = np.square(values - far_boundary) - np.square(
                values - values.clip(low[nodes], high[nodes])
            )
            near, far = (
                np.where(is_internal, self.left[nodes] + side, nodes)
                for side in (goes_right, ~goes_right)
            )
            sq_dist = np.hstack(
                [
                    sq_dist * _TIE_BREAK,
                    np.where(is_internal, sq_dist * _TIE_BREAK + extra_sq_dist, np.inf),
                ]
            )
            top_k = np.argsort(sq_dist, axis=1, kind="stable")[
                :, : min(probes, len(self.left) // 2 + 1)
            ]
            nodes, sq_dist = (
                np.take_along_axis(array, top_k, axis=1)
                for array in (np.hstack([near, far]), sq_dist)
            )
        return nodes

    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of each node's bounding box along its split dimension."""
        low = np.full(len(self.left), -np.inf)
        high = np.full(len(self.left), np.inf)
        internal_nodes = np.flatnonzero(self.left)
        parent = np.zeros(len(self.left), np.intp)
        parent[self.left[internal_nodes]] = parent[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        is_integer = np.isin(self.position, list(self.whole))
        current = np.arange(len(self.left))
        while current.any():
            ancestor = parent[current]
            same_dim = (current > 0) & (self.position[ancestor] == self.position)
            is_left = current == self.left[ancestor]
            threshold = np.where(
                is_integer, np.floor(self.threshold[ancestor]), self.threshold[ancestor]
            )
            high = np.where(same_dim & is_left, np.minimum(high, threshold), high)
            low = np.where(
                same_dim & ~is_left, np.maximum(low, threshold + is_integer), low
            )
            current = ancestor
        return low, high


def fit_cell_tree(
    points: DataFrame, id_col: str, cell_rows: int, min_rows: int
) -> CellTree:
    """Partition ``features`` into cells of roughly ``cell_rows`` points, and no fewer than ``min_rows``.

    Each pass samples every oversized cell and splits it in a separate task. Only the splits are
    collected to the driver, never the points.
    """
    n_points = points.count()
    cell_rows = max(cell_rows, n_points / MAX_CELLS)
    nodes = {
        "position": np.zeros(1, np.int32),
        "threshold": np.zeros(1),
        "left": np.zeros(1, np.int32),
    }
    row_counts = np.array([float(n_points)])
    while (row_counts > cell_rows).any():
        sample_rates = np.where(
            row_counts > cell_rows,
            _SAMPLE_ROWS / np.maximum(row_counts, _SAMPLE_ROWS),
            0,
        )
        subtrees = _split_cells(
            points, id_col, CellTree(**nodes), sample_rates, cell_rows, min_rows
        )
        nodes, row_counts = _attach_subtrees(nodes, subtrees)
    return CellTree(
        **nodes,
        whole=_find_integer_positions(points) if len(row_counts) > 1 else frozenset(),
    )


def _split_cells(
    points: DataFrame,
    id_col: str,
    tree: CellTree,
    sample_rates: np.ndarray,
    cell_rows: float,
    min_rows: int,
) -> pa.Table:
    """Build one subtree for each cell with a positive sample rate."""

    def sample_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.cells_of(to_matrix(batch["features"]))
            with_cells = pa.record_batch(
                {"cell": cells.astype(np.int32), "features": batch["features"]}
            )
            yield with_cells.filter(batch["draw"].to_numpy() < sample_rates[cells])

    def build_subtree(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        sample_rate = sample_rates[key[0].as_py()]
        subtree = _split_sample(
            to_matrix(sample["features"]), sample_rate, cell_rows, min_rows
        )
        return pa.table(
            {
                "cell": pa.repeat(key[0], 1),
                **{name: [values] for name, values in subtree.items()},
            }
        )

    with_draw = points.select(
        "features",
        deterministic_uniform(len(sample_rates), "cells", id_col).alias("draw"),
    )
    sampled = with_draw.filter(F.col("draw") < float(sample_rates.max())).mapInArrow(
        sample_cells, "cell int, features array<double>"
    )
    return (
        sampled.groupBy("cell")
        .applyInArrow(build_subtree, _SUBTREE_SCHEMA)
        .toArrow()
        .sort_by("cell")
    )


def _split_sample(
    sample: np.ndarray, sample_rate: float, cell_rows: float, min_rows: int
) -> dict[str, np.ndarray]:
    """Repeatedly bisect a sample along its highest-variance dimensions. ``rows`` estimates each new leaf's size."""
    max_leaf_size = (
        cell_rows
        if sample_rate == 1
        else max(cell_rows * sample_rate, _MIN_SAMPLE_TO_SPLIT)
    )
    subsets, nodes = [sample], []
    for subset in subsets:
        split = (
            _find_widest_split(subset, min_rows)
            if len(subset) > max_leaf_size
            else None
        )
        if split is None:
            nodes.append((0, 0.0, 0, len(subset) / sample_rate))
        else:
            dim, threshold = split
            nodes.append((dim, threshold, len(subsets), 0.0))
            subsets += [
                subset[subset[:, dim] <= threshold],
                subset[subset[:, dim] > threshold],
            ]
    table = np.array(
        nodes, [("position", "i4"), ("threshold", "f8"), ("left", "i4"), ("rows", "f8")]
    )
    return {name: table[name].copy() for name in table.dtype.names}


def _find_widest_split(sample: np.ndarray, min_rows: int) -> tuple[int, float] | None:
    """Return the split nearest the median in the highest-variance dimension that leaves ``min_rows`` on each side."""
    sorted_columns = np.sort(sample, axis=0)
    for dim in np.argsort(-sorted_columns.var(axis=0), kind="stable"):
        values = sorted_columns[:, dim]
        split_indices = np.flatnonzero(values[:-1] < values[1:]) + 1
        split_indices = split_indices[
            (split_indices >= min_rows) & (split_indices <= len(sample) - min_rows)
        ]
        if split_indices.size:
            return (
                dim,
                values[
                    split_indices[np.abs(split_indices - len(sample) / 2).argmin()] - 1
                ],
            )
    return None


def _attach_subtrees(
    nodes: dict[str, np.ndarray], subtrees: pa.Table
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Replace each cell with its subtree. Only the new leaves get an estimated row count."""
    n_nodes = len(nodes["left"])
    merged = {
        name: [values.copy()]
        for name, values in {**nodes, "rows": np.zeros(n_nodes)}.items()
    }
    for i, cell in enumerate(subtrees["cell"].to_pylist()):
        subtree = {name: subtrees[name][i].values.to_numpy() for name in merged}
        subtree["left"] = np.where(subtree["left"], subtree["left"] + n_nodes - 1, 0)
        for name, values in subtree.items():
            merged[name].append(values[1:])
            if name in nodes:
                merged[name][0][cell] = values[0]
        n_nodes += len(subtree["left"]) - 1
    row_counts = np.concatenate(merged.pop("rows"))
    return {name: np.concatenate(chunks) for name, chunks in merged.items()}, row_counts


def _find_integer_positions(points: DataFrame) -> frozenset[int]:
    positions = (
        explode_features(points)
        .groupBy("position")
        .agg(F.expr("bool_and(value = rint(value))"))
    )
    return frozenset(
        position for position, is_integer in positions.collect() if is_integer
    )
