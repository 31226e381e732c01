"""Minimal isolation forest, used as a reference for the distributed implementation."""

import math

import numpy as np


def expected_path_length(num_rows: int) -> float:
    return (
        num_rows - 1
        if num_rows <= 2
        else 2 * (math.log(num_rows - 1) + 0.5772156649) - 2 * (num_rows - 1) / num_rows
    )


def score_from_mean_path(mean_path: np.ndarray, sample_size: int) -> np.ndarray:
    return 0.5 - 2 ** (-mean_path / expected_path_length(sample_size))


def compute_mean_path_length(nodes: list[dict], vector: list[float]) -> float:
    """Return the mean path length of a feature vector across all trees in the node table."""
    nodes_by_key = {(node["tree"], node["node"]): node for node in nodes}
    path_lengths = []
    for node in (node for node in nodes if node["node"] == 0):
        while node["position"] is not None:
            child_offset = 1 if vector[node["position"]] <= node["threshold"] else 2
            node = nodes_by_key[node["tree"], 2 * node["node"] + child_offset]
        path_lengths.append(node["depth"] + expected_path_length(node["row_count"]))
    return float(np.mean(path_lengths))


def compute_reference_scores(
    train_features: np.ndarray, test_features: np.ndarray, num_trees: int = 2000
) -> np.ndarray:
    """Score ``test_features`` with a newly trained forest that has enough trees to make sampling variance negligible."""
    rng = np.random.default_rng(0)
    sample_size = min(100, len(train_features))
    path_length_sums = np.zeros(len(test_features))

    def accumulate_path_lengths(
        sample: np.ndarray, row_indices: np.ndarray, depth: int
    ) -> None:
        mins = sample.min(axis=0)
        maxs = sample.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == math.ceil(math.log2(sample_size)) or not splittable_features.size:
            path_length_sums[row_indices] += depth + expected_path_length(len(sample))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = rng.uniform(mins[feature], maxs[feature])
        accumulate_path_lengths(
            sample[sample[:, feature] <= threshold],
            row_indices[test_features[row_indices, feature] <= threshold],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > threshold],
            row_indices[test_features[row_indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(num_trees):
        accumulate_path_lengths(
            rng.choice(train_features, sample_size, replace=False),
            np.arange(len(test_features)),
            0,
        )
    return score_from_mean_path(path_length_sums / num_trees, sample_size)
