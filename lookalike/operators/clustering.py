"""K-means clustering for multiple values of k at once.

Initialisation uses k-means|| (Bahmani et al., 2012): a few passes sample candidates from all rows, favouring those
far from the existing candidates, and the weighted candidates are then clustered. Lloyd iterations over all rows
refine every k together, so the table scans are shared instead of repeated for each k and restart.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import deterministic_uniform
from lookalike.operators.vectors import to_list_array, to_matrix, to_vectors

# Distances to a centroid within this tolerance are treated as floating-point error.
_SAME_POINT_TOLERANCE = 1e-9
_CANDIDATES_PER_CLUSTER = 8

Centroids = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class Clusterings:
    """The centroids used to assign rows and the means of the resulting clusters, keyed by k."""

    centres: Centroids
    means: Centroids

    def assign(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``k``, with its ``cluster`` and ``distance`` to the cluster mean."""

        @F.arrow_udf("array<struct<k: int, cluster: int, distance: double>>")
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            labels = np.empty((len(matrix), len(self.centres)), np.int32)
            distances = np.empty(labels.shape)
            for i, (k, centroids) in enumerate(self.centres.items()):
                labels[:, i] = _find_nearest_centroids(matrix, centroids)
                distances[:, i] = np.linalg.norm(
                    matrix - self.means[k][labels[:, i]], axis=1
                )
            ks = np.tile(np.array(list(self.centres), np.int32), len(matrix))
            structs = pa.StructArray.from_arrays(
                [ks, labels.ravel(), distances.ravel()], ["k", "cluster", "distance"]
            )
            return to_list_array(structs, np.full(len(matrix), len(self.centres)))

        return df.withColumn("_found", assign_clusters("features")).select(
            *df.columns, F.inline("_found")
        )


def fit_clusterings(
    df: DataFrame,
    id_col: str,
    cluster_counts: Sequence[int],
    *,
    seed: int = 0,
    restarts: int = 20,
    seeding_passes: int = 3,
    max_reassigned_fraction: float = 0.005,
    max_iterations: int = 100,
) -> Clusterings:
    """Cluster ``features`` into k non-empty clusters for each k, or one per distinct vector if there are fewer.

    A clustering has converged when at most ``max_reassigned_fraction`` of the rows are closer to another
    cluster's mean than to their own.
    """
    total_rows = df.count()
    if not total_rows:
        return Clusterings({}, {})
    candidates = _sample_candidates(
        df, id_col, _CANDIDATES_PER_CLUSTER * max(cluster_counts), seeding_passes, seed
    )
    (summary,) = _run_lloyd_iteration(df, {len(candidates): candidates}, {}).values()
    centroids = {
        k: _init_centroids(summary.means, summary.sizes, k, restarts, seed)
        for k in cluster_counts
    }
    prev_centroids = {}
    final_centroids = {}
    final_means = {}
    for _ in range(max_iterations):
        for k, result in _run_lloyd_iteration(df, centroids, prev_centroids).items():
            if len(result.means) < k and result.worst_distance > _SAME_POINT_TOLERANCE:
                centroids[k] = np.vstack([result.means, result.worst_row])
                prev_centroids.pop(k, None)
            elif len(result.means) < len(centroids[k]):
                centroids[k] = result.means
                prev_centroids.pop(k, None)
            elif (
                k in prev_centroids
                and result.moved <= max_reassigned_fraction * total_rows
            ):
                final_centroids[k], final_means[k] = prev_centroids.pop(
                    k
                ), centroids.pop(k)
            else:
                prev_centroids[k], centroids[k] = centroids[k], result.means
        if not centroids:
            return Clusterings(
                dict(sorted(final_centroids.items())), dict(sorted(final_means.items()))
            )
    raise RuntimeError(
        f"k-means did not settle within {max_iterations} passes for k in {sorted(centroids)}"
    )


@dataclass(frozen=True)
class _IterationResult:
    """The result of one Lloyd iteration.

    Holds the means and sizes of the non-empty clusters, the number of reassigned rows, and the row farthest
    from its centroid.
    """

    means: np.ndarray
    sizes: np.ndarray
    moved: int
    worst_distance: float
    worst_row: Sequence[float]


def _run_lloyd_iteration(
    df: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> dict[int, _IterationResult]:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            for k, points in centroids.items():
                labels = _find_nearest_centroids(matrix, points)
                membership = np.unique(labels)[:, None] == labels
                reassigned = (
                    labels != _find_nearest_centroids(matrix, prev_centroids[k])
                    if k in prev_centroids
                    else False
                )
                distances = np.where(
                    membership, np.linalg.norm(matrix - points[labels], axis=1), -1
                )
                yield pa.record_batch(
                    {
                        "k": np.full(len(membership), k),
                        "cluster": np.unique(labels),
                        "size": membership.sum(axis=1),
                        "moved": (membership & reassigned).sum(axis=1),
                        "total": to_vectors(membership @ matrix),
                        "distance": distances.max(axis=1),
                        "row": to_vectors(matrix[distances.argmax(axis=1)]),
                    }
                )

    num_features = next(iter(centroids.values())).shape[1]
    mean_sql = ", ".join(
        f"sum(total[{position}]) / sum(size)" for position in range(num_features)
    )
    schema = "k long, cluster long, size long, moved long, total array<double>, distance double, row array<double>"
    cluster_stats = (
        df.select("features")
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("k", "cluster")
        .agg(
            F.expr(f"array({mean_sql}) AS mean"),
            F.expr("sum(size) AS size"),
            F.expr("sum(moved) AS moved"),
            F.expr("max((distance, row)) AS worst"),
        )
        .collect()
    )
    results = {}
    for k in centroids:
        clusters = sorted(row for row in cluster_stats if row.k == k)
        means = np.array([c.mean for c in clusters])
        sizes = np.array([c.size for c in clusters])
        results[k] = _IterationResult(
            means,
            sizes,
            sum(c.moved for c in clusters),
            *max(c.worst for c in clusters),
        )
    return results


def _sample_candidates(
    df: DataFrame, id_col: str, samples_per_pass: int, num_passes: int, seed: int
) -> np.ndarray:
    """Sample candidate centroids, starting from one random row.

    Each pass samples rows in proportion to their squared distance to the nearest existing candidate.
    """

    def weighted_sample(pass_index: int, weight: Column, count: int) -> np.ndarray:
        sort_key = F.try_divide(
            -F.log1p(-deterministic_uniform(seed, f"start {pass_index}", id_col)),
            weight,
        ).alias("wait")
        sampled = (
            df.select("features", sort_key)
            .orderBy(F.asc_nulls_last("wait"))
            .limit(count)
            .toArrow()
        )
        return to_matrix(sampled.drop_null()["features"])

    def squared_distance(points: np.ndarray) -> Column:
        @F.arrow_udf("double")
        def min_squared_distance(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            return pa.array(
                np.square(matrix - points[_find_nearest_centroids(matrix, points)]).sum(
                    axis=1
                )
            )

        return min_squared_distance("features")

    candidates = weighted_sample(0, F.lit(1.0), 1)
    for pass_index in range(1, num_passes + 1):
        candidates = np.array(
            [
                *candidates,
                *weighted_sample(
                    pass_index, squared_distance(candidates), samples_per_pass
                ),
            ]
        )
    return candidates


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, seed: int
) -> np.ndarray:
    """Cluster the weighted candidates ``restarts`` times and return the centroids with the lowest inertia."""

    def inertia(centroids: np.ndarray) -> float:
        return weights @ np.square(
            points - centroids[_find_nearest_centroids(points, centroids)]
        ).sum(axis=1)

    rng = np.random.default_rng([seed % 2**64, k])
    return min(
        (_cluster_candidates(points, weights, k, rng) for _ in range(restarts)),
        key=inertia,
    )


def _cluster_candidates(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    max_iterations: int = 30,
) -> np.ndarray:
    """Run weighted k-means++ initialisation (Arthur and Vassilvitskii, 2007), followed by Lloyd iterations."""
    centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
    cost = weights * np.square(points - centroids[0]).sum(axis=1)
    while len(centroids) < k and cost.any():
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=cost / cost.sum())]]
        )
        cost = np.minimum(cost, weights * np.square(points - centroids[-1]).sum(axis=1))
    for _ in range(max_iterations):
        labels = _find_nearest_centroids(points, centroids)
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        centroids, prev_centroids = (
            member_weights @ points / member_weights.sum(axis=1)[:, None],
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return centroids


def _find_nearest_centroids(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centroid.

    ``einsum`` gives identical results for identical rows, which matrix multiplication does not guarantee.
    """
    return (
        np.square(centroids).sum(axis=1) - 2 * np.einsum("rp,cp->rc", matrix, centroids)
    ).argmin(axis=1)
