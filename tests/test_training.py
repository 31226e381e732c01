"""Check the models trained on buyers against brute-force reference implementations and held-out accuracy."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lookalike import plans
from lookalike.operators.clustering import fit_clusterings
from lookalike.operators.vectors import to_vectors
from lookalike.sources.tables import materialize
from tests.comparison import (
    assert_same_rows,
    to_indexed_pandas,
    to_numpy_matrix,
    pairwise_distances,
)
from tests.plain_forest import compute_mean_path_length, compute_reference_scores


@pytest.fixture(scope="module")
def own_scores(spark, data_dir):
    return to_indexed_pandas(plans.buyer_scores(spark, data_dir), "enterprise_key")


def test_buyer_scores_match_fitted_forest(
    spark, data_dir, campaign, buyers, own_scores
):
    nodes = plans.forest_fit(spark, data_dir).toArrow()
    vectors = to_numpy_matrix(buyers.features)
    assert_same_rows(nodes, pq.read_table(campaign / "model" / "forest" / "nodes"))
    assert own_scores.index.equals(buyers.index)
    expected_path_lengths = [
        compute_mean_path_length(nodes.to_pylist(), vector) for vector in vectors[:10]
    ]
    assert own_scores.mean_path[:10].tolist() == pytest.approx(expected_path_lengths)
    assert (
        np.abs(own_scores.score - compute_reference_scores(vectors, vectors)).mean()
        < 0.02
    )
    assert (own_scores.result == (own_scores.score > 0)).all()


def test_oversampling_interpolates_between_nearest_neighbours(
    spark, data_dir, buyers, own_scores, tmp_path
):
    balanced = plans.balanced_training_set(spark, data_dir, tmp_path).toPandas()
    real = balanced[balanced.gap.isna()].sort_values("base_key")
    synthetic = balanced.dropna()
    assert np.array_equal(
        to_numpy_matrix(real.features), to_numpy_matrix(buyers.features)
    )
    assert (
        real.result.tolist() == own_scores.result.tolist()
        and balanced.result.mean() == 0.5
    )

    class_counts = own_scores.result.value_counts()
    minority = buyers.features[own_scores.result == class_counts.idxmin()]
    base = to_numpy_matrix(minority[synthetic.base_key])
    neighbour = to_numpy_matrix(minority[synthetic.neighbour_key])
    assert np.allclose(
        to_numpy_matrix(synthetic.features),
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )
    fifth_neighbour_distance = np.sort(
        pairwise_distances(base, to_numpy_matrix(minority))
    )[:, 5]
    assert (np.linalg.norm(neighbour - base, axis=1) <= fifth_neighbour_distance).all()
    assert (synthetic.base_key != synthetic.neighbour_key).all()
    reported_counts = json.loads((tmp_path / "class_sizes.json").read_text())
    assert reported_counts == {
        str(label): {"before": class_counts[label], "after": class_counts.max()}
        for label in (0, 1)
    }


def test_classifier_ranking_agrees_with_forest_on_unseen_candidates(
    spark, data_dir, candidates, tmp_path
):
    predictions = to_indexed_pandas(
        plans.balanced_classifier(spark, data_dir, tmp_path), "row_ord"
    )
    assert (predictions.forest_result == (candidates.score > 0)).all()
    assert (
        predictions.probability.between(0, 1).all()
        and (predictions.predicted == (predictions.probability > 0.5)).all()
    )
    outlier_probs, inlier_probs = (
        predictions.probability[predictions.forest_result == label].to_numpy()
        for label in (0, 1)
    )
    assert (inlier_probs[:, None] > outlier_probs).mean() > 0.9
    feature_names = json.loads((tmp_path / "classifier.json").read_text())[
        "feature_names"
    ]
    assert len(feature_names) == len(candidates.features.iloc[0])


def reference_kmeans_cost(matrix: np.ndarray, k: int, seed: int) -> float:
    """Run k-means++ on all rows and return the within-cluster sum of squared distances."""
    rng = np.random.default_rng(seed)
    squared_norms = np.square(matrix).sum(axis=1)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (
            squared_norms
            - 2 * np.einsum("cp,rp->cr", centroids, matrix)
            + np.square(centroids).sum(axis=1)[:, None]
        ).clip(0)

    centroids = rng.choice(matrix, 1)
    while len(centroids) < k:
        min_squared_distances = squared_distances(centroids).min(axis=0)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(
                    matrix, p=min_squared_distances / min_squared_distances.sum()
                ),
            ]
        )
    for _ in range(40):
        labels = np.unique(
            squared_distances(centroids).argmin(axis=0), return_inverse=True
        )[1]
        centroids, previous_centroids = (
            np.array(
                [
                    np.bincount(labels, column) / np.bincount(labels)
                    for column in matrix.T
                ]
            ).T,
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return squared_distances(centroids).min(axis=0).sum()


def test_clusters_converge_with_cost_close_to_reference(
    spark, data_dir, buyers, tmp_path
):
    raw_features = to_numpy_matrix(buyers.features)
    scaled = (raw_features - raw_features.mean(axis=0)) / np.where(
        np.ptp(raw_features, axis=0) > 0, raw_features.std(axis=0), np.inf
    )
    assignments = (
        plans.buyer_clusters(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("enterprise_key")
    )
    costs = pd.read_parquet(tmp_path / "cluster_costs").set_index("k").squared_distance
    saved_means = pd.read_parquet(tmp_path / "cluster_means").sort_values("cluster_key")
    assert set(assignments.k) == set(range(2, 9))
    for k, members in assignments.groupby("k"):
        cluster_keys, labels = np.unique(members.cluster_key, return_inverse=True)
        assert (
            len(cluster_keys) == k
            and cluster_keys.tolist()
            == members.groupby(labels).enterprise_key.min().tolist()
        )
        assert (members.cluster_size == np.bincount(labels)[labels]).all()
        distances = pairwise_distances(
            scaled, pd.DataFrame(scaled).groupby(labels).mean().to_numpy()
        )
        assert np.allclose(members.distance, distances[np.arange(len(scaled)), labels])
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        assert costs[k] == pytest.approx(np.square(members.distance).sum())
        assert costs[k] <= 1.1 * min(
            reference_kmeans_cost(scaled, k, seed) for seed in range(10)
        )
        assert np.allclose(
            to_numpy_matrix(saved_means[saved_means.k == k]["mean"]),
            pd.DataFrame(raw_features).groupby(labels).mean(),
        )


def test_rare_outliers_in_large_dataset_get_separate_centroids(spark):
    raw_features = np.random.default_rng(0).normal(size=(60_000, 5))
    raw_features[[11, 22_222, 44_444], [0, 1, 2]] = 1e6
    scaled = (raw_features - raw_features.mean(axis=0)) / raw_features.std(axis=0)
    features_df = materialize(
        spark.createDataFrame(
            pa.table({"id": np.arange(len(scaled)), "features": to_vectors(scaled)})
        )
    )
    assignments_df = fit_clusterings(features_df, "id", range(2, 9)).assign(features_df)
    for k, cost in (
        assignments_df.groupBy("k").agg(F.expr("sum(distance * distance)")).collect()
    ):
        assert cost <= 1.25 * min(
            reference_kmeans_cost(scaled, k, seed) for seed in range(10)
        )
