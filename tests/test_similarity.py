"""Tests that compare the nearest-neighbour jobs with brute-force search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lookalike import plans
from lookalike.operators.neighbours import nearest_neighbours
from lookalike.operators.vectors import to_vectors
from lookalike.sources.tables import materialize
from tests.comparison import to_indexed_pandas, to_numpy_matrix, pairwise_distances


@pytest.fixture(scope="module")
def distances(candidates) -> pd.DataFrame:
    """Return pairwise distances within the minority class (candidates that bought lubricants)."""
    minority = candidates.features[candidates.lubes_combined > 0]
    distance_matrix = pairwise_distances(
        to_numpy_matrix(minority), to_numpy_matrix(minority)
    )
    np.fill_diagonal(distance_matrix, np.inf)
    return pd.DataFrame(distance_matrix, minority.index, minority.index)


def is_among_five_nearest(
    distances: pd.DataFrame, row_ids: pd.Series, neighbour_ids: pd.Series
) -> np.ndarray:
    pairs = zip(row_ids, neighbour_ids, strict=True)
    return np.array(
        [
            distances.at[row_id, neighbour_id] <= distances[row_id].nsmallest(5).max()
            for row_id, neighbour_id in pairs
        ]
    )


def test_oversampling_balances_classes(spark, data_dir, candidates, distances):
    result = (
        plans.oversample_minority(spark, data_dir).toPandas().sort_values("sample_no")
    )
    original = result[~result.synthetic]
    synthetic = result[result.synthetic]
    assert (
        original.sample_no.tolist()
        == original.base_row.tolist()
        == candidates.index.tolist()
    )
    assert (
        synthetic.sample_no.tolist() == list(range(1, len(synthetic) + 1))
        and result.label.mean() == 0.5
    )
    base, neighbour = (
        to_numpy_matrix(candidates.features[row_ids.astype(int)])
        for row_ids in (synthetic.base_row, synthetic.neighbour_row)
    )
    assert np.allclose(
        to_numpy_matrix(synthetic.features),
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )
    assert is_among_five_nearest(
        distances, synthetic.base_row, synthetic.neighbour_row
    ).all()


def test_approx_minority_neighbours_have_high_recall(spark, data_dir, distances):
    result = (
        plans.approx_minority_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["row_ord", "neighbour_rank"])
    )
    assert result.neighbour_rank.tolist() == [1, 2, 3, 4, 5] * len(distances)
    assert np.allclose(
        result.distance,
        [distances.at[row.row_ord, row.neighbour_row] for row in result.itertuples()],
    )
    assert (
        is_among_five_nearest(distances, result.row_ord, result.neighbour_row).mean()
        >= 0.9
    )


def test_approx_nearest_buyer_is_within_tolerance_and_excludes_self(
    spark, data_dir, buyers, candidates
):
    feature_range = np.ptp(to_numpy_matrix(buyers.features), axis=0)
    scaled = (
        to_numpy_matrix(df.features)[:, feature_range > 0]
        / feature_range[feature_range > 0]
        for df in (candidates, buyers)
    )
    distances = pairwise_distances(*scaled)
    distances[
        candidates.enterprise_key.to_numpy()[:, None] == buyers.index.to_numpy()
    ] = np.inf
    result = to_indexed_pandas(plans.approx_nearest_buyer(spark, data_dir), "row_ord")
    assert np.allclose(
        result.distance,
        distances[np.arange(len(result)), buyers.index.get_indexer(result.buyer_key)],
    )
    assert (result.distance <= 1.2 * distances.min(axis=1) + 1e-9).all()


def generate_business_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors of five numeric features (two skewed) and nineteen independent dummy-encoded categoricals."""
    rng = np.random.default_rng(seed)
    employees = np.ceil(rng.lognormal(1.5, 1, count))
    columns = [
        employees,
        employees * rng.integers(100, 200, count),
        *rng.integers(40, size=(3, count)),
    ]
    for num_levels in (12, 12, 8, 8, 4, 4, 3, 3, 3, *[2] * 10):
        sampled_levels = np.minimum(
            rng.geometric(0.4 if num_levels > 2 else 0.85, count), num_levels
        )
        columns += [sampled_levels == level for level in range(2, num_levels + 1)]
    return np.column_stack(columns)


def make_features_df(spark, matrix: np.ndarray, first_id: int = 0) -> DataFrame:
    ids = first_id + np.arange(len(matrix))
    return materialize(
        spark.createDataFrame(pa.table({"id": ids, "features": to_vectors(matrix)}))
    )


def test_search_with_slack_has_high_recall_across_many_cells(spark):
    matrix = np.unique(generate_business_vectors(24_000, 0), axis=0)
    df = make_features_df(spark, matrix)
    result = to_indexed_pandas(
        nearest_neighbours(df, df, "id", 5, slack=2).select(
            "id", "neighbours.distance"
        ),
        "id",
    )[::80]
    kth_distance = np.sort(pairwise_distances(matrix[::80], matrix), axis=1)[:, 5:6]
    assert (
        len(matrix) > 20_000
        and (to_numpy_matrix(result.distance) <= kth_distance + 1e-9).mean() >= 0.9
    )


def test_search_with_few_probes_approximates_nearest_distance_across_many_cells(spark):
    points = np.unique(generate_business_vectors(60_000, 1), axis=0)
    points, queries = (
        matrix / np.ptp(points, axis=0)
        for matrix in (points, generate_business_vectors(200, 2))
    )
    result = nearest_neighbours(
        make_features_df(spark, queries, -200),
        make_features_df(spark, points),
        "id",
        1,
        probes=8,
    )
    distances = to_indexed_pandas(
        result.selectExpr("id", "neighbours[0].distance AS distance"), "id"
    ).distance
    ratios = distances / pairwise_distances(queries, points).min(axis=1)
    assert ratios.min() >= 1 - 1e-9 and (ratios <= 1.2).mean() >= 0.9


@pytest.mark.parametrize("k", [1, 3])
def test_probing_keeps_all_distances_within_slack_factor(spark, k):
    rng = np.random.default_rng(3)
    points = rng.random((3000, 12))
    queries = rng.random((300, 12))
    input_dfs = make_features_df(spark, queries, -300), make_features_df(spark, points)
    result = nearest_neighbours(*input_dfs, "id", k, slack=1.2, probes=8, cell_rows=16)
    distances = to_numpy_matrix(
        to_indexed_pandas(result.select("id", "neighbours.distance"), "id").distance
    )
    ratios = distances / np.sort(pairwise_distances(queries, points), axis=1)[:, :k]
    assert ratios.min() >= 1 - 1e-9 and ratios.max() <= 1.2 + 1e-9
