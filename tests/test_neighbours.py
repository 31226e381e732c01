"""Tests for nearest-neighbour search, oversampling and clustering, checked against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lookalike.operators.cell_tree import fit_cell_tree
from lookalike.operators.clustering import fit_clusterings
from lookalike.operators.neighbours import nearest_neighbours
from lookalike.operators.resampling import ClassSizes, smote
from lookalike.operators.vectors import to_vectors
from lookalike.sources.tables import materialize
from tests.comparison import assert_same_rows, to_numpy_matrix, pairwise_distances


def make_features_df(spark, matrix, first_id=0):
    ids = np.arange(first_id, first_id + len(matrix))
    return materialize(
        spark.createDataFrame(
            pa.table({"id": ids, "features": to_vectors(matrix.astype(float))})
        )
    )


def make_edge_case_vectors(num_rows: int, seed: int) -> np.ndarray:
    """Generate vectors with many ties, a heavy tail, a large offset and about one third duplicate rows."""
    rng = np.random.default_rng(seed)
    matrix = np.column_stack(
        [
            rng.pareto(1, num_rows).round(),
            1e9 + rng.integers(0, 9, num_rows) / 2,
            rng.random((num_rows, 3)) < 0.3,
        ]
    )
    matrix[rng.random(num_rows) < 1 / 3] = [1, 1e9, 0, 0, 0]
    return matrix


def collect_neighbours_by_id(neighbours_df) -> list[list[tuple[float, int]]]:
    return [
        list(map(tuple, row.neighbours))
        for row in neighbours_df.orderBy("id").collect()
    ]


@pytest.mark.parametrize("cell_rows", [30, 10_000])
def test_knn_self_join_is_exact_and_breaks_ties_by_id(spark, cell_rows):
    matrix = make_edge_case_vectors(900, seed=0)
    df = make_features_df(spark, matrix)
    neighbours_df = nearest_neighbours(
        df, df, "id", 5, cell_rows=cell_rows, searches_per_task=25
    )
    distances = pairwise_distances(matrix, matrix)
    np.fill_diagonal(distances, np.inf)
    assert collect_neighbours_by_id(neighbours_df) == [
        sorted(zip(row, range(900), strict=True))[:5] for row in distances
    ]


@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_out_of_distribution_queries_satisfy_approximation_bound(spark, slack):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 4))
    queries = rng.normal(1.5, 0.7, size=(300, 4))
    input_dfs = make_features_df(spark, queries, first_id=10_000), make_features_df(
        spark, points
    )
    neighbours_df = nearest_neighbours(*input_dfs, "id", 3, slack=slack, cell_rows=40)
    distances = np.array(collect_neighbours_by_id(neighbours_df))[:, :, 0]
    exact_distances = np.sort(pairwise_distances(queries, points))[:, :3]
    assert (exact_distances <= distances).all() and (
        distances <= slack * exact_distances
    ).all()


@pytest.mark.parametrize(
    ("points", "expected"),
    [(0, [[], []]), (1, [[], [(5.0, 0)]]), (2, [[(5.0, 1)], [(5.0, 0)]])],
)
def test_returns_fewer_than_k_neighbours_for_small_inputs(spark, points, expected):
    df = make_features_df(spark, np.array([[0, 0], [3, 4]]))
    assert (
        collect_neighbours_by_id(
            nearest_neighbours(df, df.where(F.col("id") < points), "id", 5)
        )
        == expected
    )


def test_cell_sizes_stay_bounded_when_one_sample_cannot_partition_the_data(spark):
    df = materialize(
        spark.range(150_000).selectExpr(
            "id", "array(exp(9 * rand(1)), rand(2)) AS features"
        )
    )
    tree = fit_cell_tree(df, "id", cell_rows=200, min_rows=6)
    cell_sizes = df.groupBy(tree.cell()).count().toPandas()["count"]
    assert (
        cell_sizes.sum() == 150_000 and cell_sizes.min() >= 6 and cell_sizes.max() < 600
    )


class TestSmote:
    @pytest.fixture
    def matrix(self):
        return np.random.default_rng(2).integers(0, 50, size=(1020, 3)).astype(float)

    @pytest.fixture
    def rows(self, spark, matrix):
        return make_features_df(spark, matrix).withColumn(
            "label", F.expr("int(id >= 20)")
        )

    def test_synthetic_rows_interpolate_between_nearest_neighbours(self, rows, matrix):
        balanced = smote(rows, "id", "label", seed=12).toArrow()
        assert_same_rows(smote(rows.repartition(7), "id", "label", seed=12), balanced)
        balanced_pdf = balanced.to_pandas()
        original = balanced_pdf[balanced_pdf.gap.isna()].sort_values("base")
        synthetic = balanced_pdf.dropna()
        assert np.array_equal(to_numpy_matrix(original.features), matrix)
        assert sorted(synthetic.sample_no) == list(range(1, 981)) and set(
            synthetic.label
        ) == {0}
        base_ids = synthetic.base.to_numpy()
        neighbour_ids = synthetic.neighbour.to_numpy(int)
        interpolated = matrix[base_ids] + synthetic.gap.to_numpy()[:, None] * (
            matrix[neighbour_ids] - matrix[base_ids]
        )
        assert np.allclose(to_numpy_matrix(synthetic.features), interpolated)
        nearest_ids = pairwise_distances(matrix[:20], matrix[:20]).argsort(
            kind="stable"
        )[:, 1:6]
        assert set(zip(base_ids, neighbour_ids, strict=True)) == {
            (base_id, neighbour_id)
            for base_id in range(20)
            for neighbour_id in nearest_ids[base_id]
        }
        assert synthetic.gap.between(
            0, 1, inclusive="left"
        ).all() and synthetic.gap.mean() == pytest.approx(0.5, abs=0.04)

    def test_ratio_and_seed_are_respected(self, rows):
        gaps = [
            smote(rows, "id", "label", ratio=0.07, k=1, seed=seed)
            .dropna()
            .toPandas()
            .gap
            for seed in (1, 2)
        ]
        assert len(gaps[0]) == len(gaps[1]) == 50 and not set(gaps[0]) & set(gaps[1])

    def test_oversampling_requires_two_minority_rows_and_class_imbalance(self, rows):
        assert [
            ClassSizes(*sizes).shortfall()
            for sizes in [(20, 8), (9, 1), (0, 9), (4, 4)]
        ] == [12, 0, 0, 0]
        assert ClassSizes(4, 4).minority_label == 1
        assert smote(rows.where("id >= 19"), "id", "label").count() == 1001
        with pytest.raises(ValueError, match="0 or 1"):
            smote(rows.withColumn("label", F.col("id")), "id", "label")


class TestClustering:
    def test_recovers_well_separated_clusters(self, spark):
        rng = np.random.default_rng(3)
        true_labels = rng.integers(3, size=900)
        df = make_features_df(
            spark, 20 * np.eye(3)[true_labels] + rng.normal(size=(900, 3))
        )
        assignments = (
            fit_clusterings(df, "id", [3]).assign(df).toPandas().sort_values("id")
        )
        assert (
            len(set(zip(true_labels, assignments.cluster, strict=True)))
            == assignments.cluster.nunique()
            == 3
        )

    def test_vectors_missed_by_seeding_still_form_clusters(self, spark):
        matrix = np.full((3000, 2), 0.1)
        matrix[[5, 6], 0] = 3, 7
        df = make_features_df(spark, matrix)
        assignments = (
            fit_clusterings(df, "id", [2, 3, 5], seeding_passes=0).assign(df).toPandas()
        )
        assert assignments.groupby("k").cluster.nunique().to_dict() == {
            2: 2,
            3: 3,
            5: 3,
        }
