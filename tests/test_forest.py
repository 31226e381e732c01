"""Tests for isolation forest structure, scoring, determinism and persistence."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from lookalike.operators.encoding import (
    CategoricalSpec,
    EncoderModel,
    FeatureEncoder,
    NumericSpec,
)
from lookalike.operators.forest import (
    ForestModel,
    IsolationForest,
    prediction,
    pseudo_label,
)
from lookalike.operators.isolation_trees import NODE_SCHEMA, build_isolation_tree
from lookalike.operators.model import LookalikeModel
from lookalike.operators.vectors import to_vectors
from tests.comparison import (
    assert_same_rows,
    executed_plan,
    to_numpy_matrix,
    collect_sorted_tuples,
)
from tests.plain_forest import (
    compute_mean_path_length,
    compute_reference_scores,
    score_from_mean_path,
)

FEATURE_NAMES = ["size", "age", "flag", "constant"]


def make_features_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"id": range(len(matrix)), "features": to_vectors(matrix)})
    )


@pytest.fixture(scope="module")
def matrix():
    """Return a feature matrix where row 0 is an age outlier and the last 60 rows are duplicates."""
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [rng.normal(size=(400, 2)), rng.random(400) < 0.3, np.ones(400)]
    )
    values[0, :3], values[-60:] = (0, 9, 0), values[-1]
    return values


@pytest.fixture(scope="module")
def rows(spark, matrix):
    return make_features_df(spark, matrix)


@pytest.fixture(scope="module")
def forest(rows):
    return IsolationForest("id", FEATURE_NAMES, seed=7).fit(rows)


def test_trees_are_well_formed(forest):
    nodes = {(node["tree"], node["node"]): node for node in forest.nodes.to_pylist()}
    assert [nodes[tree_id, 0]["row_count"] for tree_id in range(100)] == [100] * 100
    for (tree_id, node_id), node in nodes.items():
        children = [
            nodes[tree_id, child_id]
            for child_id in (2 * node_id + 1, 2 * node_id + 2)
            if (tree_id, child_id) in nodes
        ]
        assert (
            node["depth"] == (node_id + 1).bit_length() - 1 <= 7
            and node["row_count"] >= 1
        )
        if node["position"] is None:
            assert node["threshold"] is None and not children
        else:
            assert FEATURE_NAMES[node["position"]] != "constant" and len(children) == 2
            assert sum(child["row_count"] for child in children) == node["row_count"]


@pytest.mark.parametrize("values", [(1.0, np.nextafter(1.0, 2)), (-1.7e308, 1.7e308)])
def test_splits_adjacent_and_extreme_doubles(values):
    for tree_id in range(20):
        assert build_isolation_tree(np.array(values)[:, None], tree_id, seed=-1)[
            "row_count"
        ].to_pylist() == [2, 1, 1]


def test_scores_match_tree_traversal_and_reference_forest(forest, rows, matrix):
    scored_pdf = forest.transform(rows).toPandas().sort_values("id")
    nodes = forest.nodes.to_pylist()
    assert scored_pdf.mean_path[:20].tolist() == pytest.approx(
        [compute_mean_path_length(nodes, vector) for vector in matrix[:20]]
    )
    assert scored_pdf.score.to_numpy() == pytest.approx(
        score_from_mean_path(scored_pdf.mean_path.to_numpy(), 100)
    )
    assert (
        np.abs(scored_pdf.score - compute_reference_scores(matrix, matrix)).mean()
        < 0.02
    )
    assert scored_pdf.score[0] < scored_pdf.score.quantile(0.1)
    assert scored_pdf.score[-60:].nunique() == 1


def test_known_tree_produces_expected_scores(spark):
    nodes = [
        {
            "tree": 0,
            "node": 0,
            "depth": 0,
            "position": 0,
            "threshold": 1.0,
            "row_count": 4,
        },
        {"tree": 0, "node": 1, "depth": 1, "row_count": 1},
        {"tree": 0, "node": 2, "depth": 1, "row_count": 3},
    ]
    model = ForestModel(
        pa.Table.from_pylist(nodes, NODE_SCHEMA),
        ["x"],
        sample_size=4,
        training_rows=4,
        seed=0,
    )
    scored_df = model.transform(
        spark.sql("VALUES (array(1D)), (NULL), (array(1.5D)) AS t(features)").coalesce(
            1
        )
    )
    assert collect_sorted_tuples(
        scored_df.select(F.round("score", 6), "prediction")
    ) == [(None, None), (-0.187744, -1), (0.06234, 1)]


def test_zero_score_is_inlier_with_pseudo_label_zero(spark):
    assert collect_sorted_tuples(
        spark.range(1).select(prediction(F.lit(0.0)), pseudo_label(F.lit(0.0)))
    ) == [(1, 0)]


def test_fit_is_deterministic_given_seed_and_data(forest, rows):
    shuffled_df = rows.orderBy(F.rand(1)).repartition(3)
    forests = IsolationForest("id", FEATURE_NAMES).fit_groups(
        shuffled_df, F.explode(F.lit(["a", "b"])), {"a": 8, "b": 7, "c": 7}
    )
    assert_same_rows(forests["b"].nodes, forest.nodes)
    assert set(forests["a"].nodes["threshold"].to_pylist()) != set(
        forest.nodes["threshold"].to_pylist()
    )
    assert not forests["c"].has_trees


def test_large_table_is_sampled_uniformly(spark):
    df = spark.range(200_000).selectExpr("id", "array(double(id < 60000)) AS features")
    nodes = IsolationForest("id", ["early"]).fit(df).nodes.to_pandas()
    early_counts = nodes[nodes.node == 2].row_count
    assert (
        len(early_counts) == 100
        and early_counts.mean() == pytest.approx(30, abs=2)
        and early_counts.std() == pytest.approx(4.6, abs=1.2)
    )


def test_small_input_produces_small_trees_or_empty_forest(spark, matrix):
    three_row_model = IsolationForest("id", FEATURE_NAMES, trees=5).fit(
        make_features_df(spark, matrix[:3])
    )
    assert (three_row_model.sample_size, three_row_model.nodes.num_rows) == (3, 25)
    single_row_df = make_features_df(spark, matrix[:1])
    assert (
        IsolationForest("id", FEATURE_NAMES)
        .fit(single_row_df)
        .transform(single_row_df)
        .count()
        == 0
    )


def test_path_effects_are_additive_and_identify_outlier_feature(forest, rows):
    scored_pdf = (
        forest.transform(rows)
        .withColumn("effects", forest.path_effects([0, 1, 2, 2]))
        .toPandas()
        .sort_values("id")
    )
    effects = to_numpy_matrix(scored_pdf.effects)
    leaves = forest.nodes.to_pandas().query("position.isna()")
    assert np.ptp(scored_pdf.mean_path - effects.sum(axis=1)) < 1e-9
    assert leaves.depth.min() < (scored_pdf.mean_path - effects.sum(axis=1)).iloc[0]
    assert FEATURE_NAMES[effects[0].argmin()] == "age"


def test_reloaded_model_scores_identically_without_shuffle(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 17, 3) AS size", "string(id % 3) AS kind"
    )
    encoder = FeatureEncoder([NumericSpec("size")], [CategoricalSpec("kind", "kind_")])
    stages = (
        Pipeline(stages=[encoder, IsolationForest("id", ["size", "kind_1", "kind_2"])])
        .fit(df.dropna())
        .stages
    )
    model = LookalikeModel(*stages)
    model.save(spark, str(tmp_path))
    scored_df = LookalikeModel.load(spark, str(tmp_path)).transform(df)
    assert collect_sorted_tuples(
        scored_df.select("id", "score")
    ) == collect_sorted_tuples(model.transform(df).select("id", "score"))
    explained_df = scored_df.withColumn("effects", model.attribute_effects())
    assert (
        explained_df.where(
            "isnull(score) <> isnull(size) OR isnull(effects) <> isnull(size)"
        ).count()
        == 0
    )
    plan = executed_plan(scored_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_load_rejects_incomplete_and_mismatched_model_directories(
    spark, forest, tmp_path
):
    with pytest.raises(FileNotFoundError, match="encoder"):
        LookalikeModel.load(spark, str(tmp_path))
    EncoderModel([NumericSpec("other")], [], {}).save(spark, f"{tmp_path}/encoder.json")
    forest.node_table(spark).write.parquet(f"{tmp_path}/forest/nodes")
    with pytest.raises(FileNotFoundError, match="forest"):
        LookalikeModel.load(spark, str(tmp_path))
    forest.save(spark, f"{tmp_path}/forest")
    with pytest.raises(ValueError, match="other features"):
        LookalikeModel.load(spark, str(tmp_path))
    forest.node_table(spark).where("tree > 0").write.mode("overwrite").parquet(
        f"{tmp_path}/forest/nodes"
    )
    with pytest.raises(FileNotFoundError, match="forest"):
        ForestModel.load(spark, f"{tmp_path}/forest")
