"""Tests for fitting, applying and saving the feature encoder."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lookalike.operators.encoding import (
    CategoricalSpec,
    EncoderModel,
    FeatureEncoder,
    NumericSpec,
)
from lookalike.sources.tables import SchemaError


@pytest.fixture
def table(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns))


def vectors(model, df):
    return [row.features for row in model.transform(df).collect()]


def test_one_hot_encoding_matches_pandas_get_dummies(table):
    values = (
        np.random.default_rng(0)
        .choice(["b", "B", "a.b", "$1 M", "", "é", "`${x}\\'", None], 200)
        .tolist()
    )
    model = FeatureEncoder([], [CategoricalSpec("c", "c_")]).fit(table(c=values))
    expected = pd.get_dummies(
        pd.Series(values), prefix="c", drop_first=True, dtype=float
    )
    assert model.feature_names == list(expected.columns)
    assert vectors(model, table(c=values)) == expected.to_numpy().tolist()
    assert model.one_hot(table(c=values)).toArrow().to_pydict() == {
        "c": values,
        **expected.to_dict("list"),
    }


def test_rare_threshold_is_exclusive_and_relative_to_total_row_count(table):
    df = table(c=["common"] * 147 + ["edge"] * 2 + ["rare"] + [None] * 50)
    model = FeatureEncoder([], [CategoricalSpec("c", "c_", 0.01, "other")]).fit(df)
    assert model.levels == {"c": ["common", "edge", "other"]}


def test_integer_levels_sort_numerically_with_rare_label_last(table):
    model = FeatureEncoder([], [CategoricalSpec("c", "c_", 0.2, "#rest")]).fit(
        table(c=[10, 10, 2, 2, -3, -3, 7, 8])
    )
    assert model.feature_names == ["c_2", "c_10", "c_#rest"]
    assert vectors(model, table(c=[-3, 10, 99, None])) == [
        [0, 0, 0],
        [0, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
    ]
    assert model.collapse_rare(table(c=[-3, 7, 99, None])).toPandas().c.tolist() == [
        "-3",
        "#rest",
        "#rest",
        None,
    ]


def test_unseen_value_encodes_as_zeros_without_rare_levels(table):
    model = FeatureEncoder([], [CategoricalSpec("c", "c_", 0.1, "other")]).fit(
        table(c=["a", "b"])
    )
    assert vectors(model, table(c=["b", "new", "other"])) == [[1], [0], [0]]


def test_sparse_and_single_level_columns_produce_no_features(spark, table, tmp_path):
    df = table(
        year=[1999, None, 2019, None],
        thin=[1.0, float("nan"), None, None],
        flag=["Y", "Y", "Y", None],
    )
    model = FeatureEncoder(
        [NumericSpec("year", "age", age_in=2019), NumericSpec("thin")],
        [CategoricalSpec("flag", "f_")],
    ).fit(df)
    model.save(spark, str(tmp_path / "encoder.json"))
    loaded = EncoderModel.load(spark, str(tmp_path / "encoder.json"))
    assert (loaded.feature_names, loaded.pruned) == (["age"], ["thin"])
    assert vectors(loaded, df) == [[20], [None], [0], [None]]
    with pytest.raises(SchemaError, match="year"):
        loaded.transform(df.drop("year"))


def test_encoder_without_features_returns_empty_vectors(table):
    df = table(c=["a", None, None])
    assert vectors(FeatureEncoder([], [CategoricalSpec("c", "c_")]).fit(df), df) == [
        [],
        [],
        [],
    ]


def test_rejects_duplicate_feature_names_and_high_cardinality_columns(table):
    df = table(a=["x", "y", "z"], b=["x", "y", "y"])
    with pytest.raises(ValueError, match="same_y"):
        FeatureEncoder(
            [], [CategoricalSpec("a", "same_"), CategoricalSpec("b", "same_")]
        ).fit(df)
    with pytest.raises(ValueError, match="more than 2 levels"):
        FeatureEncoder([], [CategoricalSpec("a", "a_")], max_levels=2).fit(df)
