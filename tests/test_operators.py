"""Tests for selection, join, ordering and profiling operators, including their query plans under key skew."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lookalike.operators import selection
from lookalike.operators.joins import (
    left_join_attributes,
    semi_join,
    skew_join,
    anti_join,
)
from lookalike.operators.ordering import (
    dedupe_keep_first,
    with_row_index,
    with_running_total,
)
from lookalike.operators.profiling import histogram, null_profile, min_rows_for_share
from lookalike.operators.vectors import correlate_positions, to_vectors
from lookalike.session import session_settings
from lookalike.sources.folders import exists
from lookalike.sources.tables import SchemaError, drop_materialized, materialize
from tests.comparison import executed_plan, collect_sorted_tuples

# Disable broadcast joins and lower the AQE thresholds so that small test data is planned like a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def hot(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield spark.range(0, 60_000, 1, 6).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
        )


def test_columns_are_dropped_by_exact_name(spark):
    df = spark.sql("SELECT 1 AS `Total Rev.`, 2 AS be_contact_x, 3 AS BE_Contact_y")
    assert selection.drop_by_name(df, ["Total Rev."]).columns == [
        "be_contact_x",
        "BE_Contact_y",
    ]
    assert selection.drop_by_prefix(df, "be_contact").columns == [
        "Total Rev.",
        "BE_Contact_y",
    ]
    assert selection.drop_by_position(df, range(1, 17)).columns == ["Total Rev."]
    assert selection.rename_columns(df, {"Total Rev.": "total"}).columns[0] == "total"
    with pytest.raises(SchemaError, match="Total Rev$"):
        selection.drop_by_name(df, ["Total Rev"])


def test_nan_and_infinity_count_as_missing_but_empty_string_does_not(spark):
    df = spark.createDataFrame(
        pa.table(
            {"x": [1.0, float("nan"), float("-inf"), None], "t": ["", "a", None, None]}
        )
    )
    assert collect_sorted_tuples(selection.drop_incomplete_rows(df)) == [(1.0, "")]
    profile = null_profile(df)
    assert (profile.total_rows, profile.filled_rows) == (4, {"x": 1, "t": 2})
    assert profile.sparse_columns(0.5) == ["x"]


def test_min_rows_for_share_rounds_up_without_float_error():
    assert [
        min_rows_for_share(0.07, 100),
        min_rows_for_share(0.01, 201),
        min_rows_for_share(0.1, 0),
    ] == [7, 3, 0]


def test_joins_handle_duplicate_unmatched_and_null_keys(spark):
    left = spark.sql(
        "VALUES (1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd') AS t(key, phone)"
    )
    right = spark.sql(
        "VALUES (1, 'x'), (1, 'y'), (3, 'z'), (NULL, 'n') AS t(key, phone)"
    )
    joined = left_join_attributes(left, right, "key")
    assert joined.columns == ["key", "phone_x", "phone_y"]
    assert collect_sorted_tuples(joined) == [
        (None, "d", None),
        *((1, x, y) for x in "ab" for y in "xy"),
        (2, "c", None),
    ]
    assert collect_sorted_tuples(semi_join(left, right, "key")) == [(1, "a"), (1, "b")]
    assert collect_sorted_tuples(semi_join(left, right.limit(0), "key")) == []
    assert collect_sorted_tuples(anti_join(left, right, "key")) == [
        (None, "d"),
        (2, "c"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(hot, how):
    joined = skew_join(hot, hot.where("key % 2 = 0").groupBy("key").count(), "key", how)
    assert "skew=true" in executed_plan(joined.groupBy("key").max())


def test_left_join_attributes_handles_right_side_skew(spark, hot):
    assert "skew=true" in executed_plan(
        left_join_attributes(spark.range(60_000).toDF("key"), hot, "key")
    )


def test_dedupe_keep_first_reduces_rows_before_shuffle(hot):
    deduped = dedupe_keep_first(hot, ["key"], ["payload"])
    assert collect_sorted_tuples(deduped) == collect_sorted_tuples(
        hot.groupBy("key").min("payload")
    )
    assert "Partial" in executed_plan(deduped).split("Exchange")[-1]


@pytest.mark.parametrize("rows", [0, 1, 60_000])
def test_row_index_has_no_gaps_across_partitions(hot, rows):
    indexed = (
        with_row_index(hot.limit(rows).repartition(5), [F.desc("payload")])
        .toPandas()
        .sort_values("row_index")
    )
    assert indexed.row_index.tolist() == list(range(rows))
    assert indexed.payload.is_monotonic_decreasing


def test_histogram_matches_numpy(spark):
    groups = {
        "spread": np.random.default_rng(0).exponential(size=500),
        "edges": np.arange(21.0),
        None: np.full(3, 7.0),
    }
    rows = [
        {"name": name, "value": x}
        for name, values in groups.items()
        for x in [*values, None, float("nan")]
    ]
    result = (
        histogram(spark.createDataFrame(pa.Table.from_pylist(rows)), "value", "name")
        .orderBy("bin")
        .collect()
    )
    for name, values in groups.items():
        counts, edges = np.histogram(values)
        assert [row.row_count for row in result if row.name == name] == counts.tolist()
        assert [row.bin_low for row in result if row.name == name] == pytest.approx(
            edges[:-1]
        )
        assert [row.bin_high for row in result if row.name == name] == pytest.approx(
            edges[1:]
        )


def test_correlation_is_stable_for_large_mean_and_null_for_constants(spark):
    noise = np.random.default_rng(0).normal(size=(300, 2))
    matrix = np.column_stack([1e9 + noise[:, 0], noise.sum(axis=1), np.full(300, 0.1)])
    df = spark.createDataFrame(pa.table({"features": to_vectors(matrix)}))
    expected = pytest.approx(np.corrcoef(matrix[:, :2].T)[0, 1], abs=1e-9)
    assert collect_sorted_tuples(correlate_positions(df, 3)) == [
        (0, 1, 300, expected),
        (0, 2, 300, None),
        (1, 2, 300, None),
    ]


def test_running_total_spans_range_partitions_of_skewed_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 2, NULL) AS key", "id % 7 AS amount"
    )
    with session_settings(
        spark,
        LARGE_TABLE_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        result = (
            with_running_total(df, ["key"], ["id"], "amount", "before")
            .toPandas()
            .sort_values("id")
        )
    assert (
        result.before
        == result.groupby("key", dropna=False).amount.cumsum() - result.amount
    ).sum() == 3000


def test_running_total_splits_ties_across_partitions(spark):
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "'hot' AS key", "int(id >= 2900) AS step"
    )
    with session_settings(
        spark,
        LARGE_TABLE_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        result = with_running_total(
            df, ["key"], ["step"], F.lit(1), "before", split_ties=True
        )
        assert collect_sorted_tuples(result) == [
            ("hot", int(before >= 2900), before) for before in range(3000)
        ]
    rows_per_file = (
        spark.read.parquet(*result.inputFiles()).groupBy(F.input_file_name()).count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] < 300


def test_skew_join_pushes_down_null_key_filter(spark):
    table = materialize(spark.range(3).selectExpr("nullif(id, 0) AS key"))
    assert (
        executed_plan(skew_join(table, table, "key")).count(
            "PushedFilters: [IsNotNull(key)]"
        )
        == 2
    )
    assert collect_sorted_tuples(skew_join(table, table, "key", "left")) == [
        (None,),
        (1,),
        (2,),
    ]


def test_only_materialized_tables_can_be_dropped(spark):
    table = materialize(spark.range(3))
    files = table.inputFiles()
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(*files))
    drop_materialized(table)
    assert not exists(spark, files[0])
