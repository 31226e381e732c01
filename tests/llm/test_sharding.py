"""Tests for shard balance and key reassignment in the weighted hash tree."""

import numpy as np
import pytest

from lookalike.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_assignments,
    shard_for_key,
    write_shards,
)
from tests.comparison import to_indexed_pandas, executed_plan, collect_sorted_tuples
from tests.llm.samples import make_documents_df

NUM_KEYS = 60_000


def compute_shard_assignments(spark, *layouts) -> np.ndarray:
    columns = (
        shard_for_key("id", layout).alias(f"layout{i}")
        for i, layout in enumerate(layouts)
    )
    return spark.range(NUM_KEYS).select(*columns).toArrow().to_pandas().to_numpy().T


def assert_proportional_distribution(
    assignments: np.ndarray, layout: list[Shard]
) -> None:
    weights = np.array([shard.weight * (not shard.vacant) for shard in layout])
    expected = NUM_KEYS * weights / weights.sum()
    assert (
        np.abs(np.bincount(assignments, minlength=len(layout)) - expected)
        <= 4.5 * np.sqrt(expected)
    ).all()


@pytest.mark.parametrize("shards", [1, 7, 40, 41, 45])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark, shards):
    before, after = compute_shard_assignments(
        spark, build_uniform_layout(shards), build_uniform_layout(shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert_proportional_distribution(after, build_uniform_layout(shards + 1))


def test_key_movement_is_limited_to_reweighted_subtrees(spark):
    layout = [
        shard._replace(weight=1 + shard.number % 3)
        for shard in build_uniform_layout(40)
    ]
    reweighted_layout = [
        shard._replace(weight=9) if shard.number == 12 else shard for shard in layout
    ]
    before, after = compute_shard_assignments(spark, layout, reweighted_layout)
    assert_proportional_distribution(before, layout)
    assert_proportional_distribution(after, reweighted_layout)
    for size, parent_size in ((10, 40), (5, 10), (1, 5)):
        moved_to_sibling = (before // size != after // size) & (
            before // parent_size == after // parent_size
        )
        assert set(after[moved_to_sibling] // size) == {12 // size}


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    reweighted_layout = [
        shard._replace(weight={0: 0.5, 1: 1.5}.get(shard.number, 1))
        for shard in build_uniform_layout(40)
    ]
    before, after = compute_shard_assignments(
        spark, build_uniform_layout(40), reweighted_layout
    )
    assert {*before[before != after], *after[before != after]} == set(range(5))


def test_assigns_contiguous_slots_without_python_udfs(spark, corpus_dir):
    assignments_df = shard_assignments(
        spark,
        corpus_dir(
            documents=make_documents_df(spark, [None, "é", *["123456789"] * 2000])
        ),
    )
    rows = to_indexed_pandas(assignments_df, "doc_id")
    assert rows[["size", "text_crc32"]].iloc[[0, 2]].to_numpy().tolist() == [
        [16, 0],
        [25, 0xCBF43926],
    ]
    assert rows["size"][1] == 18
    assert all(
        sorted(shard_rows.slot) == list(range(len(shard_rows)))
        for _, shard_rows in rows.groupby("shard")
    )
    assert set(rows.shard) == set(range(40)) and set(
        rows.grown_shard[rows.grown_shard != rows.shard]
    ) == {40}
    assert "Python" not in executed_plan(assignments_df)


def test_rejects_invalid_layouts(spark):
    for layout in (
        [],
        [Shard("a", "b", 0, weight=0)],
        [Shard("a", "b", 0), Shard("a", "c", 0)],
    ):
        with pytest.raises(ValueError, match="layout"):
            shard_for_key("doc_id", layout)


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, tmp_path):
    assigned_df = assign_shards(odd_docs, build_uniform_layout(2))
    assert collect_sorted_tuples(assigned_df.select("row.*")) == collect_sorted_tuples(
        odd_docs
    )
    assert assigned_df.select("shard", "slot").distinct().count() == odd_docs.count()
    write_shards(odd_docs, build_uniform_layout(2), f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_tuples(
        stored_df.select("doc_id", "shard")
    ) == collect_sorted_tuples(assigned_df.select("row.doc_id", "shard"))
    assert assign_shards(no_docs, build_uniform_layout(2)).count() == 0
