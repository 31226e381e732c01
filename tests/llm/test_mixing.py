"""Tests for per-source targets and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lookalike.llm.mixing import (
    weights_from_table,
    mix_documents,
    plan_mix,
    cyclic_weights,
    sample_to_targets,
    source_mix,
    compute_source_targets,
)
from tests.comparison import to_indexed_pandas, executed_plan, collect_sorted_tuples
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    """With a 1,500-word budget, B is capped at 20 first, then é at 400; the remaining 1,080 are split 1:3."""
    sizes_df = spark.createDataFrame(
        [("B", 10), ("a", 300), ("é", 200), (None, 490)], "source string, size bigint"
    )
    targets = compute_source_targets(sizes_df, cyclic_weights(), 1.5, 2)
    assert collect_sorted_tuples(targets) == [
        (None, 490, 810),
        ("B", 10, 20),
        ("a", 300, 270),
        ("é", 200, 400),
    ]


def test_unlisted_sources_get_zero_target_and_caps_can_leave_budget_unmet(spark):
    sizes_df = spark.createDataFrame(
        [("a", 100), ("b", 900), (None, 0)], "source string, size bigint"
    )
    weights = weights_from_table(
        spark.createDataFrame([("a", 1.0), (None, 5.0)], "source string, weight double")
    )
    assert collect_sorted_tuples(compute_source_targets(sizes_df, weights, 1.5, 2)) == [
        (None, 0, 0),
        ("a", 100, 200),
        ("b", 900, 0),
    ]


def test_full_epochs_are_allocated_first_and_totals_are_close_to_targets(
    spark, corpus_dir
):
    sources = ["hot", "hot", "hot", "b", "c", "d", None]
    rows = [
        (n, generate_text(n, n % 90) or None, None, sources[n % 7]) for n in range(700)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    result = to_indexed_pandas(source_mix(spark, corpus_dir(documents=docs)), "doc_id")
    assert result["size"].tolist() == [n % 90 for n in range(700)]
    by_source = result.groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(1.5 * result["size"].sum())
    for _, group in by_source:
        target = group.target.iloc[0]
        size = group["size"].sum()
        assert (group.source_size == size).all() and abs(
            group.taken.sum() - target
        ) <= group["size"].max() / 2
        assert set(group.copies) <= {target // size, min(target // size + 1, 2)}
    mixed = mix_documents(docs.repartition(5), cyclic_weights())
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        result.copies.to_dict()
    )
    assert "Window" not in executed_plan(mixed)


@pytest.mark.parametrize("total_share", [0.5, 1.5])
def test_budget_is_met_when_cutoff_falls_within_duplicate_rows(spark, total_share):
    rows = [(0, generate_text(0, 30), None, "a")] * 600 + [
        (n, generate_text(n, 30), None, "a") for n in range(1, 201)
    ]
    mixed = mix_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        cyclic_weights(),
        total_share=total_share,
    )
    copies = Counter(row.doc_id for row in mixed.collect())
    assert copies.total() == 800 * total_share and copies[0] % 600


def test_sampling_probabilities_follow_quality_weights(spark):
    """If a row with weight 1 is left unsampled with probability q, that probability is q ** 3 for weight 3."""
    quality_expr = "if(id % 2 = 0, 0.3D, 0.9D) AS quality"
    sizes_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "id AS key", "'a' AS source", "1 AS size", quality_expr
    )
    sample = sample_to_targets(
        sizes_df, cyclic_weights(), total_share=1 - (0.5 + 0.5**3) / 2
    )
    sampling_rates = collect_sorted_tuples(
        sample.groupBy(F.col("doc_id") % 2).agg(F.avg("copies"))
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx([0.5, 0.875], abs=0.01)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assert Counter(
        collect_sorted_tuples(mix_documents(odd_docs, cyclic_weights(), total_share=2))
    ) == Counter(collect_sorted_tuples(odd_docs) * 2)
    duplicates = spark.createDataFrame([(1, "a b", None, None)] * 10, DOCUMENTS_SCHEMA)
    assert mix_documents(duplicates, cyclic_weights()).count() == 15
    assert plan_mix(no_docs, cyclic_weights()).count() == 0
