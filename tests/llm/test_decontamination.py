"""Tests for containment search against a brute-force reference. All benchmark items and documents are synthetic."""

import re
from collections import Counter

import pytest

from lookalike.llm.decontamination import (
    SearchSettings,
    benchmark_leaks,
    decontaminate,
    find_leaks,
)
from tests.comparison import executed_plan, collect_sorted_tuples
from tests.llm.samples import make_documents_df, replace_random_words, generate_text

BENCHMARK_ITEMS = [
    generate_text(1000 + size, size) for size in (5, 6, 9, 14, 20, 35, 36, 70, 150, 600)
]


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def shingle_set(text: str) -> set:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def scatter_shingles(item: str) -> str:
    """Return a text containing all of an item's shingles, separated by long runs of filler words."""
    return " ".join(
        f"{' '.join(shingle)} {generate_text(n, 70)}"
        for n, shingle in enumerate(sorted(shingle_set(item)))
    )


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(min_containment=0.3, index_bytes=1200)],
)
def test_search_matches_brute_force(spark, settings):
    texts = [generate_text(seed, 300) for seed in range(20)] + [
        "\n".join(BENCHMARK_ITEMS)
    ]
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        variants = [
            item,
            item.upper().replace(" ", " —\n"),
            item[: len(item) // 2],
            scatter_shingles(item),
        ]
        variants += [
            replace_random_words(item, n_edits, item_id) for n_edits in (1, 2, 4)
        ]
        texts += [
            f"{generate_text(item_id, 5_000)} {variant} {generate_text(item_id + 50, 37)}"
            for variant in variants
        ]
    expected, benchmark_shingles = [], [shingle_set(item) for item in BENCHMARK_ITEMS]
    for doc_id, doc_shingles in enumerate(map(shingle_set, texts)):
        containments = (
            len(item_shingles & doc_shingles) / len(item_shingles)
            for item_shingles in benchmark_shingles
        )
        expected += [
            (doc_id, item_id, containment)
            for item_id, containment in enumerate(containments)
            if containment >= settings.min_containment
        ]
    leaks = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        settings,
    )
    assert (
        collect_sorted_tuples(leaks.selectExpr("row.doc_id", "inline(leaks)"))
        == expected
    )
    assert any(containment < 1 for *_, containment in expected)


def test_classifies_every_document_without_a_shuffle(spark, corpus_dir):
    texts = [
        generate_text(1, 50),
        f"{generate_text(2, 250_000)} {BENCHMARK_ITEMS[3]}",
        None,
    ]
    result = benchmark_leaks(
        spark,
        corpus_dir(
            documents=make_documents_df(spark, texts),
            benchmark=make_benchmark_df(spark, BENCHMARK_ITEMS),
        ),
    )
    assert collect_sorted_tuples(result) == [
        (0, False, 0, []),
        (1, True, 1, [3]),
        (2, False, 0, []),
    ]
    assert "Exchange" not in executed_plan(result)


def test_multi_index_search_finds_same_leaks_without_persisting_text(spark, odd_docs):
    items = make_benchmark_df(
        spark,
        [*BENCHMARK_ITEMS[:6], None, generate_text(2, 80)[:150], generate_text(4, 80)],
    )
    multi_pass_leaks = find_leaks(odd_docs, items, SearchSettings(index_bytes=700))
    assert Counter(map(repr, multi_pass_leaks.collect())) == Counter(
        map(repr, find_leaks(odd_docs, items).collect())
    )
    persisted = spark.read.parquet(*multi_pass_leaks.inputFiles())
    assert (persisted.columns, persisted.count()) == (["key", "leak"], 3)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = make_benchmark_df(spark, [None, "", "x", generate_text(2, 80)[:150]])
    clean_rows = [
        row for row in collect_sorted_tuples(odd_docs) if row[1] != generate_text(2, 80)
    ]
    assert (
        collect_sorted_tuples(decontaminate(odd_docs, items.union(items))) == clean_rows
    )
    assert collect_sorted_tuples(
        decontaminate(odd_docs, make_benchmark_df(spark, []))
    ) == collect_sorted_tuples(odd_docs)
    assert decontaminate(no_docs, items).count() == 0
