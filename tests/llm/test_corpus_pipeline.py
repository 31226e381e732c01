"""End-to-end tests for the pipeline stages on a synthetic corpus."""

from collections import Counter

import corpus_pipeline
from lookalike.sources.tables import materialize
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import DOCUMENTS_SCHEMA, replace_random_words, generate_text

BENCHMARK_ITEM = generate_text(999, 30)


def benchmark(spark):
    return spark.createDataFrame([(0, BENCHMARK_ITEM)], "item_id bigint, text string")


def test_each_stage_removes_targeted_documents_and_keeps_clean_ones(spark, corpus_dir):
    languages = ["north", "south"]
    sources = ["a", "b", "b", None]
    clean_rows = [
        (n, generate_text(n, 200, languages[n % 2]), languages[n % 2], sources[n % 4])
        for n in range(80)
    ]
    bad_texts = [
        "12345 !!!",
        None,
        clean_rows[0][1],
        replace_random_words(clean_rows[2][1], 1, 0),
        f"{generate_text(500, 900)} {BENCHMARK_ITEM}",
    ]
    docs = spark.createDataFrame(
        clean_rows
        + [(100 + n, text, "north", "a") for n, text in enumerate(bad_texts)],
        DOCUMENTS_SCHEMA,
    )
    input_dir = corpus_dir(documents=docs, benchmark=benchmark(spark))
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    _, language_filtered, deduplicated, decontaminated, mixed, stored = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )
    assert language_filtered == Counter([*range(80), 102, 103, 104])
    assert deduplicated == Counter([*range(80), 104])
    assert decontaminated == Counter(range(80))
    assert mixed.total() == 120 and max(mixed.values()) == 2 and stored == mixed
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir)
    ) == collect_sorted_tuples(results[-1])


def test_pipeline_handles_edge_cases(spark, corpus_dir, odd_docs):
    result = corpus_pipeline.run(
        spark, corpus_dir(documents=odd_docs, benchmark=benchmark(spark))
    )
    assert {row.doc_id for row in result.collect()} == {None, 5, 6, 7, 8, 9, 50}


def test_pipeline_handles_empty_input(spark, corpus_dir, no_docs):
    assert (
        corpus_pipeline.run(
            spark, corpus_dir(documents=no_docs, benchmark=benchmark(spark).limit(0))
        ).count()
        == 0
    )
