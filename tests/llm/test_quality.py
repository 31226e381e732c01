"""Tests for quality signals and the label model. Both the clean and the junk texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lookalike.llm.quality import (
    BAD,
    GOOD,
    RULES,
    Rule,
    fit_label_model,
    filter_by_quality,
    quality_verdicts,
    score_quality,
)
from tests.comparison import to_indexed_pandas, executed_plan, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def reference_quality_counts(text: str | None) -> list:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line for line in (text or "").split("\n") if line.strip("\x20\t\x0b\x0c\r")
    ]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * num_repeated > len(words)
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    ]


def junk(seed: int) -> str:
    words = generate_text(seed, 120).split()
    variants = (
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        f"{words[1]} " * 90,
    )
    return variants[seed % len(variants)]


def test_counts_match_python_reference(spark, corpus_dir):
    rng = random.Random(0)
    fragments = ["a", "b#", "é😀", " ", " ", " ", "\n", "\r\n", "\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *("".join(rng.choices(fragments, k=3 * size)) for size in range(150)),
    ]
    actual = to_indexed_pandas(
        quality_verdicts(spark, corpus_dir(documents=make_documents_df(spark, texts))),
        "doc_id",
    )
    assert actual.loc[:, "n_words":"base_failed"].to_numpy().tolist() == [
        reference_quality_counts(text) for text in texts
    ]
    assert not (actual.base_failed & actual.kept).any()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.55])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.5, 0.5])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (rng.random((20_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(
        list(zip(votes.tolist(), is_good[:, 0].tolist(), strict=True)),
        ["votes", "good"],
    )
    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.04)
    model_accuracy = votes_df.where(
        (model.probability(F.col("votes")) >= 0.5) == F.col("good")
    ).count() / len(votes)
    baseline_accuracy = ((votes != BAD).all(axis=1) == is_good[:, 0]).mean()
    assert model_accuracy > 0.88 > 0.65 > baseline_accuracy


def test_scoring_rejects_junk_and_downweights_uninformative_rule(spark):
    texts = [
        *(generate_text(seed, 80 + seed) for seed in range(200)),
        *map(junk, range(40)),
    ]
    uninformative_rule = Rule("even_length", "n_words % 2", (0, 0), (0, 0))
    scored_df, model = score_quality(
        make_documents_df(spark, texts), rules=[*RULES, uninformative_rule]
    )
    assert (to_indexed_pandas(scored_df, "doc_id").quality >= 0.5).tolist() == [
        True
    ] * 200 + [False] * 40
    assert model.accuracy_on_good[-1] < 0.6 < 0.9 < model.accuracy_on_good[:-1].min()


def test_filter_returns_good_rows_unchanged_without_shuffle(spark):
    texts = [
        *(generate_text(seed, 80 + seed) for seed in range(100)),
        *map(junk, range(20)),
        None,
        " ",
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    filtered_df = filter_by_quality(docs_df)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(docs_df)[:100]
    plan = executed_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_verdicts_match_held_out_labels(spark, sample_dir):
    verdicts = (
        quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .toPandas()
    )
    labelled = verdicts.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    assert (labelled.kept == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.95


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scored_df, model = score_quality(odd_docs)
    rows = scored_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(
        row.quality == pytest.approx(model.good_share)
        for row in rows
        if row.n_words < 20
    )
    assert score_quality(no_docs)[0].count() == 0
    assert filter_by_quality(no_docs).count() == 0
