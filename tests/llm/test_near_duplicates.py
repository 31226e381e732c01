"""Tests for weighted MinHash and near-duplicate clustering against a brute-force reference. All texts are synthetic."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lookalike.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    near_duplicate_classes,
)
from lookalike.llm.tfidf import CountingSettings
from lookalike.llm.weighted_minhash import WeightedSampler
from tests.comparison import to_indexed_pandas, collect_sorted_tuples
from tests.llm.samples import make_documents_df, replace_random_words, generate_text


def reference_cluster_ids(texts: list[str]) -> list[int]:
    """Return the lowest index in each text's connected component, computed by comparing all pairs."""
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    vectors = [
        Counter({shingle: n * idf[shingle] for shingle, n in counts.items()})
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = (vectors[a] & vectors[b]).total()
        total_weight = vectors[a].total() + vectors[b].total()
        n_shingles = shingle_counts[a].total() + shingle_counts[b].total()
        n_differing = n_shingles - 2 * (shingle_counts[a] & shingle_counts[b]).total()
        if overlap >= 0.8 * (
            overlap
            + min(total_weight - 2 * overlap, n_differing * total_weight / n_shingles)
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate_texts() -> list[str]:
    texts = [generate_text(seed, 60) for seed in range(30)] + [
        "Too short.",
        "too short",
        "Also short",
    ]
    for seed in range(100, 104):
        base = generate_text(seed, 200)
        texts += [
            base,
            base.upper(),
            f"{base} {base}",
            *(replace_random_words(base, n % 5 + 1, seed * 100 + n) for n in range(15)),
        ]
    edit_chain = [generate_text(200, 150)]
    for step in range(40):
        edit_chain.append(
            replace_random_words(edit_chain[-1], 1 + (step % 9 == 8), step)
        )
    return texts + edit_chain


@pytest.mark.parametrize("spread", [0.1, 1, 3])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    sampler = WeightedSampler(bands=400, rows=5, seed=1)
    features = rng.integers(-(2**63), 2**63, size=1200)
    a = rng.uniform(1, 10, size=1200)
    b = a * np.exp(rng.normal(0, spread, size=1200) / 2)
    collision_rate = (
        sampler.samples(features, a) == sampler.samples(features[:99:-1], b[:99:-1])
    ).mean()
    b[:100] = 0
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04
    )


@pytest.mark.parametrize(
    "settings",
    [
        DuplicateSettings(),
        DuplicateSettings(
            shingles_per_tile=500, counting=CountingSettings(2_000, scout_one_in=2)
        ),
    ],
    ids=["default", "finely divided"],
)
def test_clusters_match_brute_force(spark, settings):
    texts = make_near_duplicate_texts()
    expected = reference_cluster_ids(texts)
    result = to_indexed_pandas(
        cluster_near_duplicates(make_documents_df(spark, texts), settings), "doc_id"
    )
    assert result.class_id.tolist() == expected
    assert result.class_size.tolist() == [
        expected.count(cluster_id) for cluster_id in expected
    ]
    assert result.index[result.kept].tolist() == sorted(set(expected))


def test_clusters_large_duplicate_groups_but_not_shared_boilerplate(spark, corpus_dir):
    base = generate_text(1, 900)
    boilerplate = generate_text(2, 180)
    near_duplicates = [replace_random_words(base, 1, seed) for seed in range(300)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, 20)}" for seed in range(10, 610)
    ]
    texts = [base, *near_duplicates, *[generate_text(3, 40)] * 500, *boilerplate_texts]
    result = to_indexed_pandas(
        near_duplicate_classes(
            spark, corpus_dir(documents=make_documents_df(spark, texts))
        ),
        "doc_id",
    )
    assert result.class_size.tolist() == [301] * 301 + [500] * 500 + [1] * 600


def test_detects_near_duplicates_regardless_of_cluster_size(spark):
    rare = generate_text(1, 300)
    frequent = generate_text(2, 300)
    texts = [
        rare,
        replace_random_words(rare, 5, 0),
        frequent,
        *(replace_random_words(frequent, 5, seed) for seed in range(1, 200)),
    ]
    texts += [generate_text(seed, 30) for seed in range(10, 310)]
    result = to_indexed_pandas(
        cluster_near_duplicates(make_documents_df(spark, texts)), "doc_id"
    )
    assert result.class_size.tolist() == [2] * 2 + [200] * 200 + [1] * 300


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows_with_words = {
        row for row in collect_sorted_tuples(odd_docs) if re.search(r"\w", row[1] or "")
    }
    first_row_without_words = {
        row for row in collect_sorted_tuples(odd_docs) if row[0] == 0
    }
    assert Counter(collect_sorted_tuples(drop_near_duplicates(odd_docs))) == Counter(
        rows_with_words | first_row_without_words
    )
    assert drop_near_duplicates(no_docs).count() == 0
