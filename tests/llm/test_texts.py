"""Tests for batched word splitting and shingling against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lookalike.llm.arrays import HashSet, chunk_by_size
from lookalike.llm.texts import Words, shingles
from tests.llm.samples import edge_case_text_strategy

text_batch_strategy = st.lists(edge_case_text_strategy, max_size=6)


@given(text_batch_strategy)
@settings(deadline=None)
def test_words_and_offsets_match_regex_reference(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    for i, text in enumerate(texts):
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        assert words.lists()[i].as_py() == [match[0] for match in matches]
        assert words.places(i).tolist() == [list(match.span()) for match in matches]


@given(text_batch_strategy, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_are_consistent_and_collision_free(texts, width):
    words = Words.between_spaces(pa.array(texts * 2, pa.string()))
    ngrams = [
        tuple(doc_words[i : i + width])
        for doc_words in words.lists().to_pylist()
        for i in range(len(doc_words) - width + 1)
    ]
    hashes = shingles(words.hashes(), width).values.tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" * size for size in range(1, 42)]
    assert len(set(Words.between_spaces(pa.array(variants)).hashes().values)) == len(
        variants
    )


def test_normalisation_lowercases_strips_punctuation_and_preserves_offsets():
    words = Words.folded(pa.array(["«İÉ» don’t—x2。Ж"]))
    assert words.lists().to_pylist() == [["ié", "don", "t", "x2", "ж"]]
    assert words.places(0).tolist() == [[1, 3], [5, 8], [9, 10], [11, 13], [14, 15]]


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunks_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) <= limit for chunk in chunks)


@given(st.lists(st.integers(-300, 300)), st.lists(st.integers(-300, 300)))
def test_hash_set_membership_matches_python_reference(members, values):
    is_member = HashSet(np.array(members, np.int64)).contains(
        np.array(values, np.int64)
    )
    assert is_member.tolist() == [value in members for value in values]
