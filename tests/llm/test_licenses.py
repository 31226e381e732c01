"""Tests for diagonal-voting license detection against a naive phrase search. Texts and edited notices are synthetic."""

import random
import re

import pytest

from lookalike.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from lookalike.llm.licenses import license_mentions, scan_licenses
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

MIT_NOTICE = next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit")


def reference_license_scan(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {phrase.label: phrase.text.split() for phrase in BASE_PHRASES}
    hits = [
        (i, label)
        for i in range(len(words))
        for label, tokens in phrases.items()
        if words[i : i + len(tokens)] == tokens
    ]
    first, last = (hits[0][0], hits[-1][0]) if hits else (None, None)
    return (
        len(words),
        len(hits),
        first,
        last,
        ",".join(sorted({label for _, label in hits})),
    )


def test_base_phrases_match_naive_search(spark, corpus_dir):
    rng = random.Random(0)
    fragments = [
        "CC ",
        "by",
        "-",
        "cc by ",
        "General Public ",
        "license\n",
        "all_rights ",
        "reserved.",
        "é",
        "K",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by " * 500,
        f"{generate_text(1, 200_000)} All rights reserved",
    ]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    result = license_mentions(
        spark, corpus_dir(documents=make_documents_df(spark, texts))
    )
    rows = collect_sorted_tuples(result)
    assert [row[1:6] for row in rows] == [
        reference_license_scan(text) for text in texts
    ]
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        for *_, base_labels, labels, score in rows
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_notices_match_despite_insertions_and_deletions(spark, max_broadcast):
    words = MIT_NOTICE.split()
    edited = " ".join(
        [
            *words[:6],
            "kindly",
            *words[6:13],
            "and",
            "gladly",
            *words[13:21],
            *words[22:],
        ]
    )
    reordered = " ".join([*words[6:12], *words[:6], *words[21:], *words[12:21]])
    texts = [
        f"é {generate_text(1, 40)} {notice} {generate_text(2, 40)}"
        for notice in (MIT_NOTICE, edited, reordered, " ".join(words[:14]))
    ]
    scanned = scan_licenses(
        make_documents_df(spark, texts), max_broadcast=max_broadcast
    )
    matches = (
        scanned.selectExpr("row.doc_id", "inline(matches)").orderBy("doc_id").collect()
    )
    assert [(match.doc_id, match.label, match.first_word) for match in matches] == [
        (0, "mit", 41),
        (1, "mit", 41),
    ]
    assert [texts[match.doc_id][match.start : match.end] for match in matches] == [
        MIT_NOTICE,
        edited,
    ]
    assert [match.similarity for match in matches] == [
        1,
        2 * (len(words) - 1) / (len(words) + len(edited.split())),
    ]


def test_license_names_extend_base_labels(spark, corpus_dir):
    texts = ["Licensed under CC BY-NC 4.0, or the MIT License.", "A license to drive."]
    result = license_mentions(
        spark, corpus_dir(documents=make_documents_df(spark, texts))
    )
    assert [row[5:] for row in collect_sorted_tuples(result)] == [
        ("cc-by", "cc-by,cc-by-nc,mit", 1),
        ("", "", 0),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scanned = scan_licenses(
        odd_docs,
        [Template("one word", "X"), Template("twice", generate_text(2, 80), 0.8)],
    )
    expected = [
        (*row, int(row[1] in ("x", generate_text(2, 80))))
        for row in collect_sorted_tuples(odd_docs)
    ]
    assert (
        collect_sorted_tuples(scanned.selectExpr("row.*", "size(matches)")) == expected
    )
    assert scan_licenses(no_docs).count() == 0
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(no_docs, [Template("empty", "...")])
