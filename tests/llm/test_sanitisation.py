"""Tests for detecting and redacting PII and disclosing terms. All names, addresses and numbers are synthetic."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lookalike.functions.columns import map_lookup
from lookalike.llm.personal_data import DETECTORS, build_term_detector
from lookalike.llm.sanitisation import PrivacySettings, personal_data_spans, sanitise
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import make_documents_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- (é",
    "b.c",
    "0",
    "1.2",
    "256",
    "0255.",
    "4111111111111111",
    "+1 555 010 0199",
    "x@y.z",
    ".1.1.1",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return (
            max(map(int, value.split("."))) <= 255
            if kind == "ip"
            else kind == "email" or 9 <= len(digits) <= 15
        )

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def sanitise_and_collect(spark, texts, **options) -> list[str]:
    result_df = sanitise(make_documents_df(spark, texts), PrivacySettings(**options))
    return [
        text
        for _, text in collect_sorted_tuples(
            result_df.select("row.doc_id", "sanitised")
        )
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1500, deadline=None)
def test_detectors_prefiltered_by_hint_match_reference_patterns(text):
    candidate_detectors = (
        detector for detector in DETECTORS if re.search(detector.hint, text)
    )
    assert [
        span for detector in candidate_detectors for span in detector.spans(text)
    ] == reference_pii_spans(text)


@pytest.mark.parametrize("run", ["a", "1", "1.", "+1 ", "a@"])
def test_detectors_take_linear_time_on_repetitive_input(run):
    start_time = time.process_time()
    for detector in DETECTORS:
        list(detector.spans(run * 100_000 + ".1.1.1 @"))
    assert time.process_time() - start_time < 3


def test_spans_are_listed_by_kind_with_code_point_offsets(spark, corpus_dir):
    texts = [
        "😀 +1 (555) 010-0199, 10.0.0.256 or 10.0.0.1; é@x zoe@example.org 4111-1111-1111-1111",
        None,
        "clean",
    ]
    serialised_spans = [
        ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_pii_spans(text or "")
        )
        for text in texts
    ]
    expected = [
        (doc_id, *[int(doc_id == 0)] * 4, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in enumerate(serialised_spans)
    ]
    assert (
        collect_sorted_tuples(
            personal_data_spans(
                spark, corpus_dir(documents=make_documents_df(spark, texts))
            )
        )
        == expected
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    sensitive_texts = [
        f"Zorvath, {role} from Quellby: ZV@example.org"
        for role in ("baker", "singer", "pilot", "nurse")
    ]
    background_texts = ["A baker, a singer, a pilot and a nurse from Metropolis."] * 60
    texts = [
        *sensitive_texts,
        "Brindlewick once met one@example.org",
        *background_texts,
    ]
    generalisations = {
        "quellby": "[TOWN]",
        "metropolis": "[TOWN]",
        "zorvath": "[RARE SURNAME]",
    }
    actual = sanitise_and_collect(
        spark, texts, generalise=lambda term: map_lookup(term, generalisations)
    )
    assert actual[0] == "[REMOVED], baker from [TOWN]: [EMAIL]"
    assert actual[4:] == ["Brindlewick once met [EMAIL]", *background_texts]


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    """An entity in 4 of 256 documents carries 6 bits. A term in 8 documents discloses 5 bits; a term in 16 discloses 4."""
    texts = ["ab cd 10.0.0.1"] * 4 + ["ab cd"] * 4 + ["cd"] * 8 + [""] * 240
    assert sanitise_and_collect(spark, texts, max_disclosure=0.84)[0] == "ab cd [IP]"
    assert sanitise_and_collect(spark, texts, max_disclosure=0.83)[3:5] == [
        "[REMOVED] cd [IP]",
        "[REMOVED] cd",
    ]
    assert sanitise_and_collect(spark, texts, max_disclosure=0.83, everywhere=False)[
        3:5
    ] == ["[REMOVED] cd [IP]", "ab cd"]
    assert (
        sanitise_and_collect(spark, texts, max_disclosure=0.66, everywhere=True)[8]
        == "[REMOVED]"
    )


def test_disclosing_term_is_reported_in_documents_without_its_entity(spark, corpus_dir):
    # The surname and email address are synthetic.
    texts = (
        ["Zorvath: zv@example.org"] * 5
        + ["Olé, ask Zorvath"]
        + ["olé, ask nobody"] * 200
    )
    spans_df = personal_data_spans(
        spark, corpus_dir(documents=make_documents_df(spark, texts))
    ).filter("spans <> ''")
    expected = [(doc_id, 1, "email:9:23,term:0:7") for doc_id in range(5)] + [
        (5, 0, "term:9:16")
    ]
    assert (
        collect_sorted_tuples(spans_df.select("doc_id", "n_email", "spans")) == expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000])
def test_disclosing_terms_are_removed_from_all_documents_via_broadcast_or_join(
    spark, max_broadcast_bytes
):
    # The surname and email address are synthetic.
    docs_df = make_documents_df(
        spark,
        ["Zorvath: zv@example.org"] * 5 + ["ask ZORVATH", None] + ["ask nobody"] * 200,
    )
    result_df = sanitise(
        docs_df.union(docs_df), max_broadcast_bytes=max_broadcast_bytes
    )
    expected = ["[REMOVED]: [EMAIL]"] * 5 + ["ask [REMOVED]", ""] + ["ask nobody"] * 200
    assert collect_sorted_tuples(result_df.select("row.doc_id", "sanitised")) == sorted(
        list(enumerate(expected)) * 2
    )


def test_handles_custom_detectors_and_overlapping_spans(spark):
    texts = (
        ["Has Grey Fever, takes zintrol."] * 3
        + ["has zinc, takes tea"] * 40
        + ["+4222222222222@example.org!"]
    )
    actual = sanitise_and_collect(
        spark, texts, detectors=[*DETECTORS, build_term_detector(["grey fever"])]
    )
    assert (actual[0], actual[-1]) == ("Has [PROTECTED], takes zin*.", "[EMAIL]!")


@pytest.mark.parametrize("everywhere", [False, True])
def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, everywhere):
    result_df = sanitise(odd_docs, PrivacySettings(everywhere=everywhere))
    assert collect_sorted_tuples(result_df.select("row.*", "sanitised")) == [
        (*row, row[1] or "") for row in collect_sorted_tuples(odd_docs)
    ]
    assert sanitise(no_docs, PrivacySettings(everywhere=everywhere)).count() == 0
