"""Redaction of PII and of terms that could re-identify it (C-sanitisation; Sanchez and Batet, 2016).

An entity c mentioned in a fraction p(c) of the documents has information content IC(c) = -log p(c). Observing
a term t reveals PMI(c; t) = log p(c | t) - log p(c) of it, estimated from co-occurrence in the corpus. The
term's disclosure is the ratio PMI / IC; at 1 the term uniquely identifies the entity.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.arrays import Lists, find_run_offsets
from lookalike.llm.corpus import to_keyed_rows, read_documents
from lookalike.llm.personal_data import DETECTORS, Detector
from lookalike.llm.texts import Words, split_batches, make_text_udf
from lookalike.operators.joins import skew_join
from lookalike.sources.tables import drop_materialized, materialize

TERM, REMOVED = "term", "[REMOVED]"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "value": pa.string(),
}
_SPANS_TYPE = "array<struct<kind string, start int, end int, value string>>"
_REWRITE_SCHEMA = f"spans {_SPANS_TYPE}, sanitised string"


def stem(term: Column) -> Column:
    """Generalise a term to its first three characters plus ``*``, or to null if it has three or fewer."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


class PrivacySettings(NamedTuple):
    """Configuration for entity detection and disclosure thresholds.

    A term is risky if it discloses at least ``max_disclosure`` of an entity and co-occurs with it in at least
    ``min_support`` documents, which filters out chance co-occurrences. ``generalise`` maps a term to a broader
    term or to null, for example by taxonomy lookup. If ``everywhere`` is true, risky terms are replaced in all
    documents; otherwise documents with no entities are left unchanged.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_support: int = 3
    generalise: Callable[[Column], Column] = stem
    everywhere: bool = True


def sanitise(
    docs: DataFrame,
    settings: PrivacySettings = PrivacySettings(),
    *,
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its redacted ``spans`` and its ``sanitised`` text.

    Spans are ordered by kind (detector order, with ``term`` last) and then by start; ``value`` holds the
    replacement. Entities are replaced with a placeholder for their kind. A risky term is generalised if the
    broader term is frequent enough to stay below the disclosure threshold, and removed otherwise. Null text is
    treated as empty, duplicate rows are counted and returned individually, and empty input returns no rows.

    The table of risky terms is broadcast if it fits in ``max_broadcast_bytes``; otherwise a shuffle join is used.
    """
    detect_udf = make_text_udf(
        partial(_detect_entities, detectors=settings.detectors), _SPANS_TYPE
    )
    annotated_df = to_keyed_rows(docs).withColumn("entities", detect_udf("row.text"))
    distinct_terms = make_text_udf(_extract_distinct_terms, "array<string>")(
        "row.text", "entities"
    )
    detected_df = materialize(annotated_df.filter(F.size("entities") > 0))
    flagged_df = materialize(detected_df.withColumn("terms", distinct_terms))
    drop_materialized(detected_df)
    terms_df = flagged_df.select("key", "terms").dropDuplicates(["key"])
    risky_df = materialize(_find_risky_terms(docs, flagged_df, terms_df, settings))

    in_scope_df = annotated_df if settings.everywhere else flagged_df
    n_bytes = (
        risky_df.agg(
            F.sum(F.octet_length("term") + F.octet_length("replacement") + 8)
        ).first()[0]
        or 0
    )
    if n_bytes <= max_broadcast_bytes:
        kernel = partial(
            _detect_and_rewrite, detectors=settings.detectors, risky=risky_df.toArrow()
        )
        rewritten_df = in_scope_df.select(
            "row", make_text_udf(kernel, _REWRITE_SCHEMA)("row.text").alias("new")
        )
    else:
        matched_df = skew_join(
            in_scope_df.select("key", F.explode(distinct_terms).alias("term")),
            risky_df,
            "term",
        )
        changes_df = materialize(
            matched_df.groupBy("key").agg(
                F.collect_set(F.struct(*risky_df.columns)).alias("changes")
            )
        )
        rewrite_col = make_text_udf(_rewrite_joined, _REWRITE_SCHEMA)(
            "row.text", "entities", "changes"
        )
        rewritten_df = skew_join(in_scope_df, changes_df, "key", "left").select(
            "row", rewrite_col.alias("new")
        )

    original_text = F.coalesce("row.text", F.lit(""))
    result_df = rewritten_df.select(
        "row",
        "new.spans",
        F.coalesce("new.sanitised", original_text).alias("sanitised"),
    )
    if settings.everywhere:
        return result_df
    return result_df.union(
        annotated_df.filter(F.size("entities") == 0).select(
            "row", F.array().cast(_SPANS_TYPE), original_text
        )
    )


def _find_risky_terms(
    docs: DataFrame,
    flagged_df: DataFrame,
    terms_df: DataFrame,
    settings: PrivacySettings,
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold for any entity, with its ``replacement``."""
    count_terms = partial(_count_terms, detectors=settings.detectors)
    partial_counts_df = docs.select("text").mapInArrow(
        count_terms, "term string, n bigint"
    )
    doc_freq_df = materialize(
        partial_counts_df.groupBy("term").agg(F.sum("n").alias("n_term"))
    )
    n_documents = F.lit(docs.count())

    mentions_df = flagged_df.selectExpr(
        "key",
        "explode(array_distinct(transform(entities, e -> xxhash64(e.kind, e.value))))",
    )
    mentions_df = mentions_df.toDF("key", "entity")
    doc_set_checksum = F.sum(F.col("key").cast("decimal(20)")).alias("roster")
    entities_df = mentions_df.groupBy("entity").agg(
        F.count("key").alias("n_entity"), doc_set_checksum
    )
    # Deduplicate entities that occur in exactly the same documents (e.g. a copied mailing list): their statistics match.
    supported_df = entities_df.filter(F.col("n_entity") >= settings.min_support)
    deduplicated_df = (
        supported_df.groupBy("roster", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("roster")
    )
    cooccurrence_df = (
        skew_join(skew_join(mentions_df, deduplicated_df, "entity"), terms_df, "key")
        .select("entity", "n_entity", F.explode("terms").alias("term"))
        .groupBy("entity", "n_entity", "term")
        .agg(F.count("term").alias("n_both"))
        .filter(F.col("n_both") >= settings.min_support)
    )

    info_content = F.log(n_documents / F.col("n_entity"))
    pmi = info_content + F.log(F.col("n_both") / F.col("n_term"))
    pmi_threshold = settings.max_disclosure * info_content
    disclosing_df = skew_join(cooccurrence_df, doc_freq_df, "term").filter(
        (info_content > 0) & (pmi >= pmi_threshold)
    )
    broader_term = settings.generalise(F.col("term")).alias("broader")
    risky_df = (
        disclosing_df.groupBy("term")
        .agg(F.min(pmi_threshold).alias("allowed"))
        .select("*", broader_term)
    )
    # A broader term is at least as frequent as any term it covers, and its PMI is bounded by its own information content.
    broader_freq_df = doc_freq_df.groupBy(broader_term).agg(
        F.max("n_term").alias("n_broader")
    )
    can_generalise = F.log(n_documents / F.col("n_broader")) < F.col("allowed")
    replacement = (
        F.when(can_generalise, F.col("broader")).otherwise(REMOVED).alias("replacement")
    )
    return skew_join(risky_df, broader_freq_df, "broader", "left").select(
        "term", replacement
    )


def _detect_entities(texts: pa.Array, detectors: Sequence[Detector]) -> pa.ListArray:
    """Return the entity spans of each text, with the entity's normalised form as the value."""
    spans_by_row = [[] for _ in range(len(texts))]
    for detector in detectors:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).to_pylist():
            text = texts[row].as_py()
            spans_by_row[row] += [
                (*span, detector.spelling(text[span.start : span.end]))
                for span in detector.spans(text)
            ]
    return pa.array(spans_by_row, pa.list_(pa.struct(_SPAN_FIELDS)))


def _replace(
    text: str, spans: list[dict], get_replacement: Callable[[dict, int], str]
) -> str:
    """Replace each span in the text. ``get_replacement`` receives the span and its length excluding earlier overlaps."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["end"] > cursor:
            parts += [
                text[cursor : span["start"]],
                get_replacement(span, span["end"] - max(cursor, span["start"])),
            ]
            cursor = span["end"]
    return "".join([*parts, text[cursor:]])


def _extract_non_entity_words(texts: pa.Array, entities: pa.ListArray) -> Words:
    """Tokenise the texts with entity spans masked out, preserving character offsets."""
    has_entities = pc.greater(pc.list_value_length(entities), 0)
    texts_with_spans = zip(
        texts.filter(has_entities).to_pylist(),
        entities.filter(has_entities).to_pylist(),
        strict=True,
    )
    masked_texts = [
        _replace(text, spans, lambda _, length: " " * length)
        for text, spans in texts_with_spans
    ]
    return Words.folded(
        pc.replace_with_mask(texts, has_entities, pa.array(masked_texts, texts.type))
    )


def _encode_distinct_words(words: Words) -> tuple[Lists, pa.Array]:
    """Dictionary-encode the words, returning the distinct codes of each text and the dictionary."""
    encoded = words.strings().dictionary_encode()
    codes = Lists(np.asarray(encoded.indices), words.bounds)
    pairs = np.sort(codes.owners() << 32 | codes.values)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return (
        Lists(
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs >> 32, np.arange(len(words.bounds))),
        ),
        encoded.dictionary,
    )


def _extract_distinct_terms(texts: pa.Array, entities: pa.ListArray) -> pa.ListArray:
    codes, terms = _encode_distinct_words(_extract_non_entity_words(texts, entities))
    return pa.ListArray.from_arrays(
        pa.array(codes.bounds, pa.int32()), terms.take(codes.values)
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], detectors: Sequence[Detector]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        codes, terms = _encode_distinct_words(
            _extract_non_entity_words(
                batch["text"], _detect_entities(batch["text"], detectors)
            )
        )
        yield pa.record_batch({"term": terms, "n": np.bincount(codes.values)})


def _detect_and_rewrite(
    texts: pa.Array, detectors: Sequence[Detector], risky: pa.Table
) -> pa.StructArray:
    return _rewrite(texts, _detect_entities(texts, detectors), risky)


def _rewrite_joined(
    texts: pa.Array, entities: pa.ListArray, changes: pa.ListArray
) -> pa.StructArray:
    return _rewrite(texts, entities, pa.Table.from_struct_array(changes.flatten()))


def _rewrite(
    texts: pa.Array, entities: pa.ListArray, risky: pa.Table
) -> pa.StructArray:
    """Return each row's spans and sanitised text. Rows without spans get null text, to avoid sending it back to the JVM."""
    words = _extract_non_entity_words(texts, entities)
    replacements = risky["replacement"]
    term_indices = Lists(
        np.asarray(pc.index_in(words.strings(), risky["term"]).fill_null(-1)),
        words.bounds,
    )
    spans_by_row = [[]] * len(texts)
    sanitised = [None] * len(texts)
    for row in np.flatnonzero(
        words.count(term_indices.values >= 0)
        + np.asarray(pc.list_value_length(entities))
    ):
        spans = [
            span | {"value": f"[{span['kind'].upper()}]"}
            for span in entities[row].as_py()
        ]
        indices = term_indices.at(row)
        for term_idx, (start, end) in zip(
            indices[indices >= 0].tolist(),
            words.places(row)[indices >= 0].tolist(),
            strict=True,
        ):
            spans.append(
                {
                    "kind": TERM,
                    "start": start,
                    "end": end,
                    "value": replacements[term_idx].as_py(),
                }
            )
        spans_by_row[row], sanitised[row] = spans, _replace(
            texts[row].as_py(), spans, lambda span, _: span["value"]
        )
    columns = pa.array(spans_by_row, pa.list_(pa.struct(_SPAN_FIELDS))), pa.array(
        sanitised, pa.string()
    )
    return pa.StructArray.from_arrays(columns, ["spans", "sanitised"])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII and risky-term spans of each document, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover only entity spans, which do not depend on the rest of the corpus.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
