"""License detection by n-gram diagonal voting.

Each word n-gram of a document is joined to the template positions with the same n-gram. An exact copy of a
template puts all its hits on one diagonal (document position minus template position), and each inserted or
deleted word shifts the remaining hits to an adjacent one. Hits are therefore counted per diagonal, nearby
diagonals are merged, and candidate spans with enough votes are verified by word-level alignment with the template.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookalike.llm.corpus import document_key, to_keyed_rows, read_documents
from lookalike.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from lookalike.llm.texts import Words, shingles, split_batches, make_text_udf
from lookalike.sources.tables import materialize

_MATCH_FIELDS = {
    "template": pa.int32(),
    "label": pa.string(),
    "first_word": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "similarity": pa.float64(),
}
_SCAN_SCHEMA = (
    "n_words bigint, matches array<struct<"
    "template int, label string, first_word bigint, start bigint, end bigint, similarity double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    ngram_size: int = 3,
    max_broadcast: int = 500_000,
) -> DataFrame:
    """Return each document as a ``row`` struct with ``n_words`` and ``matches``, sorted by template and position.

    A match holds the ``template`` index and ``label``, the zero-based ``first_word``, ``start`` and ``end`` offsets
    in code points, and ``similarity``: twice the number of aligned words divided by the total words on both sides.
    Matches may overlap. Null text is treated as empty, duplicate rows are each scanned, and empty input returns
    no rows.

    Up to ``max_broadcast`` candidate spans are broadcast for verification; above that, a shuffle join is used.
    """
    template_words = Words.ascii_folded(
        pa.array([template.text for template in templates], pa.string())
    )
    if not templates or not template_words.count().all():
        raise ValueError("a scan needs templates, and every template needs a word")
    template_index = _build_template_index(templates, template_words, ngram_size)
    widths = sorted({min(ngram_size, int(size)) for size in template_words.count()})
    ngrams = docs.select(document_key(), "text").mapInArrow(
        partial(_hash_ngrams, widths), "key bigint, grams array<bigint>"
    )
    spans = materialize(
        _find_candidate_spans(
            ngrams, F.broadcast(docs.sparkSession.createDataFrame(template_index))
        )
    )
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_list(F.array("template", "first", "end")).alias("stretches")
    )
    if spans.count() <= max_broadcast:
        spans_by_doc = F.broadcast(spans_by_doc)
    verify_udf = make_text_udf(
        partial(_verify_candidates, templates=templates, wordings=template_words),
        _SCAN_SCHEMA,
    )
    docs_with_spans = to_keyed_rows(docs).join(spans_by_doc, "key", "left")
    return docs_with_spans.select(
        "row", verify_udf("row.text", "stretches").alias("scan")
    ).select("row", "scan.*")


def _build_template_index(
    templates: Sequence[Template], wordings: Words, ngram_size: int
) -> pa.Table:
    """Build a table with one row per template n-gram. A template shorter than ``ngram_size`` is a single n-gram."""
    rows, hashes = [], wordings.hashes()
    for template_id, (template, size) in enumerate(
        zip(templates, wordings.count().tolist(), strict=True)
    ):
        width = min(ngram_size, size)
        max_edit_rate = 1 - template.min_similarity
        ngrams = (
            shingles(hashes.take(np.array([template_id])), width)
            .values.view(np.int64)
            .tolist()
        )
        # An edited word invalidates every n-gram that contains it.
        min_votes = max(1, ceil(len(ngrams) - width * max_edit_rate * size))
        metadata = {
            "template": template_id,
            "size": size,
            "drift": ceil(2 * max_edit_rate * size),
            "needed": min_votes,
        }
        rows += [
            {"gram": ngram, "place": position, **metadata}
            for position, ngram in enumerate(ngrams)
        ]
    return pa.Table.from_pylist(rows)


def _hash_ngrams(
    widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes = Words.ascii_folded(batch["text"]).hashes()
        for width in widths:
            yield pa.record_batch(
                {"key": batch["key"], "grams": shingles(hashes, width).to_arrow()}
            )


def _find_candidate_spans(ngrams: DataFrame, template_index: DataFrame) -> DataFrame:
    """Return the word spans, from ``first`` to ``end``, where a document may match a template."""
    group_cols = ["key", "template", "size", "drift", "needed"]
    hits = ngrams.select("key", F.posexplode("grams").alias("word", "gram")).join(
        template_index, "gram"
    )
    diagonals = hits.groupBy(
        *group_cols, (F.col("word") - F.col("place")).alias("diagonal")
    )
    vote_counts = diagonals.agg(F.size(F.collect_set("place")).alias("votes"))
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    banded = vote_counts.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    merged = banded.groupBy(*group_cols, "band").agg(
        F.sum("votes").alias("votes"),
        F.min("diagonal").alias("lowest"),
        F.max("diagonal").alias("highest"),
    )
    span_exprs = "greatest(lowest - drift, 0) AS first", "highest + size + drift AS end"
    return merged.filter("votes >= needed").selectExpr("key", "template", *span_exprs)


def _verify_candidates(
    texts: pa.Array,
    stretches: pa.ListArray,
    templates: Sequence[Template],
    wordings: Words,
) -> pa.StructArray:
    words = Words.ascii_folded(texts)
    doc_tokens = words.lists()
    template_tokens = wordings.lists().to_pylist()
    matches = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(stretches.is_valid()).to_pylist():
        word_offsets = words.places(row)
        for template_id, start, end in sorted(stretches[row].as_py()):
            similarity, match_start, match_end = _align_template(
                template_tokens[template_id],
                doc_tokens[row].values[start:end].to_pylist(),
            )
            if similarity >= templates[template_id].min_similarity:
                char_span = (
                    word_offsets[start + match_start, 0],
                    word_offsets[start + match_end - 1, 1],
                )
                matches[row].append(
                    (
                        template_id,
                        templates[template_id].label,
                        start + match_start,
                        *char_span,
                        similarity,
                    )
                )
    columns = words.count(), pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))
    return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def _align_template(
    template_tokens: list[str], span_tokens: list[str]
) -> tuple[float, int, int]:
    """Return the similarity and the start and end word offsets of the subspan that best matches the template."""
    blocks = SequenceMatcher(
        None, template_tokens, span_tokens, autojunk=False
    ).get_matching_blocks()[:-1]
    best = (0.0, 0, 0)
    for i, first_block in enumerate(blocks):
        n_aligned = 0
        for last_block in blocks[i:]:
            n_aligned = n_aligned + last_block.size
            end = last_block.b + last_block.size
            best = max(
                best,
                (
                    2 * n_aligned / (len(template_tokens) + end - first_block.b),
                    first_block.b,
                    end,
                ),
            )
    return best


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes. ``score`` is the similarity of its best match.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the ``BASE_PHRASES`` matches.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )
