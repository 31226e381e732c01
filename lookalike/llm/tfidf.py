"""Corpus-wide TF-IDF weights of word shingles, in a compact form for document comparison.

Most shingles occur in a single document. They cannot contribute to any overlap, so a document is represented
losslessly by the number of such shingles and by its shared shingles. Every shingle is shuffled once, in packed
postings, to be counted, and only the shared ones are shuffled back. The texts are not shuffled.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lookalike.llm.arrays import HashSet, Lists, sizes_to_offsets, find_run_offsets
from lookalike.llm.texts import (
    SMALL_ARROW_BATCHES,
    Words,
    shingles,
    split_batches,
    utf8_bytes,
)
from lookalike.session import session_settings
from lookalike.sources.tables import collect_bounded, materialize

# Sentinel shingle added to every document, with the document's length as its count.
_UBIQUITOUS_SHINGLE = 0
# Padding value for texts shorter than one shingle.
_EMPTY_SHINGLE = 1
# Placeholder frequency for hot shingles, whose postings are spread across all buckets and counted afterwards.
_UNCOUNTED = 0
# Rough estimate, used only to choose the number of buckets.
_BYTES_PER_WORD = 6
_MAX_COMMON_SHINGLES = 1_000_000
# A shingle's bucket is derived from its full 64-bit hash. After that, the hash only has to be unique among the
# million or so shingles in the bucket, and later within one document, so 48 bits are enough.
_POSTING_BYTES = {"keys": 8, "shingles": 6, "counts": 4, "frequencies": 5}
_SHORT_HASH_MASK = (1 << 8 * _POSTING_BYTES["shingles"]) - 1
_POSTING_SCHEMA = "bucket int, keys binary, shingles binary, counts binary"
_DOCUMENT_SCHEMA = (
    "key bigint, n_shingles bigint, n_private bigint, "
    "shingles array<bigint>, counts array<bigint>, frequencies array<bigint>"
)


class CountingSettings(NamedTuple):
    """Bucket size and hot-shingle sampling settings. Both affect only the partitioning, not the counts."""

    shingles_per_bucket: int = 1_000_000
    scout_one_in: int = 100


class IdfWeighting(NamedTuple):
    """Corpus size and the document frequencies of the hot (most common) shingles, sorted by shingle."""

    n_documents: int
    common: np.ndarray
    frequencies: np.ndarray

    def idf(self, frequency: np.ndarray | int) -> np.ndarray:
        """Return the smoothed inverse document frequency, which is at least 1."""
        return 1 + np.log((1 + self.n_documents) / (1 + frequency))

    def weights(self, documents: pa.RecordBatch) -> Lists:
        """Return the TF-IDF weights of the shared shingles in a batch from ``compute_shingle_frequencies``."""
        hashes, counts, frequencies = (
            Lists.from_arrow(documents[name])
            for name in ("shingles", "counts", "frequencies")
        )
        doc_freqs = frequencies.values.copy()
        is_hot = doc_freqs == _UNCOUNTED
        doc_freqs[is_hot] = self.frequencies[
            np.searchsorted(self.common, hashes.values[is_hot])
        ]
        return Lists(counts.values * self.idf(doc_freqs), hashes.bounds)


def compute_shingle_frequencies(
    texts: DataFrame, width: int, settings: CountingSettings = CountingSettings()
) -> tuple[DataFrame, IdfWeighting]:
    """Return per-document shingle statistics and the IDF weighting for a DataFrame of ``key`` and ``text``.

    ``n_shingles`` counts a document's shingles, including repeats, and ``n_private`` those found in no other
    document. The rest are listed in ascending order in ``shingles``, with their ``counts``. A text that is empty
    or has fewer than ``width`` words yields one shingle. Rows with the same key must be identical and are
    deduplicated.
    """
    n_bytes = (
        texts.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_WORD)
        ).first()[0]
        or 0
    )
    buckets = 1 + n_bytes // (_BYTES_PER_WORD * settings.shingles_per_bucket)
    hot_shingles = _detect_hot_shingles(
        texts.filter(F.col("key") % settings.scout_one_in == 0), width
    )
    postings = texts.mapInArrow(
        partial(_build_postings, width=width, common=hot_shingles, buckets=buckets),
        _POSTING_SCHEMA,
    )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        return _count_bucket_frequencies(bucket, hot_shingles, buckets)

    counted = _group_by_bucket(postings, buckets).applyInArrow(
        count_bucket, f"{_POSTING_SCHEMA}, frequencies binary"
    )
    with session_settings(texts.sparkSession, SMALL_ARROW_BATCHES):
        documents = materialize(
            _group_by_bucket(counted, buckets).applyInArrow(
                _aggregate_by_document, _DOCUMENT_SCHEMA
            )
        )
    partial_counts = documents.select("shingles", "frequencies").mapInArrow(
        _count_hot_shingles, "shingle bigint, n bigint"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    hot_counts = collect_bounded(
        totals, _MAX_COMMON_SHINGLES, "common shingles"
    ).sort_by("shingle")
    return documents, IdfWeighting(
        documents.count(),
        np.asarray(hot_counts["shingle"]),
        np.asarray(hot_counts["n"]),
    )


def _group_by_bucket(postings: DataFrame, buckets: int) -> GroupedData:
    """Group by bucket, partitioning round-robin: buckets are equal in size, so hashing would introduce skew."""
    n_partitions = min(
        buckets, int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return postings.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, shingle hash and count for each distinct shingle of each text."""
    words = Words.folded(texts).hashes()
    pad_sizes = np.maximum(width - words.sizes(), 0)
    padded = np.insert(
        words.values, np.repeat(words.bounds[1:], pad_sizes), _EMPTY_SHINGLE
    )
    hashes = shingles(Lists(padded, sizes_to_offsets(words.sizes() + pad_sizes)), width)
    for i in range(len(texts)):
        hashes.at(i).sort()
    doc_indices = hashes.owners()
    run_offsets = find_run_offsets(doc_indices, hashes.values)
    return (
        doc_indices[run_offsets[:-1]],
        hashes.values[run_offsets[:-1]].view(np.int64),
        np.diff(run_offsets),
    )


def _detect_hot_shingles(sample_df: DataFrame, width: int) -> np.ndarray:
    """Return the shingles frequent enough to cause skew if all their postings went to one bucket.

    A sample of the documents is enough to detect them. The result only affects where a shingle is counted.
    """

    def extract_distinct_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"shingle": _count_shingles(batch["text"], width)[1] & _SHORT_HASH_MASK}
            )

    counts = (
        sample_df.mapInArrow(extract_distinct_shingles, "shingle bigint")
        .groupBy("shingle")
        .count()
    )
    candidates = materialize(
        counts.filter("count >= 3").select(
            "shingle", F.floor(F.log2("count")).alias("level")
        )
    )
    # Keep the highest frequency levels that fit entirely within the limit, to avoid sorting the shingles.
    level_sizes = sorted(candidates.groupBy("level").count().collect(), reverse=True)
    totals = accumulate(size for _, size in level_sizes)
    levels = [
        level
        for (level, _), total in zip(level_sizes, totals, strict=True)
        if total <= _MAX_COMMON_SHINGLES
    ]
    hot_shingles = collect_bounded(
        candidates.filter(F.col("level").isin(levels)),
        _MAX_COMMON_SHINGLES,
        "common shingles",
    )
    return np.append(np.asarray(hot_shingles["shingle"]), _UBIQUITOUS_SHINGLE)


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, common: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Build postings bucketed by shingle hash, or by document key for hot shingles to avoid skew."""
    hot_shingles = HashSet(common)
    for batch in split_batches(batches):
        doc_indices, hashes, counts = _count_shingles(batch["text"], width)
        doc_lengths = np.bincount(doc_indices, counts)
        doc_starts = find_run_offsets(doc_indices)[:-1]
        keys = np.asarray(batch["key"])[
            np.insert(doc_indices, doc_starts, doc_indices[doc_starts])
        ]
        hashes = np.insert(hashes, doc_starts, _UBIQUITOUS_SHINGLE)
        counts = np.insert(counts, doc_starts, doc_lengths)
        partition_keys = np.where(
            hot_shingles.contains(hashes & _SHORT_HASH_MASK), keys, hashes
        )
        yield _pack_postings(
            partition_keys % buckets,
            {"keys": keys, "shingles": hashes, "counts": counts},
        )


def _count_bucket_frequencies(
    bucket: pa.Table, common: np.ndarray, buckets: int
) -> pa.Table:
    """Drop single-document shingles, add document frequencies to the rest, and re-bucket them by document key."""
    keys, hashes, counts = _unpack_postings(bucket)
    sorted_hashes = np.sort(hashes)
    is_hot = HashSet(common).contains(hashes)
    rows = np.flatnonzero(
        is_hot
        | HashSet(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]).contains(
            hashes
        )
    )
    rows = rows[np.lexsort((hashes[rows], keys[rows]))]
    rows = rows[find_run_offsets(keys[rows], hashes[rows])[:-1]]
    shingle_codes = np.asarray(pa.array(hashes[rows]).dictionary_encode().indices)
    frequencies = np.where(
        is_hot[rows], _UNCOUNTED, np.bincount(shingle_codes)[shingle_codes]
    )
    rows = rows[frequencies != 1]
    frequencies = frequencies[frequencies != 1]
    columns = {
        "keys": keys[rows],
        "shingles": hashes[rows],
        "counts": counts[rows],
        "frequencies": frequencies,
    }
    return pa.table(_pack_postings(keys[rows] % buckets, columns))


def _pack_postings(
    bucket: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack postings into one binary row per bucket, which shuffles many times faster than one row per posting."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(bucket[order])
    packed = {"bucket": bucket[order[offsets[:-1]]].astype(np.int32)}
    for name, values in columns.items():
        byte_width = _POSTING_BYTES[name]
        low_bytes = (
            values[order]
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :byte_width]
            .copy()
        )
        buffers = [
            None,
            pa.py_buffer(byte_width * offsets),
            pa.py_buffer(low_bytes.ravel()),
        ]
        packed[name] = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).cast(pa.binary())
    return pa.record_batch(packed)


def _unpack_postings(bucket: pa.Table) -> Iterator[np.ndarray]:
    for name in bucket.column_names[1:]:
        low_bytes = utf8_bytes(bucket[name].combine_chunks()).values.reshape(
            -1, _POSTING_BYTES[name]
        )
        yield np.pad(low_bytes, ((0, 0), (0, 8 - _POSTING_BYTES[name]))).view(
            "<i8"
        ).ravel()


def _aggregate_by_document(bucket: pa.Table) -> pa.Table:
    """Aggregate the counted postings into one row per document."""
    keys, hashes, counts, frequencies = _unpack_postings(bucket)
    order = np.lexsort((hashes, keys))
    sentinels = order[hashes[order] == _UBIQUITOUS_SHINGLE]
    rows = order[hashes[order] != _UBIQUITOUS_SHINGLE]
    offsets = np.append(np.searchsorted(keys[rows], keys[sentinels]), len(rows))
    flat_values = {
        "shingles": hashes[rows],
        "counts": counts[rows],
        "frequencies": frequencies[rows],
    }
    sizes = {
        "n_shingles": counts[sentinels],
        "n_private": counts[sentinels] - Lists(counts[rows], offsets).sums(),
    }
    columns = {
        name: Lists(values, offsets).to_arrow() for name, values in flat_values.items()
    }
    return pa.table({"key": keys[sentinels], **sizes, **columns})


def _count_hot_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_hot = pc.equal(batch["frequencies"].flatten(), _UNCOUNTED)
        yield pa.record_batch(
            batch["shingles"].flatten().filter(is_hot).value_counts().flatten(),
            ["shingle", "n"],
        )
