"""Benchmark contamination detection using size-partitioned MinHash with exact containment verification.

Containment is the fraction of an item's distinct word shingles that appear in a document. MinHash estimates
Jaccard similarity, which approaches zero for a short item and a long document. Following LSH Ensemble
(Zhu et al., 2016), items are therefore partitioned by size, and for each partition a document is sketched in
blocks no larger than that partition's items.

With containment t, an item's min-hash shingle appears in the document with probability t, wherever the shared
shingles are, and is then the minimum of its block with probability at least 1/2. Each hash function therefore
yields the candidate pair with probability at least t / 2 regardless of document length, which determines the
number of hash functions needed.
"""

import logging
from functools import reduce
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.arrays import (
    HashSet,
    Lists,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from lookalike.llm.corpus import (
    document_key,
    to_keyed_rows,
    read_corpus_table,
    read_documents,
)
from lookalike.llm.texts import Words, shingles, make_text_udf
from lookalike.operators.joins import skew_join
from lookalike.operators.ordering import with_running_total
from lookalike.sources.tables import materialize

logger = logging.getLogger(__name__)

_ITEM_OVERHEAD_BYTES = 100
_MAX_BLOCK_SIZE = 64
_SHINGLE_BATCH_SIZE = 128 * _MAX_BLOCK_SIZE


class SearchSettings(NamedTuple):
    """Search parameters, including the containment threshold, its false negative rate and the index size limit."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-7
    index_bytes: int = 8 << 20
    seed: int = 0


class _SizePartition:
    """Inverted index from MinHash values to the items of one size partition."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self.minima = HashSet(signatures.ravel())
        self.items = Lists(
            items[order // signatures.shape[1]],
            find_run_offsets(signatures.ravel()[order]),
        )

    def probe(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (signature row, item) pairs that share a MinHash value."""
        hits, minhash_indices = self.minima.find(signatures.ravel())
        items = self.items.take(minhash_indices)
        return np.repeat(hits // signatures.shape[1], items.sizes()), items.values


class ItemIndex:
    """Index of benchmark items, holding their shingles and size-partitioned MinHash signatures."""

    def __init__(self, items: pa.Table, settings: SearchSettings):
        self.settings = settings
        self.ids = items["item_id"].combine_chunks()
        num_hashes = ceil(
            log(settings.miss_rate) / log(1 - settings.min_containment / 2)
        )
        hash_params = np.random.default_rng(settings.seed).integers(
            2**32, size=(2, num_hashes), dtype=np.uint32
        )
        self.factors = hash_params[0] | 1
        self.shifts = hash_params[1]
        item_shingles = self._shingles(items["text"].combine_chunks())
        shingle_sets = [np.unique(item_shingles.at(item)) for item in range(len(items))]
        self.shingles = Lists(
            np.concatenate([item_shingles.values[:0], *shingle_sets]),
            sizes_to_offsets([len(s) for s in shingle_sets]),
        )
        valid_items = np.flatnonzero(self.shingles.sizes())
        if len(valid_items) < len(items):
            logger.warning(
                "%d benchmark items are shorter than one shingle",
                len(items) - len(valid_items),
            )
        block_sizes = np.minimum(
            2 ** np.log2(self.shingles.sizes()[valid_items]).astype(int),
            _MAX_BLOCK_SIZE,
        )
        signatures = np.array(
            [self._permuted(shingle_sets[item]).min(axis=0) for item in valid_items]
        )
        self.partitions = {
            int(size): _SizePartition(
                valid_items[block_sizes == size], signatures[block_sizes == size]
            )
            for size in np.unique(block_sizes)
        }

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the items found in each text, with their exact containment."""
        text_shingles = self._shingles(texts)
        text_indices, items = self._candidates(text_shingles)
        containment = np.zeros(len(items))
        for start, end in pairwise(find_run_offsets(text_indices)):
            item_shingles = self.shingles.take(items[start:end])
            is_present = HashSet(text_shingles.at(text_indices[start])).contains(
                item_shingles.values
            )
            containment[start:end] = (
                Lists(is_present, item_shingles.bounds).sums() / item_shingles.sizes()
            )
        is_leak = containment >= self.settings.min_containment
        leaks = pa.StructArray.from_arrays(
            [self.ids.take(items[is_leak]), containment[is_leak]],
            ["item_id", "containment"],
        )
        offsets = np.searchsorted(text_indices[is_leak], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), leaks)

    def _candidates(self, text_shingles: Lists) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) pairs that share a MinHash value in any block, sorted by text."""
        # Pad each text with its last shingle so that no block spans two texts. This does not change any minimum.
        padded_sizes = -(-text_shingles.sizes() // _MAX_BLOCK_SIZE) * _MAX_BLOCK_SIZE
        text_indices = np.repeat(np.arange(len(padded_sizes)), padded_sizes)
        values = text_shingles.values[
            np.minimum(
                concat_ranges(text_shingles.bounds[:-1], padded_sizes),
                text_shingles.bounds[text_indices + 1] - 1,
            )
        ]
        pairs = [text_indices[:0]]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            minhashes = self._permuted(values[start : start + _SHINGLE_BATCH_SIZE])
            current_size = 1
            for block_size, partition in self.partitions.items():
                while current_size < block_size:
                    minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                    current_size = 2 * current_size
                rows, items = partition.probe(minhashes)
                pairs.append(
                    np.unique(
                        text_indices[start + rows * block_size] * len(self.ids) + items
                    )
                )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.ids), 1))

    def _shingles(self, texts: pa.Array) -> Lists:
        return shingles(Words.folded(texts).hashes(), self.settings.shingle_words)

    def _permuted(self, values: np.ndarray) -> np.ndarray:
        return values.astype(np.uint32)[:, None] * self.factors + self.shifts


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each document as a ``row`` struct with ``leaks``, the ``item_id`` and ``containment`` of its matches.

    Case, punctuation and whitespace are ignored. Null texts, and texts or items shorter than one shingle, never
    match. Duplicate documents are each searched, and duplicate items are reported once.

    If the benchmark fits in one index (``index_bytes``, plus at most one extra item), the index is sent to every
    task and the documents are not shuffled. A larger benchmark takes one pass per index. Each pass materializes
    only its leaks, and a single join attaches them to the documents.
    """
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    leak_type = (
        f"array<struct<item_id {dict(items.dtypes)['item_id']}, containment double>>"
    )

    def search_shard(shard: DataFrame) -> Column:
        return make_text_udf(ItemIndex(shard.toArrow(), settings).search, leak_type)(
            "text"
        )

    shards = _partition_items(items, settings.index_bytes)
    if len(shards) == 1:
        return docs.select(
            F.struct("*").alias("row"),
            F.sort_array(F.array_distinct(search_shard(*shards))).alias("leaks"),
        )
    shard_leaks = [
        materialize(
            docs.select(document_key(), F.explode(search_shard(shard)).alias("leak"))
        )
        for shard in shards
    ]
    leaks_by_key = (
        reduce(DataFrame.union, shard_leaks)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    return skew_join(to_keyed_rows(docs), leaks_by_key, "key", "left").select(
        "row", F.expr("coalesce(leaks, array()) AS leaks")
    )


def _partition_items(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Split the items into as few shards as possible, each fitting in one index."""
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= index_bytes:
        return [items]
    with_offsets = materialize(
        with_running_total(items, [], ["text", "item_id"], item_bytes, "before")
    )
    shard_id = F.floor(F.col("before") / index_bytes)
    return [
        with_offsets.filter(shard_id == i)
        for i in range(with_offsets.agg(F.max(shard_id)).first()[0] + 1)
    ]


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a benchmark item, leaving the rest unchanged."""
    return (
        find_leaks(docs, benchmark, settings)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, maximum containment and matching benchmark item IDs."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.col("leaks.item_id").alias("item_ids"),
    )
