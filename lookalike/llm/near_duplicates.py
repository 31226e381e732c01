"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Two documents are linked if they share an LSH band and their exact weighted Jaccard similarity meets the
threshold. Clusters are the connected components of these links. Boilerplate has a low IDF and so contributes
little. A heavily duplicated text also has a low IDF, while the edits in each copy have a high one. To stop a few
edits from outweighing the text, the average weight of the differing shingles is capped at the mean weight of all
shingles in the two documents.

Candidate pairs are never materialized. Identical documents are deduplicated into one vector. Each bucket's
members are then compared with its representative (``hub``), which resolves duplicate groups of any size. Only
members still outside the bucket's main cluster are compared with all the others. This loses no link between
clusters and needs no cap on bucket size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.arrays import Lists
from lookalike.llm.corpus import document_key, to_keyed_rows, read_documents
from lookalike.llm.tfidf import (
    CountingSettings,
    IdfWeighting,
    compute_shingle_frequencies,
)
from lookalike.llm.weighted_minhash import WeightedSampler
from lookalike.operators.graphs import connected_components
from lookalike.operators.joins import skew_join
from lookalike.sources.tables import drop_materialized, materialize

_EPSILON = 1e-9
_VECTOR_SCHEMA = (
    "vector bigint, size int, n_shingles bigint, mass double, rarity double, "
    "shingles array<bigint>, counts array<int>, weights array<double>, buckets array<bigint>"
)


class DuplicateSettings(NamedTuple):
    """Similarity, LSH and tiling parameters for near-duplicate detection.

    With 25 bands of 5 rows, a pair whose sampling weights have similarity 0.8 is missed about once in 20,000
    times, and a pair at 0.9 almost never. Large buckets are compared in tiles, each side of which is limited to
    roughly ``shingles_per_tile`` shingles and ``vectors_per_tile`` documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 25
    rows: int = 5
    seed: int = 0
    shingles_per_tile: int = 250_000
    vectors_per_tile: int = 1_000
    counting: CountingSettings = CountingSettings()


def cluster_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``key``, ``class_id``, ``class_size`` and a ``kept`` flag.

    The member with the lowest ID (nulls last) is kept and provides the cluster's ``class_id``. Case, punctuation
    and whitespace are ignored, so all texts without words, including nulls, form one cluster. Rows with the same
    ID and text count as one document. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(document_key(), "text")
    shingle_stats, weighting = compute_shingle_frequencies(
        texts, settings.shingle_words, settings.counting
    )
    # Shingles unique to one document have the highest weight and never overlap, so too many of them rule out a match.
    candidates = shingle_stats.filter(
        F.col("n_private")
        <= (1 - settings.min_similarity + _EPSILON) * F.col("n_shingles")
    )
    with_vector_id = candidates.withColumn(
        "vector", F.expr("xxhash64(shingles, counts, if(n_private > 0, key, 0))")
    )
    sketch_fn = partial(_compute_sketches, weighting=weighting, settings=settings)
    vectors = materialize(
        with_vector_id.drop("key")
        .dropDuplicates(["vector"])
        .mapInArrow(sketch_fn, _VECTOR_SCHEMA)
    )
    components_by_key = _with_component(
        with_vector_id.select("key", "vector"), _cluster_vectors(vectors, settings)
    )
    documents = (
        docs.select("doc_id", document_key())
        .distinct()
        .join(components_by_key, "key", "left")
    )
    members = materialize(
        documents.select(
            "doc_id", "key", F.coalesce("component", "key").alias("component")
        )
    )
    drop_materialized(shingle_stats, vectors)
    canonical_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias(
        "first"
    )
    clusters = members.groupBy("component").agg(
        canonical_doc, F.count("key").alias("class_size")
    )
    is_kept = (F.col("key") == F.col("first.key")).alias("kept")
    clustered = skew_join(members, clusters, "component")
    return clustered.select(
        "doc_id", "key", F.col("first.doc_id").alias("class_id"), "class_size", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return one unchanged row from each cluster found by ``cluster_near_duplicates``."""
    kept_keys = materialize(
        cluster_near_duplicates(docs, settings).filter("kept").select("key")
    )
    # Duplicate rows are dropped before the shuffle, which the join reuses, so a hot key cannot skew a task.
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).drop("key")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch],
    weighting: IdfWeighting,
    settings: DuplicateSettings,
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's TF-IDF weights and LSH buckets.

    Shingles unique to a document (``n_private``) are treated as a single feature that no other vector has.
    """
    sampler = WeightedSampler(settings.bands, settings.rows, settings.seed)
    for batch in batches:
        shingles = Lists.from_arrow(batch["shingles"])
        counts = Lists.from_arrow(batch["counts"])
        vector_ids = np.asarray(batch["vector"])
        n_private = np.asarray(batch["n_private"])
        weights, buckets = weighting.weights(batch), []
        for row in range(len(batch)):
            features = np.append(shingles.at(row), vector_ids[row])
            feature_counts = np.append(counts.at(row), n_private[row])
            capped_weights = _cap_idf_weights(
                feature_counts,
                np.append(weights.at(row) / counts.at(row), weighting.idf(1)),
            )
            buckets.append(
                sampler.band_keys(
                    features[capped_weights > 0], capped_weights[capped_weights > 0]
                )
            )
        total_weight = weights.sums() + n_private * weighting.idf(1)
        yield pa.record_batch(
            {
                "vector": vector_ids,
                "size": pc.list_value_length(batch["shingles"]),
                "n_shingles": batch["n_shingles"],
                "mass": total_weight,
                "rarity": total_weight / np.asarray(batch["n_shingles"]),
                "shingles": batch["shingles"],
                "counts": batch["counts"].cast(pa.list_(pa.int32())),
                "weights": weights.to_arrow(),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )


def _cap_idf_weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return a document's sampling weights, with IDF capped at the mean of the rarer half of its shingles.

    The cap prevents a few edits from dominating every band.
    """
    sorted_idf = np.sort(np.repeat(idf, counts))
    return counts * np.minimum(idf, sorted_idf[len(sorted_idf) // 2 :].mean())


def _cluster_vectors(vectors: DataFrame, settings: DuplicateSettings) -> DataFrame:
    """Return the connected ``component`` of each ``node``, where a node is a vector with at least one link."""
    bucketed = vectors.select(
        "vector", "size", "rarity", F.explode("buckets").alias("bucket")
    )
    # Use the member with the most common shingles as the hub, since it is the most likely original.
    hub = F.min_by("vector", F.struct("rarity", "vector")).alias("hub")
    hubs = (
        bucketed.groupBy("bucket")
        .agg(hub, F.count("vector").alias("n"))
        .filter("n > 1")
    )
    members = materialize(
        skew_join(bucketed.drop("rarity"), hubs.drop("n"), "bucket").filter(
            "vector <> hub"
        )
    )
    find_edges = partial(_verify_candidate_pairs, vectors=vectors, settings=settings)

    member_rows = members.selectExpr(
        "hub AS meeting", "vector", "size", "vector AS component"
    ).distinct()
    hub_rows = members.selectExpr(
        "hub AS meeting", "hub AS vector", "1 AS size", "hub AS component"
    ).distinct()
    components = materialize(connected_components(find_edges(hub_rows, member_rows)))

    assignments = materialize(_with_component(members.drop("hub"), components))
    unresolved = materialize(
        skew_join(assignments, _find_unresolved_buckets(assignments), "bucket")
    )
    candidates = unresolved.withColumnRenamed("bucket", "meeting")
    extra_edges = materialize(
        find_edges(candidates.filter("component <> main"), candidates)
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(
        extra_edges.unionByName(components.selectExpr("node AS a", "component AS b"))
    )


def _find_unresolved_buckets(assignments: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, each with its largest (``main``) component.

    Buckets with identical members are deduplicated.
    """
    aggs = F.sum("size").alias("size"), F.bit_xor("vector").alias("roster")
    component_stats = assignments.groupBy("bucket", "component").agg(*aggs)
    main_component = F.max_by("component", F.struct("size", "component")).alias("main")
    bucket_stats = component_stats.groupBy("bucket").agg(
        main_component, F.bit_xor("roster").alias("roster"), F.count("size").alias("n")
    )
    return (
        bucket_stats.filter("n > 1")
        .groupBy("roster", "main")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's vector. An unlinked vector is its own component."""
    lookup = components.selectExpr("node AS vector", "component")
    return skew_join(df, lookup, "vector", "left").withColumn(
        "component", F.coalesce("component", "vector")
    )


def _verify_candidate_pairs(
    seekers: DataFrame,
    targets: DataFrame,
    vectors: DataFrame,
    settings: DuplicateSettings,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the components of similar query and target vectors.

    Queries (``seekers``) are compared with the ``targets`` that share their blocking key, ``meeting``. Both sides
    of a block are split into bounded-size chunks, and each tile pairs one chunk from each side.
    """

    def tag_side(df: DataFrame, is_query: bool) -> DataFrame:
        return df.select(
            "meeting", "vector", "size", "component", F.lit(is_query).alias("seeks")
        )

    def count_chunks(on_side: Column) -> Column:
        by_shingles = F.sum(F.when(on_side, F.col("size"))) / settings.shingles_per_tile
        return F.ceil(
            F.greatest(by_shingles, F.count_if(on_side) / settings.vectors_per_tile)
        )

    def assign_chunks(on_side: Column, count_col: str) -> Column:
        hashed_chunk = F.array(F.pmod("vector", F.col(count_col)))
        return F.explode(
            F.when(on_side, hashed_chunk).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    is_query = F.col("seeks")
    tagged = tag_side(seekers, True).unionByName(tag_side(targets, False))
    grid_sizes = tagged.groupBy("meeting").agg(
        count_chunks(is_query).alias("height"), count_chunks(~is_query).alias("width")
    )
    tiled = skew_join(tagged, grid_sizes, "meeting")
    tiled = tiled.withColumn("height", assign_chunks(is_query, "height")).withColumn(
        "width", assign_chunks(~is_query, "width")
    )
    with_features = skew_join(
        tiled, vectors.drop("size", "rarity", "buckets"), "vector"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, settings.min_similarity - _EPSILON)

    return with_features.groupBy("meeting", "height", "width").applyInArrow(
        compare_tile, "a bigint, b bigint"
    )


def _compute_similarity(
    overlap: np.ndarray,
    total_weight: np.ndarray,
    n_common: np.ndarray,
    n_shingles: np.ndarray,
) -> np.ndarray:
    """Compute weighted Jaccard similarity, capping the average weight of differing shingles at the pair's mean.

    ``overlap`` and ``n_common`` are the weight and count of the shared shingles. ``total_weight`` and
    ``n_shingles`` are summed over both documents.
    """
    diff_weight = np.minimum(
        total_weight - 2 * overlap,
        (n_shingles - 2 * n_common) * total_weight / n_shingles,
    )
    return overlap / (overlap + diff_weight)


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each query vector with the targets in other components, merging components as edges are found."""
    is_query, total_weight, component = (
        tile[name].to_numpy().copy() for name in ("seeks", "mass", "component")
    )
    weights = Lists.from_arrow(tile["weights"])
    counts = Lists.from_arrow(tile["counts"])
    shared_weight = weights.sums()
    n_shared = counts.sums()
    n_shingles = tile["n_shingles"].to_numpy()
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    codes = Lists(np.asarray(encoded.indices).astype(np.intp), weights.bounds)
    targets = np.flatnonzero(~is_query)
    (target_codes, offsets), target_counts = (
        codes.take(targets),
        counts.take(targets).values,
    )
    target_idf = weights.take(targets).values / target_counts
    query_counts = np.zeros(len(encoded.dictionary), target_counts.dtype)
    edges = []
    for query in np.flatnonzero(is_query):
        pair_weights = total_weight[query] + total_weight[targets]
        pair_sizes = n_shingles[query] + n_shingles[targets]
        max_overlap = np.minimum(shared_weight[query], shared_weight[targets])
        max_common = np.minimum(n_shared[query], n_shared[targets])
        is_candidate = (component[targets] != component[query]) & (
            _compute_similarity(max_overlap, pair_weights, max_common, pair_sizes)
            >= threshold
        )
        if not is_candidate.any():
            continue
        query_counts[codes.at(query)] = counts.at(query)
        common_counts = np.minimum(query_counts.take(target_codes), target_counts)
        query_counts[codes.at(query)] = 0
        overlap = Lists(common_counts * target_idf, offsets).sums()
        n_common = Lists(common_counts, offsets).sums()
        matched_components = np.unique(
            component[targets][
                is_candidate
                & (
                    _compute_similarity(overlap, pair_weights, n_common, pair_sizes)
                    >= threshold
                )
            ]
        )
        edges += [(component[query], other) for other in matched_components]
        component[np.isin(component, matched_components)] = component[query]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
