"""k-nearest-neighbour search by Euclidean distance, without an all-pairs comparison.

The feature space is partitioned into cells. Each query first searches its own cell to get an upper bound
on the distance to its k-th neighbour, then searches only the cells within that bound. With ``slack``
above 1, it skips cells that could improve the result by less than that factor, as in Arya and Mount,
"Algorithms for Fast Vector Quantization" (1993).

The bound prunes few cells when many features vary independently. In that case the search can first probe
several of the nearest cells, as in multi-probe hashing, to get a tighter bound for pruning the rest.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import HUGE
from lookalike.operators.cell_tree import CellTree, fit_cell_tree
from lookalike.operators.joins import skew_join
from lookalike.operators.ordering import top_n_per_group
from lookalike.operators.vectors import lengths, to_list_array, to_matrix
from lookalike.sources.tables import broadcast_bounded, materialize

# Number of pairwise distances a task holds in memory at once.
_BLOCK_PAIRS = 2**18


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    id_col: str,
    k: int,
    *,
    slack: float = 1.0,
    probes: int | None = None,
    cell_rows: int = 2048,
    searches_per_task: int = 50_000,
) -> DataFrame:
    """Add a ``neighbours`` column with each query's k nearest points as (distance, id), nearest first.

    Both inputs need ``features`` and ``id_col``, which must be unique in ``points``. A query never
    matches the point with the same id, and ties are broken by lowest id. With ``slack`` 1 the result is
    exact; otherwise each distance is at most ``slack`` times that of the true neighbour of the same rank.
    With ``probes``, the result is also exact over all points in the probed cells. ``queries`` is read twice.
    """
    if k < 1 or slack < 1 or (probes is not None and probes < 1):
        raise ValueError("k, slack and probes must be at least 1")
    search_k = k + 1
    # Deduplicate query vectors, and keep only as many duplicates of each point as could appear in a result.
    keyed_points = points.select(F.col(id_col).alias("id"), "features", _vector_key())
    candidate_points = materialize(
        top_n_per_group(keyed_points, ["vector_key"], ["id"], search_k, "copy")
    )
    if queries is points:
        vectors = candidate_points.filter("copy = 1").select("vector_key", "features")
    else:
        vectors = queries.select(_vector_key(), "features").dropDuplicates(
            ["vector_key"]
        )
    tree = fit_cell_tree(candidate_points, "id", cell_rows, search_k)
    search = _CellSearch(candidate_points, tree, search_k, slack, searches_per_task)
    neighbours_df = (
        search.run(vectors) if probes is None else search.probe(vectors, probes)
    )
    excluding_self = F.filter(
        "neighbours", lambda neighbour: ~neighbour["id"].eqNullSafe(F.col(id_col))
    )
    return (
        skew_join(
            queries.select("*", _vector_key()), neighbours_df, "vector_key", "left"
        )
        .withColumn("neighbours", F.coalesce(F.slice(excluding_self, 1, k), F.array()))
        .drop("vector_key")
    )


def _vector_key() -> Column:
    """Return a 128-bit hash of ``features``, used as the shuffle key in place of the full vector."""
    return F.expr(
        "concat_ws('-', hex(xxhash64(features)), hex(xxhash64(1, features))) AS vector_key"
    )


class _CellSearch:
    """Two-pass search for distinct vectors: their own or probed cells first, then any cell that may have closer points."""

    def __init__(
        self,
        points: DataFrame,
        tree: CellTree,
        k: int,
        slack: float,
        searches_per_task: int,
    ) -> None:
        points_with_cell = points.select(tree.cell().alias("cell"), "id", "features")
        self.sites = (
            points_with_cell if tree.is_single_cell else materialize(points_with_cell)
        )
        self.hit_type = f"struct<distance: double, id: {points.schema['id'].dataType.simpleString()}>"
        self.tree = tree
        self.k = k
        self.slack = slack
        self.searches_per_task = searches_per_task

    def run(self, vectors: DataFrame) -> DataFrame:
        """Return ``vector_key`` and ``neighbours`` for each vector, searching its own cell first."""
        own_cell_df = self._search_own_cells(
            materialize(vectors.withColumn("cell", self.tree.cell()))
        )
        if self.tree.is_single_cell:
            return own_cell_df.select("vector_key", "neighbours")
        own_cell_df = materialize(own_cell_df)
        cell_queries = own_cell_df.select(
            "vector_key", "features", "radius", F.explode("other_cells").alias("cell")
        )
        hits = own_cell_df.select("vector_key", F.explode("neighbours").alias("hit"))
        return self._best(hits.unionByName(self._search_other_cells(cell_queries)))

    def probe(self, vectors: DataFrame, probes: int) -> DataFrame:
        """Return ``vector_key`` and ``neighbours``, probing the nearest cells, then the rest within the resulting bound."""
        tree, slack = self.tree, self.slack

        @F.arrow_udf("array<int>")
        def nearest_cells(features: pa.Array) -> pa.Array:
            cells = tree.nearest_cells(to_matrix(features).clip(-HUGE, HUGE), probes)
            return to_list_array(
                cells.ravel().astype(np.int32), np.full(len(cells), cells.shape[1])
            )

        @F.arrow_udf("array<int>")
        def cells_within(features: pa.Array, radius: pa.Array) -> pa.Array:
            return tree.cells_within(to_matrix(features), radius.to_numpy() / slack, -1)

        queries = materialize(
            vectors.withColumns(
                {"cell": nearest_cells("features"), "radius": F.lit(np.inf)}
            )
        )
        probed = self._best(
            self._search_other_cells(queries.withColumn("cell", F.explode("cell")))
        )
        if np.count_nonzero(tree.left == 0) <= probes:
            return probed
        probed = materialize(probed)
        radius = F.coalesce(F.get("neighbours", self.k - 1)["distance"], "radius")
        bounded = (
            queries.join(probed, "vector_key", "left")
            .withColumn("radius", radius)
            .drop("neighbours")
        )
        unprobed = materialize(
            bounded.withColumn(
                "cell", F.array_except(cells_within("features", "radius"), "cell")
            )
        )
        hits = probed.select("vector_key", F.explode("neighbours").alias("hit"))
        return self._best(
            hits.unionByName(
                self._search_other_cells(unprobed.withColumn("cell", F.explode("cell")))
            )
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        top_k = top_n_per_group(
            hits, ["vector_key"], ["hit.distance", "hit.id"], self.k
        )
        return top_k.groupBy("vector_key").agg(
            F.sort_array(F.collect_list("hit")).alias("neighbours")
        )

    def _search_own_cells(self, queries: DataFrame) -> DataFrame:
        tree, k, slack = self.tree, self.k, self.slack

        def search_cell(vectors: pa.Table, points: pa.Table) -> pa.Table:
            query_matrix = to_matrix(vectors["features"])
            radius = np.full(vectors.num_rows, np.inf)
            query_idx, hits = _find_k_nearest(query_matrix, points, k, radius)
            if points.num_rows >= k:
                radius = hits.field("distance").to_numpy()[k - 1 :: k]
            own_cell = vectors["cell"][0].as_py() if vectors.num_rows else -1
            results = {
                "neighbours": to_list_array(
                    hits, np.bincount(query_idx, minlength=len(query_matrix))
                ),
                "radius": radius,
                "other_cells": tree.cells_within(
                    query_matrix, radius / slack, own_cell
                ),
            }
            return pa.table(
                {
                    "vector_key": vectors["vector_key"],
                    "features": vectors["features"],
                    **results,
                }
            )

        result_fields = (
            f"neighbours array<{self.hit_type}>, radius double, other_cells array<int>"
        )
        return self._per_cell(
            queries,
            search_cell,
            f"vector_key string, features array<double>, {result_fields}",
        )

    def _search_other_cells(self, queries: DataFrame) -> DataFrame:
        k = self.k

        def search_cell(vectors: pa.Table, points: pa.Table) -> pa.Table:
            query_idx, hits = _find_k_nearest(
                to_matrix(vectors["features"]), points, k, vectors["radius"].to_numpy()
            )
            return pa.table(
                {"vector_key": vectors["vector_key"].take(query_idx), "hit": hits}
            )

        return self._per_cell(
            queries, search_cell, f"vector_key string, hit {self.hit_type}"
        )

    def _per_cell(
        self, queries: DataFrame, search_fn: Callable, schema: str
    ) -> DataFrame:
        """Cogroup queries and points by cell and apply ``search_fn``, salting hot cells and replicating their points."""
        hot_cell_counts = (
            queries.groupBy("cell")
            .count()
            .filter(F.col("count") > self.searches_per_task)
        )
        shard_counts = hot_cell_counts.selectExpr(
            "cell", f"ceil(count / {self.searches_per_task}) AS shards"
        )
        hot_cells = broadcast_bounded(
            shard_counts, len(self.tree.left), "crowded cells"
        )
        salted = queries.join(hot_cells, "cell", "left").selectExpr(
            *queries.columns, "pmod(xxhash64(vector_key), coalesce(shards, 1)) AS shard"
        )
        replicated = self.sites.join(hot_cells, "cell", "left").selectExpr(
            *self.sites.columns,
            "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard",
        )
        return (
            salted.groupBy("cell", "shard")
            .cogroup(replicated.groupBy("cell", "shard"))
            .applyInArrow(search_fn, schema)
        )


def _find_k_nearest(
    query_matrix: np.ndarray, points: pa.Table, k: int, radius: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return (query indices, hits) for up to k points within each query's radius, sorted by query, distance and id."""
    points = points.sort_by("id")
    point_matrix = to_matrix(points["features"])
    block_results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for query_idx, point_idx in _generate_candidate_pairs(
        query_matrix, point_matrix, k, radius
    ):
        distance = lengths(query_matrix[query_idx] - point_matrix[point_idx])
        order = np.lexsort((point_idx, distance, query_idx))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        selected = order[(rank < k) & (distance[order] <= radius[query_idx])]
        block_results.append(
            (query_idx[selected], point_idx[selected], distance[selected])
        )
    query_idx, point_idx, distance = map(
        np.concatenate, zip(*block_results, strict=True)
    )
    ids = points["id"].take(point_idx).combine_chunks()
    return query_idx, pa.StructArray.from_arrays(
        [pa.array(distance), ids], ["distance", "id"]
    )


def _generate_candidate_pairs(
    query_matrix: np.ndarray, point_matrix: np.ndarray, k: int, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (query, point) index pairs that could be among the k nearest.

    Computing squared distances by matrix multiplication is fast but inexact, so every pair within
    rounding error of the k-th nearest is kept for an exact distance calculation.
    """
    if not len(query_matrix) or not len(point_matrix):
        return
    centroid = point_matrix.mean(axis=0)
    point_matrix = point_matrix - centroid
    query_matrix = query_matrix - centroid
    point_sq_norms = np.square(point_matrix).sum(axis=1)
    query_sq_norms = np.square(query_matrix).sum(axis=1)
    tolerance = (
        8
        * (query_matrix.shape[1] + 4)
        * np.finfo(float).eps
        * (query_sq_norms + point_sq_norms.max())
    )
    radius_bound = np.square(radius) - query_sq_norms
    kth = min(k, len(point_matrix)) - 1
    block_size = max(1, _BLOCK_PAIRS // len(point_matrix))
    for start in range(0, len(query_matrix), block_size):
        block = slice(start, start + block_size)
        approx_dist = (-2 * query_matrix[block]) @ point_matrix.T
        approx_dist += point_sq_norms
        bound = (
            np.minimum(
                radius_bound[block], np.partition(approx_dist, kth, axis=1)[:, kth]
            )
            + tolerance[block]
        )
        query_idx, point_idx = np.nonzero(~(approx_dist > bound[:, None]))
        yield query_idx + start, point_idx
