"""Find connected components and hierarchy roots in a logarithmic number of iterations."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.operators.joins import skew_join
from lookalike.sources.tables import materialize


def build_shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) that connect the nodes sharing a non-null value.

    Each node is linked to the smallest node with that value, so n nodes produce n - 1 edges instead of all pairs.
    """
    pairs = df.select(
        F.col(value_col).alias("value"), F.col(node_col).alias("a")
    ).dropna()
    hubs = (
        pairs.groupBy("value")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b <> last")
    )
    return skew_join(pairs, hubs, "value").filter("a <> b").select("a", "b")


def connected_components(
    edges: DataFrame, *, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` in the edges (``a``, ``b``) with its ``component`` and the component's ``size``.

    A component is identified by its smallest node. Uses randomised contraction (Boegeholz, Brand and
    Todor, ICDE 2020): each iteration merges every node into the node with the lowest random priority
    that is reachable through a single task's edges. This shrinks any graph, even a chain, by a constant factor.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    edges = materialize(edges.select("a", "b").distinct())
    while not mappings or not edges.isEmpty():
        salt = F.lit(len(mappings))
        prioritised_edges = edges.withColumns(
            {f"{endpoint}_priority": F.xxhash64(salt, endpoint) for endpoint in "ab"}
        )
        candidates = prioritised_edges.mapInArrow(
            partial(_find_local_representatives, limit=edges_per_task),
            f"node {node_type}, leader {node_type}, priority bigint",
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min_by("leader", "priority").alias("leader")
            )
        )
        mappings.append(mapping)
        contracted_edges = _map_to_representatives(
            _map_to_representatives(edges, "a", mapping), "b", mapping
        ).filter("a <> b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    representatives = reduce(
        lambda acc, step: materialize(_map_to_representatives(step, "leader", acc)),
        reversed(mappings),
    )
    components = representatives.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("node").alias("size")
    )
    return skew_join(representatives, components, "leader").drop("leader")


def _map_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("leader").alias("_moved")
    )
    return (
        skew_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("_moved", column))
        .drop("_moved")
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Find a representative for each node in a partition, buffering fewer than ``2 * limit`` edges at a time."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, limit):
            buffer.append(batch.slice(start, limit))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= limit:
                yield _find_representatives(pa.concat_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _find_representatives(pa.concat_batches(buffer))


def _find_representatives(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-priority node in its connected component within this batch of edges."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[endpoints.indices] = np.concatenate(
        [edges["a_priority"], edges["b_priority"]]
    )
    order = np.argsort(priority)
    a, b = np.argsort(order)[endpoints.indices].reshape(2, -1)
    parent = np.arange(len(order))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(parent),
            "priority": priority[order][parent],
        }
    )


def find_hierarchy_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node, given one row per ``node`` with its ``parent``.

    A node is a root if its parent is null, itself or not in the table. ``root`` and ``depth`` are null if
    the path leads into a cycle. Uses pointer jumping: each iteration doubles the distance from every
    unresolved node to its known ancestor.
    """
    parents = nodes.selectExpr("node AS parent", "true AS known")
    initial = materialize(
        skew_join(
            nodes.withColumn("parent", F.coalesce("parent", "node")),
            parents,
            "parent",
            "left",
        )
        .withColumn("done", F.expr("known IS NULL OR parent = node"))
        .selectExpr(
            "node", "if(done, node, parent) AS top", "if(done, 0L, 1L) AS depth", "done"
        )
    )
    roots = initial.filter("done")
    resolved = initial.limit(0)
    unresolved = initial.filter("NOT done")
    prev_remaining = None
    remaining = unresolved.count()
    # Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes lead into a cycle.
    while remaining and remaining != prev_remaining:
        # Roots, usually most of the nodes, are excluded from the join: an unmatched ``top`` is a root.
        ancestors = resolved.unionByName(unresolved).toDF(
            "top", "next_top", "next_depth", "next_done"
        )
        updated = materialize(
            skew_join(unresolved, ancestors, "top", "left").selectExpr(
                "node",
                "coalesce(next_top, top) AS top",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_done, true) AS done",
            )
        )
        resolved = resolved.unionByName(updated.filter("done"))
        unresolved = updated.filter("NOT done")
        prev_remaining = remaining
        remaining = unresolved.count()
    all_nodes = roots.unionByName(resolved).unionByName(unresolved)
    return all_nodes.selectExpr(
        "node", "if(done, top, NULL) AS root", "if(done, int(depth), NULL) AS depth"
    )
