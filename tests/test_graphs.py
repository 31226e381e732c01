"""Tests for connected components and hierarchy roots, checked against pure-Python reference results."""

import random

import pyarrow as pa
import pytest

from lookalike.operators.graphs import (
    connected_components,
    find_hierarchy_roots,
    build_shared_value_edges,
)
from tests.comparison import collect_sorted_tuples


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(("name_of", "edges_per_task"), [(int, 40), (str, 1_000_000)])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, name_of, edges_per_task
):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1999, node) for node in range(1000, 1250)]
    random_edges = [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(200)
    ]
    edges = [
        (name_of(a), name_of(b))
        for a, b in chain + star + random_edges + chain[:9] + [(9000, 9000)]
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    )
    assert collect_sorted_tuples(
        connected_components(edges_df, edges_per_task=edges_per_task)
    ) == reference_connected_components(edges)


def test_empty_graph_has_no_components(spark):
    assert (
        collect_sorted_tuples(
            connected_components(spark.range(0).selectExpr("id AS a", "id AS b"))
        )
        == []
    )


def test_shared_value_produces_one_edge_per_additional_node(spark):
    members_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS phone"
    )
    assert collect_sorted_tuples(
        build_shared_value_edges(members_df, "id", "phone")
    ) == [(node, 0) for node in range(3, 3000, 3)]


def test_find_hierarchy_roots_handles_deep_chains_dangling_parents_and_cycles(spark):
    parents = {node: node - 1 for node in range(70)} | {100: None, 101: 101, 102: 101}
    parents |= {200: 201, 201: 202, 202: 200, 203: 202, 300: 301, 301: 300}
    nodes_df = spark.createDataFrame(
        pa.table({"node": list(parents), "parent": list(parents.values())})
    )
    assert collect_sorted_tuples(find_hierarchy_roots(nodes_df)) == [
        *((node, 0, node) for node in range(70)),
        *((100, 100, 0), (101, 101, 0), (102, 101, 1)),
        *((node, None, None) for node in (200, 201, 202, 203, 300, 301)),
    ]
