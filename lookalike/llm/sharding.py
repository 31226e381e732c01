"""Shard assignment by weighted rendezvous hashing over regions, racks and shards, using only Spark expressions.

At each level, every child samples an exponential arrival time from a hash of the document key and the child's
name, with its weight as the rate, and the earliest child is selected (CRUSH straw buckets; Weil et al., 2006).
Siblings sample independently, so documents move between two subtrees only if one of their weights changes.

Adding a shard would still redistribute documents within the subtree that grows. To avoid this, a layout can
reserve vacant shards, which count towards their ancestors' weights but are never selected: their subtree's
arrival is delayed until its first active shard arrives. The exponential distribution is memoryless, so every
active shard still gets its exact share, and activating a vacant shard or adding a region only moves documents
into the new shards.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from math import inf
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName, deterministic_uniform
from lookalike.llm.corpus import read_documents
from lookalike.operators.ordering import with_running_total

TOPOLOGY_LEVELS = ("region", "rack", "number")
RECORD_OVERHEAD_BYTES = 16


class Shard(NamedTuple):
    """A leaf of the topology tree. It receives documents in proportion to its weight, or none if it is vacant."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    shards: int, *, shards_per_rack: int = 5, racks_per_region: int = 2
) -> list[Shard]:
    """Build equal-weight shards numbered from 0, filling racks in order and padding the last region with vacant shards."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            number,
            vacant=number >= shards,
        )
        for number in range(-(-shards // shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: ColumnOrName, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for each key, determined only by the key, layout and seed. Null is a valid key."""
    if all(shard.vacant for shard in layout) or not all(
        0 < shard.weight < inf for shard in layout
    ):
        raise ValueError(
            "a layout needs a shard that is not vacant, and positive weights"
        )
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("a layout must not use a shard number twice")
    leaf_depth = len(TOPOLOGY_LEVELS) - 1

    def sample_exponential(node: Column, depth: int) -> Column:
        return (
            -F.log1p(
                -deterministic_uniform(seed, TOPOLOGY_LEVELS[depth], key, node["name"])
            )
            / node["weight"]
        )

    def compute_arrival(node: Column, depth: int) -> Column:
        delay = F.lit(inf)
        if depth < leaf_depth:
            first_active_time = F.array_min(
                F.transform(
                    node["children"], lambda child: compute_arrival(child, depth + 1)
                )
            )
            delay = first_active_time - F.array_min(
                F.transform(
                    node["children"], lambda child: sample_exponential(child, depth + 1)
                )
            )
        return sample_exponential(node, depth) + F.when(node["full"], 0.0).otherwise(
            delay
        )

    def find_earliest_index(nodes: Column, depth: int) -> Column:
        arrivals = F.transform(
            nodes,
            lambda node, idx: F.struct(
                compute_arrival(node, depth), idx.alias("place")
            ),
        )
        return F.array_min(arrivals)["place"]

    def select_shard(nodes: Column, depth: int) -> Column:
        selected_node = nodes[find_earliest_index(nodes, depth)]
        if depth == leaf_depth:
            return selected_node["name"].cast("int")
        # Bind the node to a lambda argument so it is evaluated once, however often the next level references it.
        return F.transform(
            F.array(selected_node),
            lambda node: select_shard(node["children"], depth + 1),
        )[0]

    return select_shard(
        F.from_json(
            F.lit(json.dumps(_build_subtrees(layout, TOPOLOGY_LEVELS))),
            _tree_type(len(TOPOLOGY_LEVELS)),
        ),
        0,
    )


def _build_subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    get_name, nodes = attrgetter(levels[0]), []
    for name, group in groupby(sorted(shards, key=get_name), get_name):
        node_shards = list(group)
        node = {
            "name": str(name),
            "weight": sum(s.weight for s in node_shards),
            "full": not any(s.vacant for s in node_shards),
        }
        nodes.append(
            node
            | (
                {"children": _build_subtrees(node_shards, levels[1:])}
                if levels[1:]
                else {}
            )
        )
    return nodes


def _tree_type(height: int) -> str:
    children_field = f", children {_tree_type(height - 1)}" if height > 1 else ""
    return f"array<struct<name string, weight double, full boolean{children_field}>>"


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Return each row as a ``row`` struct with its ``shard`` and its ``slot`` within that shard.

    Slots are contiguous from 0, in pseudorandom order. Rows with equal or null keys share a shard and get
    adjacent slots, ordered by their other columns, which must therefore be sortable. No task has to hold an
    entire shard. Empty input returns no rows.
    """
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key, layout, seed).alias("shard"),
        deterministic_uniform(seed, "slot", key).alias("draw"),
    )
    return with_running_total(
        sharded_df, ["shard"], ["draw", "row"], F.lit(1), "slot", split_ties=True
    ).drop("draw")


def write_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    folder: str,
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write the documents to a new folder as Parquet partitioned by shard, replacing any existing ``shard`` column."""
    sharded_df = docs.withColumn("shard", shard_for_key(key, layout, seed))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def shard_assignments(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to after adding one more shard.

    ``size`` and ``text_crc32`` describe the document's record, with null text treated as empty. ``law`` is
    always ``key``, meaning that placement depends only on the document ID and the number of shards.
    """
    text = F.coalesce("text", F.lit(""))
    record_size = F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    records_df = read_documents(spark, data_dir).select(
        "doc_id", record_size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    scaled_out_shard = shard_for_key(
        F.col("row.doc_id"), build_uniform_layout(shards + 1)
    )
    sharded_df = assign_shards(records_df, build_uniform_layout(shards))
    return sharded_df.select(
        "row.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )
