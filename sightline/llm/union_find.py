"""Connected components by union-find, within a task and across tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from sightline.llm.joins import broadcast_or_salted_join
from sightline.llm.tasks import map_batches, map_groups
from sightline.sources.workspace import keeps_only_result, materialize

FOREST_SCHEMA = "node bigint, root bigint"
# What one block of a similarity join found out about a node: another that it is connected with,
# and how many rows it is linked to there. This grows with the nodes, not with the pairs.
LINK_RESULT_SCHEMA = f"{FOREST_SCHEMA}, links bigint"


def union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the sets of ``left[i]`` and ``right[i]``. ``parent`` maps each item to its set's least."""
    while (apart := parent[left] != parent[right]).any():
        left = parent[left[apart]]
        right = parent[right[apart]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := parent[parent]) != parent).any():
            parent = compressed
    return parent


@keeps_only_result
def union_find(edges: DataFrame, shard_edges: int = 250_000) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node it is connected with. Roots get no row.

    ``edges`` has two columns of whole numbers without nulls. Each step divides the edges by their
    larger end into shards of about ``shard_edges`` and replaces a shard by its union-find forest.
    Pointers then jump across shards, until every node points straight at a root. A node with very
    many neighbours stays spread over all shards.
    """

    def contract(table: pa.Table) -> pa.Table:
        return pa.table(_spanning_forest(table))

    pairs = edges.toDF("node", "root").filter(col("node") != col("root"))
    forest = map_batches(
        pairs, lambda batches: map(_spanning_forest, batches), FOREST_SCHEMA
    )
    while True:
        forest = materialize(forest, "forest")
        shard_ct = max(math.ceil(forest.count() / shard_edges), 1)
        sharded = forest.withColumn("shard", pmod(xxhash64("node"), lit(shard_ct)))
        forest = map_groups(sharded, ["shard"], contract, FOREST_SCHEMA)
        if shard_ct == 1:
            return forest
        forest = materialize(forest, "forest")
        if _is_flat(forest):
            return forest
        onward = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        jumped = broadcast_or_salted_join(
            forest, materialize(onward, "onward"), "root", "node"
        )
        forest = jumped.select("node", coalesce("onward", "root").alias("root"))


def deduplicate_nodes(items: DataFrame, id_column: str) -> DataFrame:
    """Each non-null ``node`` of the items with its number of ``copies`` and their ``first_id``."""
    by_node = items.filter(col("node").isNotNull()).groupBy("node")
    return by_node.agg(count("*").alias("copies"), F.min(id_column).alias("first_id"))


def label_components(
    items: DataFrame, id_column: str, findings: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to items, from the stored ``FINDINGS``.

    An item's ``node`` stands for its content. Items with one node are linked to each other, and
    those with a null node to nothing.
    """
    links = findings.groupBy("node").agg(F.sum("links").alias("links"))
    related = (
        deduplicate_nodes(items, id_column)
        .join(links, "node", "left")
        .filter((col("copies") > 1) | col("links").isNotNull())
        .join(union_find(findings.select("node", "root")), "node", "left")
        .select(
            "node",
            "first_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    related = materialize(related, "related")
    names = related.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = broadcast_or_salted_join(
        related, materialize(names, "names"), "root", "node"
    ).drop("root", "first_id")
    component_id = coalesce("component_id", id_column)
    return broadcast_or_salted_join(
        items, materialize(named, "labels"), "node", id_column
    ).select(
        *items.columns,
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(id_column)).alias("kept"),
    )


def _spanning_forest(edges: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    ends = np.concatenate(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], dtype=np.int64
    )
    nodes, places = np.unique(ends, return_inverse=True)
    roots = nodes[union_sets(np.arange(len(nodes)), *np.split(places, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_flat(forest: DataFrame) -> bool:
    """Whether each node that has a pointer has only that one, and none points at it."""
    ends = forest.select(posexplode(array("root", "node")).alias("points", "end"))
    uses = ends.groupBy("end").agg((F.max("points") * count("*")).alias("uses"))
    return uses.filter(col("uses") > 1).isEmpty()
