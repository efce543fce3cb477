"""Connected components and transitive closure for graphs stored as edge DataFrames.

Both algorithms iterate until convergence, in a number of iterations logarithmic in the longest
path. Each iteration is materialized in the shared workspace, so losing an executor only
recomputes part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.workspace import keeps_only_result, materialize


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has two non-null columns of the same type. Root nodes get no output row. Uses the
    alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), which never grows the edge count or collects adjacency lists.
    """
    a, b = (col(name) for name in edges.columns)
    links = edges.filter(a != b).select(
        greatest(a, b).alias("node"), least(a, b).alias("root")
    )
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_roots = aggregate_for_skew_join(edges, "node", F.min("root").alias("smallest"))
    joined = edges.join(min_roots.withColumnRenamed("node", "root"), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = aggregate_for_skew_join(edges, "node", F.min("root").alias("smallest"))
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = edges.join(min_roots, "node")
    return joined.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("link_ct")
    )
    return degrees.filter((col("points") == 1) & (col("link_ct") > 1)).isEmpty()


@keeps_only_result
def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs connected by a directed path of one or more edges. Cycles are allowed.

    ``edges`` has two non-null columns: source and destination. Each iteration self-joins the
    known paths, doubling the maximum path length covered.
    """
    src, dst = edges.columns
    paths = materialize(edges.distinct(), "paths")
    previous_ct, path_ct = 0, paths.count()
    while path_ct > previous_ct:
        next_paths = paths.toDF("_via", dst)
        extended_paths = (
            paths.toDF(src, "_via").join(next_paths, "_via").select(src, dst)
        )
        paths = materialize(paths.union(extended_paths).distinct(), "paths")
        previous_ct, path_ct = path_ct, paths.count()
    return paths
