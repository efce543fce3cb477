"""Exact clustering of sets by Jaccard similarity, without comparing all pairs."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sightline.operators.counts import count_rows
from sightline.operators.graph import connected_components
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.workspace import keeps_only_result, materialize

# The self-join on high-frequency items is salted, with each salt bucket sized for one task.
SETS_PER_SALT_BUCKET = 100
MAX_SALT_BUCKETS = 256
# An item is rare if it appears in at most this many sets.
RARE_ITEM_THRESHOLD = 32


class SimilarityThreshold(NamedTuple):
    """The minimum overlap and Jaccard similarity required to link two sets."""

    min_shared: int
    min_jaccard: Fraction

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check both thresholds for the given overlap and set sizes, using integer arithmetic."""
        union = size + other_size - overlap
        meets_jaccard = (
            overlap * self.min_jaccard.denominator >= union * self.min_jaccard.numerator
        )
        return (overlap >= self.min_shared) & meets_jaccard


@keeps_only_result
def cluster_similar_sets(
    members: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Cluster sets by the connected components of their similarity graph.

    ``members`` has two columns, set ID and item; duplicates are ignored. Returns one row per
    linked set: ``set_id``, the smallest ID in its cluster as ``cluster_id``, and its number of
    direct links as ``link_ct``.

    To avoid pair explosion, links are counted rather than enumerated among sets with identical
    shared items, and between sets linked by frequent items alone. Any other pair must share a
    rare item, and each rare item generates only a few pairs per set.
    """
    members = materialize(members.toDF("set_id", "item").distinct(), "members")
    frequencies = aggregate_for_skew_join(
        members, "item", count("*").alias("frequency")
    )
    members = materialize(members.join(frequencies, "item"), "members")

    groups = materialize(
        _group_equivalent_sets(members.withColumn("weight", lit(1)), likeness), "twins"
    )
    representatives = _select_representatives(groups)
    members = materialize(members.join(representatives, "set_id"), "members")
    is_frequent = col("frequency") > RARE_ITEM_THRESHOLD
    pairs = materialize(
        _links(members.withColumn("is_frequent", is_frequent), likeness), "similar"
    )
    rare_masked = members.withColumn("frequency", when(is_frequent, col("frequency")))
    edges = _build_symmetric_edges(pairs, representatives).unionByName(
        _build_frequent_item_edges(rare_masked, likeness)
    )
    edges = materialize(edges.withColumnRenamed("set_id", "leader"), "ties")

    roots = connected_components(edges.select("leader", "other")).withColumnRenamed(
        "node", "leader"
    )
    group_stats = aggregate_for_skew_join(
        edges.unionByName(roots, allowMissingColumns=True),
        "leader",
        F.sum("link_ct").alias("outer_link_ct"),
        F.min("root").alias("root"),
    )
    cluster_id = coalesce("root", "leader").alias("cluster_id")
    link_ct = col("twin_link_ct") + coalesce("outer_link_ct", lit(0))
    return (
        groups.join(group_stats, "leader", "left")
        .select("set_id", cluster_id, link_ct.alias("link_ct"))
        .filter(col("link_ct") > 0)
    )


def _group_equivalent_sets(
    members: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Group equivalent sets and assign each group a representative, ``leader``.

    Sets are equivalent if they have the same size and the same items with ``frequency`` above
    one, compared by a 128-bit hash. Each input set represents ``weight`` sets. Sets with too few
    shared items to meet the threshold are dropped.
    """
    shared_item = when(col("frequency") > 1, col("item"))
    digests = [bit_xor(xxhash64(lit(seed), shared_item)).alias(seed) for seed in "ab"]
    signature = struct(
        count("*").alias("size"), count(shared_item).alias("shared"), *digests
    )
    size = col("signature.size")
    shared_ct = col("signature.shared")
    sets = members.groupBy("set_id", "weight").agg(signature.alias("signature"))
    sets = sets.filter(likeness.is_met(shared_ct, size, shared_ct))
    groups = aggregate_for_skew_join(
        sets,
        "signature",
        F.min("set_id").alias("leader"),
        F.sum("weight").alias("twin_ct"),
    )
    other_set_ct = col("twin_ct") - col("weight")
    intra_group_link_ct = when(
        likeness.is_met(shared_ct, size, size), other_set_ct
    ).otherwise(0)
    return sets.join(groups, "signature").select(
        "set_id", "leader", "twin_ct", intra_group_link_ct.alias("twin_link_ct")
    )


def _select_representatives(groups: DataFrame) -> DataFrame:
    return groups.filter("set_id = leader").select(
        "set_id", col("twin_ct").alias("weight")
    )


def _build_symmetric_edges(pairs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Emit each pair in both directions: ``set_id``, ``other`` and its weight as ``link_ct``."""
    edges = pairs.toDF("set_id", "other").unionByName(pairs.toDF("other", "set_id"))
    return edges.join(representatives.toDF("other", "link_ct"), "other")


def _build_frequent_item_edges(
    members: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Summarize links due to frequent items alone as one edge per set to its group representative.

    Sets are grouped by size and frequent items. If two groups are linked, every set in one is
    linked to every set in the other.
    """
    groups = materialize(_group_equivalent_sets(members, likeness), "families")
    intra_edges = groups.select("set_id", "leader", "twin_link_ct").toDF(
        "set_id", "other", "link_ct"
    )
    if groups.isEmpty():
        return intra_edges
    representatives = _select_representatives(groups)
    rep_members = members.join(representatives, "set_id", "semi").withColumn(
        "is_frequent", lit(False)
    )
    inter_edges = _build_symmetric_edges(
        materialize(_links(rep_members, likeness), "similar"), representatives
    )
    inter_counts = aggregate_for_skew_join(
        inter_edges, "set_id", F.sum("link_ct")
    ).toDF("other", "outer_ct")
    link_ct = (col("link_ct") + coalesce("outer_ct", lit(0))).alias("link_ct")
    edges = intra_edges.join(inter_counts, "other", "left").select(
        "set_id", "other", link_ct
    )
    return edges.filter(col("link_ct") > 0).unionByName(
        inter_edges.withColumn("link_ct", lit(0))
    )


def _links(members: DataFrame, likeness: SimilarityThreshold) -> DataFrame:
    """Return each linked pair once, excluding pairs linked by ``is_frequent`` items alone.

    Candidates are verified by looking up the smaller set's items in the larger set.
    """
    items = members.filter(col("frequency") > 1).select("set_id", "item", "is_frequent")
    shared_items = (
        _generate_candidate_pairs(members, likeness)
        .withColumn("set_id", col("small.set_id"))
        .join(items, "set_id")
        .withColumn("set_id", col("large.set_id"))
        .join(items, ["set_id", "item"], "semi")
    )
    sizes = col("small.size"), col("large.size")
    return (
        shared_items.groupBy("small", "large")
        .agg(count("*").alias("shared"), count_if("is_frequent").alias("frequent"))
        .filter(likeness.is_met(col("shared"), *sizes))
        .filter(~likeness.is_met(col("frequent"), *sizes))
        .select(col("small.set_id").alias("one"), col("large.set_id").alias("other"))
    )


def _generate_candidate_pairs(
    members: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Generate a superset of the links by prefix and positional filtering (Xiao et al., WWW 2008).

    An item's suffix length, ``rest``, is the number of items in its set that are at least as
    frequent. The overlap of two sets is bounded by the smaller ``rest`` of their rarest shared
    item, so they are joined only on items whose ``rest`` can still meet the threshold. Very
    frequent items sort last and generate no candidates, but still count during verification.

    For pairs that need more than the minimum overlap, the prefix is extended by one item. Linked
    sets then match twice, which prunes the many pairs that share a single rare item by chance.
    Items marked ``is_frequent`` are excluded from the join, so one match is enough when they
    could supply the remaining overlap.
    """

    def can_meet_threshold(
        suffix_len: Column, size: Column, other_size: Column
    ) -> Column:
        return (suffix_len >= likeness.min_shared) & likeness.is_met(
            suffix_len + 1, size, other_size
        )

    set_window = Window.partitionBy("set_id")
    frequent_ct = F.sum(when(col("is_frequent"), col("item_ct")).otherwise(0))
    suffixes = count_rows(
        members, ["set_id", "frequency", "is_frequent"], "item_ct"
    ).select(
        "set_id",
        "frequency",
        frequent_ct.over(set_window).alias("frequent_ct"),
        F.sum("item_ct").over(set_window).alias("size"),
        F.sum("item_ct").over(set_window.orderBy(desc("frequency"))).alias("rest"),
    )
    # Upper bound: similarity is highest when the other set contains exactly the suffix items.
    prefixes = suffixes.filter(
        can_meet_threshold(col("rest"), col("size"), col("rest"))
    )
    probes = members.filter((col("frequency") > 1) & ~col("is_frequent"))
    probes = materialize(probes.join(prefixes, ["set_id", "frequency"]), "probes")

    def build_side(name: str, salt: Column) -> DataFrame:
        set_info = struct("size", "set_id", "frequent_ct").alias(name)
        suffix_len = col("rest").alias(f"{name}_rest")
        return probes.select("item", salt.alias("lane"), set_info, suffix_len)

    salt_ct = least(
        ceil(col("frequency") / SETS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)
    )
    sizes = col("small.size"), col("large.size")
    matches = (
        build_side("small", pmod(xxhash64("set_id"), salt_ct))
        .join(
            build_side("large", explode(sequence(lit(0), salt_ct - 1))),
            ["item", "lane"],
        )
        .filter(col("small") < col("large"))
        .filter(can_meet_threshold(least("small_rest", "large_rest"), *sizes))
    )
    max_frequent_overlap = least("small.frequent_ct", "large.frequent_ct")
    allows_single_match = likeness.is_met(
        greatest(lit(likeness.min_shared), max_frequent_overlap + 1), *sizes
    )
    pairs = count_rows(matches, ["small", "large"], "meeting_ct")
    return pairs.filter(allows_single_match | (col("meeting_ct") > 1)).drop(
        "meeting_ct"
    )
