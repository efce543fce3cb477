"""Resolve cookies to viewers and cluster placements by audience overlap."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from sightline.operators.counts import count_rows, sums
from sightline.operators.event_table import read_events, read_impressions
from sightline.operators.events import IMPRESSION, is_event
from sightline.operators.graph import connected_components
from sightline.operators.similarity import SimilarityThreshold, cluster_similar_sets
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.tables import read_table
from sightline.sources.workspace import materialize

AUDIENCE_OVERLAP_THRESHOLD = SimilarityThreshold(
    min_shared=3, min_jaccard=Fraction(1, 4)
)


def cluster_cookies(events: DataFrame) -> DataFrame:
    """Map each ``uid`` to ``cluster_uid``, the smallest one connected to it by shared accounts.

    Each account is represented by its smallest cookie ID, and its other cookies link to that one,
    so a multi-device account adds one edge per device rather than one per pair. ``own_ct`` is the
    number of accounts that a cookie represents.
    """
    id_pairs = materialize(
        events.select("uid", "acct").dropna(subset="uid").distinct(), "cookies"
    )
    sign_ins = id_pairs.filter(col("acct").isNotNull())
    accounts = aggregate_for_skew_join(
        sign_ins, "acct", F.min("uid").alias("first_uid")
    )
    roots = connected_components(
        sign_ins.join(accounts, "acct").select("uid", "first_uid")
    )
    cookies = (
        id_pairs.select("uid", lit(0).alias("own_ct"))
        .union(accounts.select("first_uid", lit(1)))
        .groupBy("uid")
        .agg(*sums("own_ct"))
        .join(roots.withColumnRenamed("node", "uid"), "uid", "left")
        .select("uid", coalesce("root", "uid").alias("cluster_uid"), "own_ct")
    )
    return materialize(cookies, "clusters")


def viewer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cookies into viewers by shared sign-ins, with cookie and account counts for each."""
    cookies = cluster_cookies(read_events(spark, data_dir, "uid", "acct"))
    sizes = aggregate_for_skew_join(
        cookies,
        "cluster_uid",
        count("*").alias("uid_ct"),
        F.sum("own_ct").alias("acct_ct"),
    )
    return cookies.join(sizes, "cluster_uid").select(
        "uid", "cluster_uid", "uid_ct", "acct_ct"
    )


def campaign_viewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, cookie reach and deduplicated viewer reach per campaign."""
    events = read_events(spark, data_dir, "uid", "acct", "creative").dropna(
        subset="uid"
    )
    imp_creative = when(is_event(IMPRESSION), col("creative")).alias("creative")
    counts = materialize(
        count_rows(events, ["uid", "acct", imp_creative], "imp_ct"), "contacts"
    )
    creatives = read_table(spark, data_dir, "creatives").dropna(subset="campaign")
    return (
        counts.join(creatives, "creative")
        .groupBy("campaign", "uid")
        .agg(*sums("imp_ct"))
        .join(cluster_cookies(counts), "uid")
        .groupBy("campaign")
        .agg(
            *sums("imp_ct"),
            count("*").alias("cookie_reach"),
            count_distinct("cluster_uid").alias("viewer_reach"),
        )
    )


def placement_traffic_rings(
    spark: SparkSession,
    data_dir: str,
    threshold: SimilarityThreshold = AUDIENCE_OVERLAP_THRESHOLD,
) -> DataFrame:
    """Find clusters of placements with high cookie overlap, an indicator of purchased traffic.

    By default, two placements are linked if they share at least three cookies and have a Jaccard
    similarity of at least 1/4. A ring is a connected component of the resulting graph.
    """
    visits = (
        read_impressions(spark, data_dir, "uid").select("placement", "uid").dropna()
    )
    rings = cluster_similar_sets(visits, threshold).toDF(
        "placement", "ring_placement", "link_ct"
    )
    rings = materialize(rings, "rings")
    sizes = aggregate_for_skew_join(
        rings, "ring_placement", count("*").alias("ring_size")
    )
    return rings.join(sizes, "ring_placement").select(
        "placement", "ring_placement", "ring_size", "link_ct"
    )
