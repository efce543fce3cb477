"""Clustering of placements by audience similarity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    get,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from sightline.functions.agents import AGENT_CLASSES, extract_class_os
from sightline.models.fitting import fit_in_parallel
from sightline.operators.counts import count_rows, sums
from sightline.operators.event_table import read_impressions
from sightline.sources.workspace import materialize

AUDIENCE_SYSTEMS = tuple(
    dict.fromkeys(label.partition("/")[0] for label in AGENT_CLASSES)
)
# k-means converges to a local optimum, so run it with several seeds and keep the best model.
KMEANS_RESTARTS = 4


def placement_audience_segments(
    spark: SparkSession, data_dir: str, segment_ct: int = 5
) -> DataFrame:
    """Cluster placements with k-means on their share of impressions per operating system.

    Placements are weighted equally. ``centre_distance`` is the distance to the segment centroid;
    larger values indicate a less typical placement.
    """
    impressions = read_impressions(spark, data_dir)
    agent_counts = count_rows(impressions, ["placement", "clean_ua"], "imp_ct")
    os_shares = [
        F.sum(when(col("system") == os_name, col("imp_ct")).otherwise(0))
        / F.sum("imp_ct")
        for os_name in AUDIENCE_SYSTEMS
    ]
    placements = (
        agent_counts.withColumn("system", extract_class_os("clean_ua"))
        .groupBy("placement")
        .agg(*sums("imp_ct"), array(*os_shares).alias("profile"))
    )
    placements = materialize(placements, "profiles")
    distances = transform(_fit_centroids(placements, segment_ct), _distance_to)
    nearest_segment = array_position("distances", array_min("distances")).cast("int")
    assignments = placements.withColumn("distances", distances).withColumn(
        "segment_no", nearest_segment
    )
    assignments = materialize(assignments.drop("distances"), "segments")

    means = [avg(get("profile", i)) for i in range(len(AUDIENCE_SYSTEMS))]
    centroids = assignments.groupBy("segment_no").agg(array(*means).alias("centre"))
    # There is only one centroid per segment, so they are safe to broadcast.
    return assignments.join(broadcast(centroids), "segment_no").select(
        "placement",
        "imp_ct",
        "segment_no",
        _distance_to(col("centre")).alias("centre_distance"),
    )


def _distance_to(centre: Column) -> Column:
    diffs = zip_with("profile", centre, lambda share, mean: share - mean)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def _fit_centroids(placements: DataFrame, segment_ct: int) -> Column:
    """Return the centroids of the lowest-cost k-means run as a literal array of profiles."""
    if placements.isEmpty():
        return array().cast("array<array<double>>")
    features = placements.select(array_to_vector(col("profile")).alias("features"))

    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles having fewer distinct profiles than clusters.
        return KMeans(k=segment_ct, seed=seed, maxIter=50, tol=0.002, solver="row").fit(
            features
        )

    models = fit_in_parallel(placements.sparkSession, fit, range(KMEANS_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return array(*map(lit, sorted(best_model.clusterCenters(), key=tuple)))
