"""Cluster pickup zones by their distribution of trips over local hour of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, lit

from tripledger.errors import IntegrityError
from tripledger.execution import checkpoint
from tripledger.functions.times import local_hour
from tripledger.model import SOURCE_TIME_ZONE

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-12
SEEDS = range(20)


def build_daily_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return `peak_hour` and `profile` (trip share per local hour) for zones with at least `min_trips` trips."""
    return (
        trips.groupBy(
            "pickup_zone_id", local_hour("pickup_at", SOURCE_TIME_ZONE).alias("hour")
        )
        .count()
        .groupBy("pickup_zone_id")
        .agg(
            expr("sum(count) AS trips"),
            expr("min_by(hour, (-count, hour)) AS peak_hour"),
            expr("map_from_entries(collect_list((hour, count))) AS by_hour"),
        )
        .filter(col("trips") >= min_trips)
        .selectExpr(
            "* EXCEPT (by_hour)",
            "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / trips) AS profile",
        )
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Assign zones to non-empty k-means clusters, numbered in order of their lowest zone id.

    Returns fewer than `num_clusters` clusters only if there are fewer distinct profiles.
    """
    # A fixed row order makes the seeded initialization, and therefore the result, deterministic.
    profiles = checkpoint(
        build_daily_profiles(trips, min_trips).orderBy("pickup_zone_id")
    )
    distinct_profiles = (
        profiles.select("profile").distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_profiles) <= num_clusters:
        centroids = [row.profile for row in distinct_profiles]
    else:
        centroids = _fit_centroids(profiles, num_clusters)

    distances_expr = """transform(centres, centre -> sqrt(aggregate(
                       zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (x, y) -> x + y)))"""
    assignments = (
        profiles.withColumn("centres", lit(centroids).cast("array<array<double>>"))
        .withColumn("distances", expr(distances_expr))
        .withColumn("centre_distance", array_min("distances"))
        .withColumn("centre", expr("array_position(distances, centre_distance)"))
    )
    cluster_ids = (
        assignments.groupBy("centre")
        .agg(F.min("pickup_zone_id").alias("lowest_zone"))
        .selectExpr(
            "sort_array(collect_list((lowest_zone, centre))).centre AS in_order"
        )
        .selectExpr("posexplode(in_order) AS (cluster_id, centre)")
    )
    return assignments.join(cluster_ids, "centre").select(
        "pickup_zone_id", "trips", "peak_hour", "cluster_id", "centre_distance"
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means, retrying with a new seed if it does not converge or, rarely, leaves a cluster empty."""
    features = profiles.select(array_to_vector("profile").alias("features"))
    for seed in SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS
        ).fit(features)
        summary = model.summary
        if (
            summary.numIter < MAX_ITERATIONS
            and sum(map(bool, summary.clusterSizes)) == num_clusters
        ):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise IntegrityError(f"k-means found no {num_clusters} stable, non-empty clusters")
