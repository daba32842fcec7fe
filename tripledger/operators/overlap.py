"""Detect rides duplicated across files. Event ids are file-specific, so they cannot be used for this."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from tripledger.execution import materialize
from tripledger.operators.keys import lookup, adaptive_lookup

# Nullable columns are wrapped in a struct to make the join key null-safe.
RIDE_KEY = (
    "pickup_at",
    "dropoff_at",
    "pickup_zone_id",
    "distance_milli_miles",
    "optional_values",
)


def _with_ride_key(trips: DataFrame) -> DataFrame:
    return trips.withColumn("optional_values", struct("dropoff_zone_id", "fare_cents"))


def find_cross_dataset_duplicates(trips: DataFrame) -> DataFrame:
    """Return trips whose ride was first ingested by another dataset, with the original's ids."""
    rides = _with_ride_key(trips)
    duplicated_rides = (
        rides.groupBy(*RIDE_KEY, "dataset_id")
        .agg(expr("min(struct(ingested_at, dataset_id, event_id)) AS original"))
        .groupBy(*RIDE_KEY)
        .agg(expr("min(original) AS original"), expr("count(*) AS dataset_count"))
        .filter("dataset_count > 1")
    )
    return (
        lookup(rides, materialize(duplicated_rides), RIDE_KEY, "inner")
        .filter("dataset_id <> original.dataset_id")
        .selectExpr(
            "dataset_id",
            "event_id",
            "original.dataset_id AS original_dataset_id",
            "original.event_id AS original_event_id",
            "dataset_count",
        )
    )


def group_overlapping_datasets(trips: DataFrame) -> DataFrame:
    """Return each dataset's group of directly or transitively overlapping datasets, and its size.

    A ride's owner is the smallest `dataset_id` that contains it. Linking each dataset to the owner
    yields the same connected components as linking all pairs, and counting rides only for their
    owner avoids double counting.
    """
    ride_counts = materialize(
        _with_ride_key(trips).groupBy(*RIDE_KEY, "dataset_id").count()
    )
    owners = ride_counts.groupBy(*RIDE_KEY).agg(
        F.min("dataset_id").alias("owner"), count("*").alias("holders")
    )
    edges = materialize(
        adaptive_lookup(
            ride_counts, materialize(owners.filter("holders > 1")), RIDE_KEY
        )
        .withColumn("owner", coalesce("owner", "dataset_id"))
        .groupBy("dataset_id", "owner")
        .agg(expr("sum(count) AS trips"), expr("count_if(dataset_id = owner) AS rides"))
    )
    components = find_connected_components(
        edges.selectExpr("dataset_id AS high", "owner AS low")
    )
    members = (
        edges.groupBy("dataset_id")
        .agg(expr("sum(trips) AS trips"), expr("sum(rides) AS rides"))
        .join(components.withColumnRenamed("high", "dataset_id"), "dataset_id", "left")
        .withColumn("group_id", coalesce("low", "dataset_id"))
    )
    group_totals = members.groupBy("group_id").agg(
        expr("count(*) AS group_datasets"),
        expr("sum(trips) AS group_trips"),
        expr("sum(rides) AS group_rides"),
    )
    return lookup(members, group_totals, ["group_id"]).select(
        "dataset_id", *group_totals.columns
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (`high`, `low`) edges until `low` is the smallest node of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten long chains geometrically.
    """
    edges = edges.filter("high <> low")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    edges_with_min = lookup(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"]
    )
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    edges_with_min = lookup(edges, min_neighbours, ["high"])
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
