"""Zone and borough reports aggregated across all datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, desc, expr

from tripledger.functions.times import duration_seconds, local_date
from tripledger.model import SOURCE_TIME_ZONE, TOTALS_COLUMNS, TRIPS
from tripledger.operators.keys import first_per_key, lookup, with_metrics
from tripledger.operators.ordering import integer_blocks, compute_percentiles
from tripledger.operators.totals import average_fare, rollup_aggregates, trip_aggregates

ROUTE_KEY = ("pickup_zone_id", "dropoff_zone_id")


def _with_zone_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    zone_names = zones.selectExpr(
        "location_id AS pickup_zone_id", "zone_name", "borough"
    )
    return df.join(zone_names, "pickup_zone_id", "left")


def compute_daily_borough_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute totals per borough and local pickup date, including the zone with the most trips."""
    pickup_date = local_date("pickup_at", SOURCE_TIME_ZONE).alias("pickup_date")
    busiest_zone = expr(
        "min_by(pickup_zone_id, (-trip_count, pickup_zone_id)) AS busiest_zone_id"
    )
    return (
        _with_zone_names(
            trips.groupBy("pickup_zone_id", pickup_date).agg(*trip_aggregates()), zones
        )
        .groupBy(expr("coalesce(borough, 'Unknown') AS borough"), "pickup_date")
        .agg(*rollup_aggregates(), busiest_zone)
        .select(
            "borough", "pickup_date", *TOTALS_COLUMNS, average_fare(), "busiest_zone_id"
        )
    )


def compute_route_stats(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, share of pickup zone trips, median duration and mean fare."""
    route_trips = trips.filter("dropoff_zone_id IS NOT NULL").withColumn(
        "duration", duration_seconds()
    )
    medians = compute_percentiles(
        route_trips, ROUTE_KEY, "duration", [50], integer_blocks("duration")
    )
    route_totals = route_trips.groupBy(*ROUTE_KEY).agg(
        expr("count(*) AS trip_count"), expr("avg(fare_cents) AS avg_fare_cents")
    )
    origin_counts = route_trips.groupBy("pickup_zone_id").agg(
        expr("count(*) AS departures")
    )
    return lookup(
        route_totals.join(medians, list(ROUTE_KEY)), origin_counts, ["pickup_zone_id"]
    ).selectExpr(
        *ROUTE_KEY,
        "trip_count",
        "trip_count / departures AS origin_share",
        "p50 AS median_duration_seconds",
        "avg_fare_cents",
    )


def compute_alert_rates(
    trips: DataFrame, alerts: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute each pickup zone's share of trips with an alert and its most frequently triggered rule."""
    zone_alerts = lookup(
        alerts, trips.select(*TRIPS.key, "pickup_zone_id"), TRIPS.key, "inner"
    )
    trip_counts = trips.groupBy("pickup_zone_id").agg(expr("count(*) AS trips"))
    alert_counts = zone_alerts.groupBy("pickup_zone_id").agg(
        count_distinct(*TRIPS.key).alias("alerted_trips"),
        count("rule_id").alias("alert_count"),
    )
    rule_counts = zone_alerts.groupBy("pickup_zone_id", "rule_id").count()
    top_rules = first_per_key(
        rule_counts, ["pickup_zone_id"], [desc("count"), "rule_id"]
    )
    return (
        with_metrics(
            _with_zone_names(trip_counts, zones), ["pickup_zone_id"], alert_counts
        )
        .join(top_rules, "pickup_zone_id", "left")
        .selectExpr(
            "pickup_zone_id",
            "zone_name",
            "borough",
            "trips",
            "alerted_trips",
            "alert_count",
            "alerted_trips / trips AS alert_rate",
            "rule_id AS top_rule_id",
        )
    )
