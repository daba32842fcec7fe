"""Mobility analytics: zone reports, fare baselines, demand forecasting and anomaly detection."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tripledger.learning import anomalies, clusters, fare_model, forecast, thresholds
from tripledger.model import TRIPS, ZONES
from tripledger.operators import zones
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import read_table, read_tables


def borough_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip totals and the busiest zone per borough and local date."""
    return zones.compute_daily_borough_totals(
        *read_tables(spark, data_dir, TRIPS, ZONES)
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, median duration and average fare per origin-destination zone pair."""
    return zones.compute_route_stats(read_table(spark, data_dir, TRIPS))


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate upper quantiles of fare, distance and duration per pickup zone."""
    return thresholds.compute_zone_quantiles(read_table(spark, data_dir, TRIPS))


def clipped_fare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a high-fare threshold per pickup zone, using sigma clipping to exclude outliers."""
    return thresholds.compute_clipped_fare_thresholds(
        read_table(spark, data_dir, TRIPS)
    )


def fare_model_residuals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a fare model, and flag trips that cost more than twice the predicted fare."""
    trips = read_table(spark, data_dir, TRIPS)
    model = fare_model.fit(trips)
    if model:
        model.save(open_working_store(spark, root=output))
    return fare_model.score(trips, model)


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    training_days: int = 24,
    forecast_days: int = 7,
) -> DataFrame:
    """Return predicted and actual trip counts per zone for each hour after the training period."""
    tables = read_tables(spark, data_dir, TRIPS, ZONES)
    return forecast.forecast_hourly_trips(*tables, start, training_days, forecast_days)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by their time-of-day demand profile."""
    return clusters.cluster_zones(read_table(spark, data_dir, TRIPS))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined anomaly score per trip from route, hour, distance, duration and fare."""
    trips = read_table(spark, data_dir, TRIPS)
    return anomalies.score(trips, anomalies.fit(trips), in_model=True)
