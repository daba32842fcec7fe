"""Forecast hourly demand per pickup zone.

A zone's forecast distributes its trip volume over the hours of the day. A high-volume zone's history
gives a reliable daily profile; a low-volume zone's is mostly noise, so the citywide profile is the
better estimate. James-Stein shrinkage estimates the weight of each from the data: variation between
hours that does not exceed day-to-day variation is not treated as seasonality, nor is a single spike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    timestamp_micros,
    try_divide,
    var_samp,
)

from tripledger.errors import InvalidArgument
from tripledger.execution import checkpoint
from tripledger.functions.times import HOUR, epoch_hour, timestamp_literal
from tripledger.operators.keys import lookup, with_metrics


def forecast_hourly_trips(
    trips: DataFrame,
    zones: DataFrame,
    start: datetime,
    train_days: int,
    forecast_days: int,
) -> DataFrame:
    """Train on `train_days` days from `start`, then predict hourly trips per zone for the next `forecast_days`.

    `actual_trips` for the forecast period is included for comparison and does not affect predictions.
    """
    if train_days < 2 or forecast_days < 1:
        raise InvalidArgument(
            "learning takes at least two days, and a forecast at least one"
        )
    first_hour = epoch_hour(timestamp_literal(start))
    train_hours = 24 * train_days
    total_hours = 24 * (train_days + forecast_days)

    def hour_to_timestamp(hour_offset: Column | int) -> Column:
        return timestamp_micros((first_hour + hour_offset) * HOUR)

    zone_ids = zones.selectExpr("location_id AS pickup_zone_id")
    hourly_counts = checkpoint(
        trips.filter(
            (col("pickup_at") >= hour_to_timestamp(0))
            & (col("pickup_at") < hour_to_timestamp(total_hours))
        )
        .groupBy("pickup_zone_id", (epoch_hour("pickup_at") - first_hour).alias("hour"))
        .agg(count("*").alias("actual_trips"))
    )
    baseline = _compute_daily_baseline(
        hourly_counts.filter(col("hour") < train_hours), zone_ids, train_days
    )
    forecast_grid = zone_ids.selectExpr(
        "*", f"explode(sequence({train_hours}L, {total_hours - 1}L)) AS hour"
    )
    return (
        with_metrics(forecast_grid, ["pickup_zone_id", "hour"], hourly_counts)
        .withColumn("hour_of_day", col("hour") % 24)
        .join(baseline, ["pickup_zone_id", "hour_of_day"])
        .select(
            "pickup_zone_id",
            hour_to_timestamp(col("hour")).alias("pickup_hour_utc"),
            "actual_trips",
            (col("smoothed") / train_days).alias("predicted_trips"),
        )
    )


def _compute_daily_baseline(
    history: DataFrame, zone_ids: DataFrame, train_days: int
) -> DataFrame:
    """Return the `smoothed` trip count per zone and hour of day, summed over the training period."""
    observed = history.groupBy("pickup_zone_id", expr("hour % 24 AS hour_of_day")).agg(
        expr("sum(actual_trips) AS seen"),
        # Variance of the sum, estimated from day-to-day variation.
        expr(
            f"({train_days} * sum(pow(actual_trips, 2)) - pow(sum(actual_trips), 2)) / {train_days - 1} AS noise"
        ),
    )
    grid = zone_ids.selectExpr("*", "explode(sequence(0L, 23L)) AS hour_of_day")
    grid = with_metrics(grid, ["pickup_zone_id", "hour_of_day"], observed)
    city_totals = grid.groupBy("hour_of_day").agg(
        expr("sum(seen) AS city"), expr("sum(noise) AS city_noise")
    )

    # Each window partition contains one zone's 24 hourly rows.
    zone_window = Window.partitionBy("pickup_zone_id")

    def shrink(count_col: str, variance_col: str, target_col: str) -> Column:
        residual = col(count_col) - col(target_col)
        noise_ratio = try_divide(
            avg(variance_col).over(zone_window), var_samp(residual).over(zone_window)
        )
        return col(target_col) + greatest(1 - noise_ratio, lit(0.0)) * residual

    return (
        lookup(grid, city_totals, ["hour_of_day"])
        .withColumns(
            {
                "city_mean": avg("city").over(zone_window),
                "zone_mean": avg("seen").over(zone_window),
            }
        )
        .withColumn("city", shrink("city", "city_noise", target_col="city_mean"))
        .withColumn(
            "like_city", expr("coalesce(try_divide(zone_mean * city, city_mean), 0)")
        )
        .withColumn("smoothed", shrink("seen", "noise", target_col="like_city"))
        .select("pickup_zone_id", "hour_of_day", "smoothed")
    )
