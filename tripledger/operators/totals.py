"""The four additive metrics stored per zone and hour, and the views derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, struct, try_divide, window

from tripledger.functions.amounts import exact_add, exact_sum
from tripledger.functions.times import hour_start
from tripledger.model import TOTALS_COLUMNS


def trip_aggregates() -> list[Column]:
    """Return the trip aggregates. The fare sum and count exclude null fares and include refunds."""
    return [
        count("*").alias("trip_count"),
        exact_sum("distance_milli_miles").alias("total_distance_milli_miles"),
        exact_sum("fare_cents").alias("total_fare_cents"),
        count("fare_cents").alias("fare_observed_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll totals up to a coarser grain."""
    return [exact_sum(name).alias(name) for name in TOTALS_COLUMNS]


def average_fare() -> Column:
    return try_divide("total_fare_cents", "fare_observed_count").alias("avg_fare_cents")


def compute_hourly_totals(
    trips: DataFrame, per: Sequence[str] = ("dataset_id",)
) -> DataFrame:
    """Aggregate trips by the `per` columns, pickup zone and UTC pickup hour."""
    hour = hour_start("pickup_at").alias("pickup_hour_utc")
    return trips.groupBy(*per, "pickup_zone_id", hour).agg(*trip_aggregates())


def sliding_totals(
    trips: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate trips per pickup zone over sliding windows of pickup time."""
    return (
        trips.groupBy(
            "pickup_zone_id", window("pickup_at", window_duration, slide_duration)
        )
        .agg(*trip_aggregates())
        .selectExpr(
            "pickup_zone_id",
            "window.start AS window_start",
            "window.end AS window_end",
            *TOTALS_COLUMNS,
        )
    )


def merge_totals(
    stored_totals: DataFrame, increment: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `increment` to the stored totals, returning only the keys present in `increment`."""
    previous_totals = stored_totals.select(
        *key, struct(*TOTALS_COLUMNS).alias("before")
    )
    return increment.join(previous_totals, list(key), "left").select(
        *key,
        *(exact_add(name, f"before.{name}").alias(name) for name in TOTALS_COLUMNS),
    )


def compute_hourly_trend(trips: DataFrame) -> DataFrame:
    """Return each dataset's hourly trip counts across all zones, numbered chronologically, with its peak."""
    # Window partitions stay small: a dataset has at most 8,784 hourly rows per year.
    dataset_window = Window.partitionBy("dataset_id")
    return (
        trips.groupBy("dataset_id", hour_start("pickup_at").alias("pickup_hour_utc"))
        .agg(count("*").alias("trip_count"))
        .select(
            "dataset_id",
            "pickup_hour_utc",
            row_number()
            .over(dataset_window.orderBy("pickup_hour_utc"))
            .cast("long")
            .alias("point_number"),
            "trip_count",
            F.max("trip_count").over(dataset_window).alias("peak_trip_count"),
        )
    )
