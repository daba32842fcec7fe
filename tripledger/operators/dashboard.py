"""Dashboard summary metrics for a range of pickup hours, converted to display units."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from tripledger.errors import InvalidArgument
from tripledger.functions import display
from tripledger.model import TOTALS_COLUMNS
from tripledger.operators.catalog import with_run_status
from tripledger.operators.keys import with_metrics
from tripledger.operators.requests import MAX_RANGE_DAYS
from tripledger.operators.totals import trip_aggregates


@dataclass(frozen=True)
class TimeRange:
    """A half-open interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise InvalidArgument("both ends of a range need a time zone")
        duration = self.end.astimezone(UTC) - self.start.astimezone(UTC)
        if not timedelta(0) < duration <= timedelta(days=MAX_RANGE_DAYS):
            raise InvalidArgument(
                f"a range must be ordered and at most {MAX_RANGE_DAYS} days long"
            )

    def holds(self, column: str) -> Column:
        return (col(column) >= self.start) & (col(column) < self.end)


def _summary_metrics() -> list[Column]:
    """Return the display columns for the totals and the `pickup_zones` count."""
    return [
        col("trip_count").alias("trips"),
        col("pickup_zones"),
        display.miles(col("total_distance_milli_miles")).alias("miles"),
        display.cents_to_dollars(col("total_fare_cents")).alias("fare_dollars"),
        col("fare_observed_count").alias("trips_with_fare"),
    ]


def summarize_datasets(
    datasets: DataFrame,
    runs: DataFrame,
    trips: DataFrame,
    alerts: DataFrame,
    pickup_range: TimeRange,
) -> DataFrame:
    """Return one row per dataset with trip metrics for `pickup_range`, all-time alert count and file size."""
    trip_metrics = (
        trips.filter(pickup_range.holds("pickup_at"))
        .groupBy("dataset_id")
        .agg(*trip_aggregates(), count_distinct("pickup_zone_id").alias("pickup_zones"))
    )
    alert_counts = alerts.groupBy("dataset_id").agg(count("*").alias("alert_count"))
    return with_metrics(
        with_run_status(datasets, runs), ["dataset_id"], trip_metrics, alert_counts
    ).select(
        "dataset_id",
        *_summary_metrics(),
        "alert_count",
        col("has_completed_run").alias("dataset_complete"),
        display.size_label(col("source_size_bytes")).alias("size_label"),
    )


def range_summary(totals: DataFrame) -> DataFrame:
    """Aggregate hourly totals into a single row of summary metrics, with zeros for empty input."""
    sums = (zeroifnull(F.sum(name)).alias(name) for name in TOTALS_COLUMNS)
    zone_count = count_distinct("pickup_zone_id").alias("pickup_zones")
    return totals.agg(*sums, zone_count).select(*_summary_metrics())


def build_trend_points(totals: DataFrame) -> DataFrame:
    """Return labelled hourly trip counts for the trend chart, in chronological order."""
    return (
        totals.groupBy("pickup_hour_utc")
        .agg(F.sum("trip_count").alias("trip_count"))
        .withColumn("label", display.format_utc_label(col("pickup_hour_utc")))
        .orderBy("pickup_hour_utc")
    )
