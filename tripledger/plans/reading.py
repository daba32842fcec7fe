"""Read queries for the dashboard and API clients: totals, trends, counters and paginated listings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tripledger.jobs import lineage
from tripledger.jobs.totals import read_hourly_totals
from tripledger.model import (
    ALERTS,
    DATASETS,
    OUTCOMES,
    REJECTIONS,
    REQUESTS,
    RUN_COUNTER_COLUMNS,
    RUNS,
    TRIPS,
)
from tripledger.operators import dashboard, paging, requests, runs, totals
from tripledger.sources.store import Store, open_working_store
from tripledger.sources.tables import read_table, read_tables


def _load_requested_totals(
    spark: SparkSession, data_dir: str, store: str | None
) -> DataFrame:
    """Load hourly totals for the requested ranges from `store` if given, or aggregate them from trips."""
    api_requests = read_table(spark, data_dir, REQUESTS)
    if store:
        return requests.filter_to_requested_ranges(
            read_hourly_totals(Store(spark, store).latest()),
            api_requests,
            "pickup_hour_utc",
        )
    return totals.compute_hourly_totals(
        requests.filter_to_requested_ranges(
            read_table(spark, data_dir, TRIPS), api_requests, "pickup_at"
        )
    )


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    end: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Return summary metrics per dataset for pickups from `start` (inclusive) to `end` (exclusive)."""
    tables = read_tables(spark, data_dir, DATASETS, RUNS, TRIPS, ALERTS)
    return dashboard.summarize_datasets(*tables, dashboard.TimeRange(start, end))


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per dataset and pickup hour."""
    return totals.compute_hourly_trend(read_table(spark, data_dir, TRIPS))


def zone_hourly_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return a page of hourly zone totals for each request."""
    tables = read_tables(spark, data_dir, REQUESTS, DATASETS, RUNS)
    return requests.build_hourly_pages(
        *tables, _load_requested_totals(spark, data_dir, store)
    )


def range_totals_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return totals over each request's full time range, ignoring the page limit."""
    tables = read_tables(spark, data_dir, REQUESTS, DATASETS)
    return requests.compute_range_totals(
        *tables, _load_requested_totals(spark, data_dir, store)
    )


def rejection_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of rejections for each request, with the next-page cursor."""
    return requests.build_rejection_pages(
        *read_tables(spark, data_dir, REQUESTS, DATASETS, REJECTIONS)
    )


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's persisted outcomes, in total and by outcome type."""
    runs_with_counters = runs.with_counters(
        *read_tables(spark, data_dir, RUNS, OUTCOMES)
    )
    return runs_with_counters.select(
        "run_id", "dataset_id", "state", *RUN_COUNTER_COLUMNS
    )


def dataset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full dataset catalog, newest first."""
    return paging.paginate_datasets(*read_tables(spark, data_dir, DATASETS, RUNS))


def run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of runs for each filter combination."""
    return paging.get_first_run_pages(*read_tables(spark, data_dir, RUNS, OUTCOMES))


def alert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of alerts for each filter combination."""
    return paging.alert_pages(read_table(spark, data_dir, ALERTS))


def event_lineage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ledgers into a store and trace each event from its source file through runs and alerts."""
    return lineage.trace(
        open_working_store(spark, root=output).load(data_dir, *lineage.TABLES)
    )
