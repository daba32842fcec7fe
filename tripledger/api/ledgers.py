"""API for datasets, runs, hourly totals and rejections."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tripledger.api import calls
from tripledger.api.calls import Page, validate_limit, validate_uuid, apply_filters
from tripledger.errors import InvalidArgument
from tripledger.jobs import admin
from tripledger.jobs.totals import read_hourly_totals
from tripledger.model import (
    DATASETS,
    OUTCOMES,
    REJECTIONS,
    RUN_STATES,
    RUNS,
    SOURCE_SCHEMA_VERSION,
    SOURCE_TYPE,
)
from tripledger.operators import dashboard
from tripledger.operators.catalog import with_run_status
from tripledger.operators.dashboard import TimeRange
from tripledger.operators.requests import (
    HOURLY_LIMIT,
    REJECTION_LIMIT,
    PageLimit,
    rejection_sort_key,
)
from tripledger.operators.runs import with_counters
from tripledger.sources.store import Store

CATALOG_LIMIT = PageLimit(default=50, maximum=100)


class HourlyPage(NamedTuple):
    """A page of hourly totals. Until a run completes, `dataset_complete` is false and totals may still grow."""

    items: list[Row]
    dataset_complete: bool


@lru_cache(maxsize=1024)
def _get_dataset_at_version(store: Store, version: int, dataset_id: str) -> Row:
    """Look up a dataset. Cached because every read of its rows starts here and commits are immutable."""
    snapshot = store.at(version)
    datasets_df, runs_df = (
        apply_filters(snapshot.read(table), dataset_id=dataset_id)
        for table in (DATASETS, RUNS)
    )
    return calls.found(with_run_status(datasets_df, runs_df), f"dataset {dataset_id}")


class Ledgers:
    """API for the store written by replays and the analytics consumer."""

    def __init__(self, store: Store):
        self.store = store

    def register_dataset(
        self,
        source_sha256: str,
        filename: str,
        source_size_bytes: int,
        source_type: str = SOURCE_TYPE,
        source_schema_version: str = SOURCE_SCHEMA_VERSION,
    ) -> tuple[Row, bool]:
        """Register a source file, returning its dataset and whether this call created it."""
        registration = {
            "source_type": source_type,
            "source_schema_version": source_schema_version,
            "source_sha256": source_sha256,
            "filename": filename,
            "source_size_bytes": source_size_bytes,
        }
        request_df = calls.create_request_df(
            self.store.spark, "REGISTER_DATASET", registration=registration
        )
        response = calls.collect_response(
            admin.register_datasets(self.store, request_df), f"register {filename}"
        )
        return response.dataset, response.result == "CREATED"

    def get_dataset(self, dataset_id: str) -> Row:
        """Return the dataset, including whether any run has completed and the state of its latest run."""
        return _get_dataset_at_version(
            self.store, self.store.latest().version, validate_uuid(dataset_id)
        )

    def list_datasets(
        self, limit: int | None = None, cursor: str | None = None
    ) -> Page:
        snapshot = self.store.latest()
        page_size = validate_limit(limit, CATALOG_LIMIT)
        datasets_df = snapshot.read(DATASETS)
        page_df = calls.get_latest_before_cursor(
            datasets_df, "created_at", col("dataset_id"), cursor, page_size
        )
        return calls.collect_page(
            with_run_status(page_df, snapshot.read(RUNS)), page_size
        )

    def create_run(self, dataset_id: str) -> Row:
        request_df = calls.create_request_df(
            self.store.spark, "CREATE_RUN", dataset_id=validate_uuid(dataset_id)
        )
        return calls.collect_response(
            admin.create_runs(self.store, request_df), f"replay {dataset_id}"
        ).run

    def get_run(self, run_id: str) -> Row:
        """Return the run with its current counters from the outcome ledger."""
        snapshot = self.store.latest()
        runs_df, outcomes_df = (
            apply_filters(snapshot.read(table), run_id=validate_uuid(run_id))
            for table in (RUNS, OUTCOMES)
        )
        return calls.found(with_counters(runs_df, outcomes_df), f"run {run_id}")

    def list_runs(
        self,
        dataset_id: str | None = None,
        state: str | None = None,
        limit: int | None = None,
        cursor: str | None = None,
    ) -> Page:
        """Return a page of runs, newest first. Outcomes are counted only for the runs on the page."""
        if state and state not in RUN_STATES:
            raise InvalidArgument(f"{state!r} is not a run state")
        snapshot = self.store.latest()
        page_size = validate_limit(limit, CATALOG_LIMIT)
        dataset_id = dataset_id and validate_uuid(dataset_id)
        runs_df = apply_filters(snapshot.read(RUNS), dataset_id=dataset_id, state=state)
        page_df = calls.get_latest_before_cursor(
            runs_df, "created_at", col("run_id"), cursor, page_size
        )
        outcomes_df = snapshot.read_for(OUTCOMES, page_df, ["run_id"])
        return calls.collect_page(with_counters(page_df, outcomes_df), page_size)

    def complete_run(self, run_id: str, expected_input_count: int) -> Row:
        """Complete a RUNNING run if its outcome count equals `expected_input_count`."""
        return self._move(
            run_id, "COMPLETE_RUN", expected_input_count=expected_input_count
        )

    def cancel_run(self, run_id: str) -> Row:
        return self._move(run_id, "CANCEL_RUN")

    def fail_run(self, run_id: str) -> Row:
        return self._move(run_id, "FAIL_RUN")

    def zone_hourly(
        self,
        dataset_id: str,
        time_range: TimeRange,
        pickup_zone_id: int | None = None,
        limit: int | None = None,
    ) -> HourlyPage:
        """Return the first page of hourly totals in the range, ordered by hour and then zone."""
        totals_df = self._totals(dataset_id, time_range, pickup_zone_id)
        page_size = validate_limit(limit, HOURLY_LIMIT)
        dataset = self.get_dataset(dataset_id)
        items = totals_df.orderBy("pickup_hour_utc", "pickup_zone_id").take(page_size)
        return HourlyPage(items, dataset.has_completed_run)

    def range_summary(
        self, dataset_id: str, time_range: TimeRange, pickup_zone_id: int | None = None
    ) -> Row:
        """Return summary metrics for the entire range, regardless of page limits."""
        return dashboard.range_summary(
            self._totals(dataset_id, time_range, pickup_zone_id)
        ).first()

    def trend(
        self, dataset_id: str, time_range: TimeRange, pickup_zone_id: int | None = None
    ) -> list[Row]:
        """Return hourly trip counts in chronological order. A range spans at most 8,784 hours."""
        return dashboard.build_trend_points(
            self._totals(dataset_id, time_range, pickup_zone_id)
        ).collect()

    def list_rejections(
        self, dataset_id: str, limit: int | None = None, cursor: str | None = None
    ) -> Page:
        page_size = validate_limit(limit, REJECTION_LIMIT)
        dataset_id = self.get_dataset(dataset_id).dataset_id
        rejections_df = apply_filters(
            self.store.latest().read(REJECTIONS), dataset_id=dataset_id
        )
        page_df = calls.get_latest_before_cursor(
            rejections_df, "rejected_at", rejection_sort_key(), cursor, page_size
        )
        return calls.collect_page(page_df, page_size)

    def _move(self, run_id: str, operation: str, **arguments: int) -> Row:
        request_df = calls.create_request_df(
            self.store.spark, operation, run_id=validate_uuid(run_id), **arguments
        )
        calls.collect_response(
            admin.transition_runs(self.store, request_df),
            f"apply {operation} to {run_id}",
        )
        return self.get_run(run_id)

    def _totals(
        self, dataset_id: str, time_range: TimeRange, pickup_zone_id: int | None
    ) -> DataFrame:
        if pickup_zone_id is not None and pickup_zone_id < 1:
            raise InvalidArgument("a pickup zone must be positive")
        totals_df = read_hourly_totals(self.store.latest()).filter(
            time_range.holds("pickup_hour_utc")
        )
        return apply_filters(
            totals_df,
            dataset_id=validate_uuid(dataset_id),
            pickup_zone_id=pickup_zone_id,
        )
