"""Event lineage, from source file and row through runs, rejections and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripledger.errors import NotFound
from tripledger.model import ALERTS, DATASETS, OUTCOMES, REJECTIONS, RUNS, TRIPS
from tripledger.operators.keys import (
    adaptive_lookup,
    prefilter_by_batch_keys,
    union_all,
)
from tripledger.sources.store import Snapshot

TABLES = (DATASETS, RUNS, TRIPS, REJECTIONS, ALERTS, OUTCOMES)


def trace(snapshot: Snapshot) -> DataFrame:
    """Return one lineage row per (dataset, event) that has a trip, rejection, outcome or alert.

    Each row has the source file and row number, the event's first and last run, its latest outcome
    and rejection reason, and run and alert counts. Outcomes of unknown runs have no dataset and are
    excluded.
    """
    return _build_lineage(*map(snapshot.read, TABLES))


def trace_dataset(snapshot: Snapshot, dataset_id: str) -> DataFrame:
    """Return the `trace` rows for one dataset, filtering each table by key."""
    datasets, runs, *others = (
        snapshot.read(table).filter(col("dataset_id") == dataset_id)
        for table in TABLES[:-1]
    )
    return _build_lineage(
        datasets,
        runs,
        *others,
        prefilter_by_batch_keys(snapshot.read(OUTCOMES), runs, ["run_id"]),
    )


def trace_run(snapshot: Snapshot, run_id: str) -> DataFrame:
    """Return the `trace` rows for events that have an outcome in the given run."""
    run = snapshot.read(RUNS).filter(col("run_id") == run_id).first()
    if run is None:
        raise NotFound(f"there is no run {run_id}")
    lineage = trace_dataset(snapshot, run.dataset_id)
    outcomes = snapshot.read(OUTCOMES)
    return lineage.join(
        outcomes.filter(col("run_id") == run_id), "event_id", "left_semi"
    ).select(*lineage.columns)


def _build_lineage(
    datasets: DataFrame,
    runs: DataFrame,
    trips: DataFrame,
    rejections: DataFrame,
    alerts: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Union trips, rejections, outcomes and alerts, and summarize each event in a single aggregation."""
    dataset_outcomes = adaptive_lookup(
        outcomes, runs.select("run_id", "dataset_id"), ["run_id"], "inner"
    )
    rejection_expr = (
        "struct(rejected_at, validation_policy_version, reason_code) AS rejection"
    )
    facts = [
        trips.selectExpr(*TRIPS.key, "source_row_number AS trip_row"),
        rejections.selectExpr(
            *TRIPS.key, "source_row_number AS rejected_row", rejection_expr
        ),
        dataset_outcomes.selectExpr(
            *TRIPS.key, "struct(recorded_at, run_id, outcome) AS visit"
        ),
        alerts.selectExpr(*TRIPS.key, "true AS alerted"),
    ]
    aggs = {
        "source_row_number": "coalesce(min(trip_row), min(rejected_row))",
        "has_trip": "count(trip_row) > 0",
        "run_count": "count(visit)",
        "first_run_id": "min(visit).run_id",
        "last_run_id": "max(visit).run_id",
        "last_outcome": "max(visit).outcome",
        "reason_code": "max(rejection).reason_code",
        "alert_count": "count(alerted)",
    }
    events = (
        union_all(facts)
        .groupBy("event_id", "dataset_id")
        .agg(*(expr(v).alias(k) for k, v in aggs.items()))
    )
    lineage = adaptive_lookup(
        events, datasets.select("dataset_id", "filename"), ["dataset_id"]
    )
    return lineage.select(*TRIPS.key, "filename", *aggs)
