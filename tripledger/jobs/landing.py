"""Incremental load of trip files from a landing directory into a persistent store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tripledger.execution import materialize
from tripledger.jobs.replay import commit_file_events
from tripledger.jobs.totals import read_hourly_totals
from tripledger.model import (
    DATASETS,
    OUTCOMES,
    RUN_COUNTER_COLUMNS,
    RUNS,
    SOURCE_TYPE,
    Table,
)
from tripledger.operators import catalog, runs
from tripledger.operators.keys import anti_join, lookup, union_all, with_metrics
from tripledger.operators.totals import rollup_aggregates
from tripledger.sources.checksums import list_files
from tripledger.sources.store import Snapshot, Store
from tripledger.sources.trip_files import FILE_PATTERN, TripFiles

SWEEP_MARKER = "last_sweep"
LANDED_FILES = Table(
    "landed_files",
    key=("filename",),
    columns={
        "filename": "string",
        "sweep_number": "int",
        "result": "string",
        "file_sha256": "string",
        "missing_columns": "string",
        "dataset_id": "string",
        "run_id": "string",
        **RUN_COUNTER_COLUMNS,
    },
)


def sweep(store: Store, landing_dir: str, zones: DataFrame) -> Snapshot:
    """Replay each file whose name no earlier sweep has recorded, using one run per file.

    A file's `result` is CREATED, or EXISTING if a dataset with the same checksum already exists, in
    which case totals are unchanged. Unreadable files are REFUSED. Filenames are marked as processed
    only in the final commit, so the next sweep resumes a failed one under the same runs. Nothing is
    committed if there are no new files.
    """
    snapshot = store.latest()
    processed = snapshot.read(LANDED_FILES).selectExpr("filename AS file_name")
    files = TripFiles.take(
        anti_join(
            list_files(store.spark, landing_dir, FILE_PATTERN), processed, ["file_name"]
        )
    )
    if files.manifest.isEmpty():
        return snapshot

    file_runs = _open_runs(snapshot, files)
    committed = commit_file_events(store, files, zones, file_runs)
    outcomes = committed.read_for(OUTCOMES, file_runs, ["run_id"])
    sweep_number = snapshot.marks.get(SWEEP_MARKER, 0) + 1
    report = (
        files.manifest.selectExpr(
            "file_name AS filename", "file_sha256", "missing_columns"
        )
        .withColumn("sweep_number", lit(sweep_number))
        .join(runs.with_counters(file_runs, outcomes), "filename", "left")
        .fillna("REFUSED", "result")
    )
    completed_runs = runs.completed(committed.read(RUNS), outcomes, file_runs)
    return committed.commit(
        {RUNS: completed_runs, LANDED_FILES: report}, marks={SWEEP_MARKER: sweep_number}
    )


def sweep_report(snapshot: Snapshot) -> DataFrame:
    """Return every processed file with its run's outcome counts and its dataset's name and current totals."""
    totals = (
        read_hourly_totals(snapshot).groupBy("dataset_id").agg(*rollup_aggregates())
    )
    datasets = snapshot.read(DATASETS).selectExpr(
        "dataset_id", "filename AS registered_filename"
    )
    return lookup(
        snapshot.read(LANDED_FILES),
        with_metrics(datasets, ["dataset_id"], totals),
        ["dataset_id"],
    ).select(
        "filename",
        "sweep_number",
        "result",
        "registered_filename",
        "accepted_count",
        "duplicate_count",
        "rejected_count",
        "trip_count",
        "total_fare_cents",
    )


def _open_runs(snapshot: Snapshot, files: TripFiles) -> DataFrame:
    """Register new checksums and open a run for each supported file.

    The run of the file that registers a dataset shares the dataset's `created_at`. Runs of duplicate
    files are timestamped one microsecond later so that they are ordered after it.
    """
    now = lit(datetime.now(UTC))
    registered = snapshot.read(DATASETS).filter(col("source_type") == SOURCE_TYPE)
    added = catalog.build_new_datasets(files.for_catalog(), registered).withColumn(
        "created_at", now
    )
    datasets = union_all([registered, added]).select(
        "source_sha256", "dataset_id", struct("*").alias("dataset")
    )
    supported_files = files.supported().selectExpr(
        "file_name AS filename",
        "file_sha256 AS source_sha256",
        "row_count AS expected_input_count",
    )
    opened_at = timestamp_micros(
        unix_micros(now) + expr("int(filename <> dataset.filename)")
    )
    file_runs = materialize(
        lookup(supported_files, datasets, ["source_sha256"], "inner")
        .withColumn(
            "run",
            runs.build_run_struct(opened_at, concat(lit("landing of "), "filename")),
        )
        .withColumn("run_id", col("run.run_id"))
        .join(
            snapshot.read(RUNS).selectExpr("run_id", "created_at AS left_open_at"),
            "run_id",
            "left",
        )
        .withColumn("created_at", coalesce("left_open_at", "run.created_at"))
        .withColumn(
            "result", expr("if(created_at = dataset.created_at, 'CREATED', 'EXISTING')")
        )
    )
    snapshot.commit(
        {
            DATASETS: added,
            RUNS: file_runs.filter("left_open_at IS NULL").select("run.*"),
        }
    )
    return file_runs.drop("dataset", "run", "left_open_at")
