"""Replay trip files: register them, open runs, write to the ledgers and complete the runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    row_number,
    struct,
)

from tripledger.errors import Conflict
from tripledger.execution import checkpoint, materialize, planned_with
from tripledger.jobs.ingest import build_ledger_changes, write_claims
from tripledger.jobs.totals import read_hourly_totals
from tripledger.model import (
    DATASETS,
    OUTCOMES,
    REJECTIONS,
    RUN_ORDER,
    RUNS,
    SOURCE_TYPE,
    TRIPS,
)
from tripledger.operators import catalog, inspection, ledger, normalize, runs
from tripledger.operators.keys import (
    anti_join,
    first_per_key,
    lookup,
    adaptive_lookup,
    union_all,
    with_metrics,
)
from tripledger.operators.lanes import EventBucketing, prefix_key_with_bucket
from tripledger.operators.totals import rollup_aggregates
from tripledger.sources.store import Snapshot, Store
from tripledger.sources.trip_files import TripFiles

# Validating and writing a row costs far more than reading it, so use smaller input splits than the default.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}


def describe_source_files(source: DataFrame) -> DataFrame:
    """Build per-file metadata from source rows, with placeholders for the missing file names and sizes."""
    return checkpoint(inspection.count_rows_per_file(source)).selectExpr(
        "*", "concat(source_sha256, '.parquet') AS filename", "0L AS source_size_bytes"
    )


def start_runs(store: Store, files: DataFrame) -> DataFrame:
    """Register each file once and assign it one RUNNING run, reusing an open run if there is one.

    `files` must have `source_sha256`, `filename`, `source_size_bytes` and `row_count`. Returns each
    file's run, with the file's row count as `expected_input_count`.
    """
    snapshot = store.latest()
    registered = snapshot.read(DATASETS).filter(col("source_type") == SOURCE_TYPE)
    added = catalog.build_new_datasets(files, registered)
    open_runs = first_per_key(
        snapshot.read(RUNS).filter("state = 'RUNNING'"), ["dataset_id"], RUN_ORDER
    )
    new_run = runs.build_run_struct(
        current_timestamp(), lit(f"commit {snapshot.version + 1}")
    )
    file_runs = materialize(
        files.select("source_sha256", col("row_count").alias("expected_input_count"))
        .join(
            union_all([registered, added]).select("source_sha256", "dataset_id"),
            "source_sha256",
        )
        .join(
            open_runs.select("dataset_id", struct("*").alias("open_run")),
            "dataset_id",
            "left",
        )
        .withColumn("run", coalesce("open_run", new_run))
    )
    snapshot.commit(
        {DATASETS: added, RUNS: file_runs.filter("open_run IS NULL").select("run.*")}
    )
    return file_runs.select(
        "source_sha256",
        "dataset_id",
        "run.run_id",
        "run.created_at",
        "expected_input_count",
    )


def join_file_runs(events: DataFrame, file_runs: DataFrame) -> DataFrame:
    """Join each event to every run of its file. `turn` ranks a file's runs, oldest first."""
    run_rank = row_number().over(
        Window.partitionBy("source_sha256").orderBy(*RUN_ORDER)
    )
    ranked_runs = checkpoint(
        file_runs.select(
            "source_sha256", "dataset_id", *RUN_ORDER, run_rank.alias("turn")
        )
    )
    return adaptive_lookup(events, ranked_runs, ["source_sha256"], "inner")


def commit_events(
    store: Store,
    events: DataFrame,
    file_runs: DataFrame,
    order: Sequence[str] = RUN_ORDER,
    check: Callable[[], None] | None = None,
) -> Snapshot:
    """Commit distinct events under their files' runs, ignoring runs that are no longer RUNNING.

    Events that a run has already processed are skipped. `order` sets the precedence of runs within a
    dataset; leave it empty if each dataset has one run. `check` is called after all events are read,
    and can abort the commit by raising an error.
    """
    snapshot = store.latest()
    file_runs = _filter_running_runs(snapshot, file_runs)
    reconciled = _reconcile_events(
        events,
        file_runs,
        _read_ledger_entries(snapshot, file_runs),
        _read_run_outcomes(snapshot, file_runs),
        order,
    )
    return snapshot.commit(
        build_ledger_changes(snapshot, write_claims(snapshot, reconciled)), check=check
    )


def commit_file_events(
    store: Store,
    files: TripFiles,
    zones: DataFrame,
    file_runs: DataFrame,
    check: Callable[[], None] | None = None,
) -> Snapshot:
    """Commit the rows of trip files as `commit_events` does, with each file's oldest run first.

    A dataset with no ledger rows has nothing to deduplicate against, and its rows are already grouped
    by file. They are written by the task that reads them, so only other files' rows are shuffled.
    """
    snapshot = store.latest()
    file_runs = _filter_running_runs(snapshot, file_runs)
    existing = _read_ledger_entries(snapshot, file_runs)
    outcomes = _read_run_outcomes(snapshot, file_runs)
    loaded_ids = materialize(
        union_all(df.select("dataset_id") for df in (existing, outcomes)).distinct()
    )
    initial_runs = anti_join(file_runs, loaded_ids, ["dataset_id"])
    reruns = file_runs.join(loaded_ids, "dataset_id", "left_semi")
    claim_dfs = [
        ledger.with_outcome(
            join_file_runs(files.only(initial_runs).events(zones), initial_runs),
            col("turn") == 1,
        )
    ]
    if not loaded_ids.isEmpty():
        reconciled = _reconcile_events(
            files.only(reruns).events(zones), reruns, existing, outcomes, RUN_ORDER
        )
        claim_dfs.append(reconciled.sortWithinPartitions("run_id"))
    with planned_with(store.spark, SMALL_SPLIT_CONF):
        claims = write_claims(snapshot, union_all(claim_dfs), in_order=True)
    return snapshot.commit(build_ledger_changes(snapshot, claims), check=check)


def _reconcile_events(
    events: DataFrame,
    file_runs: DataFrame,
    existing: DataFrame,
    outcomes: DataFrame,
    order: Sequence[str],
) -> DataFrame:
    """Deduplicate events against their datasets' `existing` ledger entries and their runs' `outcomes`."""
    incoming = join_file_runs(events, file_runs)
    if "expected_input_count" in file_runs.columns:
        bucketing = EventBucketing.measure(file_runs, "expected_input_count")
    else:
        bucketing = EventBucketing.measure(
            union_all(df.select("dataset_id") for df in (incoming, existing))
        )
    incoming = bucketing.deal(incoming)
    new_claims = anti_join(
        incoming,
        bucketing.deal(outcomes),
        prefix_key_with_bucket(incoming, OUTCOMES.key),
    )
    return ledger.deduplicate_claims(new_claims, bucketing.deal(existing), order=order)


def _filter_running_runs(snapshot: Snapshot, file_runs: DataFrame) -> DataFrame:
    return materialize(
        file_runs.join(
            snapshot.read(RUNS).filter("state = 'RUNNING'"), "run_id", "left_semi"
        )
    )


def _read_run_outcomes(snapshot: Snapshot, file_runs: DataFrame) -> DataFrame:
    """Read the stored outcomes of the given runs, adding `dataset_id`."""
    outcomes = snapshot.read_for(OUTCOMES, file_runs, ["run_id"])
    return adaptive_lookup(
        outcomes, file_runs.select("run_id", "dataset_id"), ["run_id"], "inner"
    )


def _read_ledger_entries(snapshot: Snapshot, file_runs: DataFrame) -> DataFrame:
    """Read the stored trips and rejections of the runs' datasets, adding the source file checksum."""
    entries = union_all(
        snapshot.read_for(table, file_runs, ["dataset_id"])
        for table in (TRIPS, REJECTIONS)
    )
    checksums = file_runs.groupBy("dataset_id").agg(
        F.min("source_sha256").alias("source_sha256")
    )
    return adaptive_lookup(entries, checksums, ["dataset_id"], "inner")


def complete_runs(store: Store, expected_counts: DataFrame) -> Snapshot:
    """Complete the RUNNING runs whose stored outcome count equals their `expected_input_count`.

    Counts and states come from one snapshot, and the commit fails if the ledgers have changed since.
    """
    snapshot = store.latest()
    outcomes = snapshot.read_for(OUTCOMES, expected_counts, ["run_id"])
    return snapshot.commit(
        {RUNS: runs.completed(snapshot.read(RUNS), outcomes, expected_counts)}
    )


def complete_files(store: Store, files: DataFrame) -> Snapshot:
    """Complete the open runs whose outcome count equals their file's `row_count`."""
    snapshot = store.latest()
    expected_counts = files.selectExpr(
        "source_sha256", "row_count AS expected_input_count"
    )
    file_runs = runs.open_runs(snapshot.read(RUNS), snapshot.read(DATASETS))
    return complete_runs(
        store, lookup(file_runs, expected_counts, ["source_sha256"], "inner")
    )


def cancel_runs(store: Store, selected_runs: DataFrame) -> Snapshot:
    """Cancel the selected runs unless they have already ended. Their trips and outcomes are retained."""
    snapshot = store.latest()
    return snapshot.commit(
        {
            RUNS: runs.cancelled(
                snapshot.read(RUNS).join(selected_runs, "run_id", "left_semi")
            )
        }
    )


def replay_rows(store: Store, source: DataFrame, zones: DataFrame) -> Snapshot:
    """Replay every file in a table of source rows. Rerunning leaves totals unchanged."""
    events = normalize.normalize(normalize.deduplicate_source_rows(source), zones)
    file_runs = start_runs(store, describe_source_files(source))
    commit_events(store, events, file_runs, order=())
    return complete_runs(store, file_runs)


def replay_files(store: Store, files: TripFiles, zones: DataFrame) -> Snapshot:
    """Replay every supported trip file. No events are committed if a file changes during the replay."""
    approved_zones = normalize.get_approved_zone_ids(zones)
    file_runs = start_runs(store, files.for_catalog())
    commit_file_events(
        store, files, approved_zones, file_runs, check=files.verify_unchanged
    )
    return complete_runs(store, file_runs)


def replay_open_runs(
    store: Store,
    events: DataFrame,
    dataset_id: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay normalized events under their files' RUNNING runs, optionally filtered by dataset or run.

    Returns each run's outcome counts after the replay.
    """
    snapshot = store.latest()
    selected_runs = runs.open_runs(snapshot.read(RUNS), snapshot.read(DATASETS))
    for column, value in (("dataset_id", dataset_id), ("run_id", run_id)):
        if value:
            selected_runs = selected_runs.filter(col(column) == value)
    if (dataset_id or run_id) and selected_runs.isEmpty():
        raise Conflict(f"no RUNNING run matches dataset {dataset_id} and run {run_id}")
    outcomes = commit_events(store, events, selected_runs).read_for(
        OUTCOMES, selected_runs, ["run_id"]
    )
    return (
        runs.with_counters(selected_runs, outcomes)
        .filter("input_count > 0")
        .selectExpr(
            "run_id",
            "dataset_id",
            "input_count AS total_rows",
            "accepted_count AS accepted_outcomes",
            "duplicate_count AS duplicate_outcomes",
            "rejected_count AS rejected_outcomes",
        )
    )


def run_report(snapshot: Snapshot) -> DataFrame:
    """Return every run with its file checksum, outcome counts and dataset totals.

    Fails if a dataset's hourly trip counts do not add up to its runs' accepted count.
    """
    run_counts = runs.with_counters(snapshot.read(RUNS), snapshot.read(OUTCOMES))
    accepted_counts = run_counts.groupBy("dataset_id").agg(
        F.sum("accepted_count").alias("all_accepted")
    )
    totals = (
        read_hourly_totals(snapshot).groupBy("dataset_id").agg(*rollup_aggregates())
    )
    datasets = snapshot.read(DATASETS).select("dataset_id", "source_sha256")
    error_message = concat(
        lit("hourly trips differ from accepted outcomes in "), "dataset_id"
    )
    verified = with_metrics(datasets, ["dataset_id"], accepted_counts, totals).filter(
        assert_true(expr("trip_count = all_accepted"), error_message).isNull()
    )
    return lookup(run_counts, verified.drop("all_accepted"), ["dataset_id"], "inner")
