"""Plans that replay source rows into the ledgers, directly or through the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit

from tripledger.execution import materialize, new_work_dir
from tripledger.jobs import replay
from tripledger.model import (
    ALERTS,
    DATASETS,
    HOURLY_TOTALS,
    OUTCOMES,
    RULES,
    RUN_COUNTER_COLUMNS,
    RUN_ORDER,
    RUNS,
    TOTALS_COLUMNS,
)
from tripledger.operators import inspection, reconcile, runs
from tripledger.operators.keys import first_per_key, lookup, union_all, with_metrics
from tripledger.plans.intake import read_source_and_zones, load_source_events
from tripledger.sources.event_log import EventLog
from tripledger.sources.reports import write_report
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import read_source_rows, read_tables
from tripledger.streaming.replay import run_streaming_replay

_ENVELOPE_HEADER_SCHEMA = (
    "kind string, trip struct<RunID string>, rejection struct<RunID string>"
)


def replay_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: replay all files into a store and return hourly totals per file and zone."""
    store = open_working_store(spark, root=output)
    snapshot = replay.replay_rows(store, *read_source_and_zones(spark, data_dir))
    return lookup(
        snapshot.read(HOURLY_TOTALS), snapshot.read(DATASETS), ["dataset_id"], "inner"
    ).select("source_sha256", "pickup_zone_id", "pickup_hour_utc", *TOTALS_COLUMNS)


def replay_to_ledger(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Replay the source files of open runs and report each run's outcomes."""
    store = open_working_store(spark, data_dir, DATASETS, RUNS, root=output)
    report = replay.replay_open_runs(
        store, load_source_events(spark, data_dir), dataset_id, run_id
    )
    return write_report(
        report, store.folder.path(f"run_reports/{store.latest().version:010d}")
    )


def replay_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted replay.

    The first run stops after a third of each file, resumes, and is cancelled after two thirds.
    A second run then completes the replay. Every step reads its state from storage, as it would
    in a new process.
    """
    store = open_working_store(spark)
    source, zones = read_source_and_zones(spark, data_dir)
    files = replay.describe_source_files(source)
    events = materialize(inspection.build_positioned_events(source, zones))

    def commit_prefix(file_runs: DataFrame, thirds: int) -> None:
        prefix_events = events.filter(f"position < group_size * {thirds} DIV 3")
        replay.commit_events(store, prefix_events, file_runs, order=())

    first_runs = replay.start_runs(store, files)
    commit_prefix(first_runs, thirds=1)
    restart_snapshot = store.latest()
    commit_prefix(
        runs.open_runs(restart_snapshot.read(RUNS), restart_snapshot.read(DATASETS)),
        thirds=2,
    )
    replay.cancel_runs(store, first_runs)
    second_runs = replay.start_runs(store, files)
    commit_prefix(second_runs, thirds=3)
    final_snapshot = replay.complete_runs(store, second_runs)

    numbered_runs = union_all(
        file_runs.select("run_id", "source_sha256", lit(run_number).alias("run_number"))
        for run_number, file_runs in enumerate([first_runs, second_runs], start=1)
    )
    runs_with_counters = runs.with_counters(
        final_snapshot.read(RUNS), final_snapshot.read(OUTCOMES)
    )
    return numbered_runs.join(runs_with_counters, "run_id").select(
        "source_sha256", "run_number", "state", *RUN_COUNTER_COLUMNS
    )


def replay_publish_to_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the source events of all open runs to an event log and return its records."""
    open_runs = runs.open_runs(*read_tables(spark, data_dir, RUNS, DATASETS))
    log = EventLog(spark, output or new_work_dir(spark, "log"))
    log.publish(
        replay.join_file_runs(load_source_events(spark, data_dir), open_runs), ["turn"]
    )
    return (
        log.read()
        .withColumn("payload", col("payload").cast("string"))
        .withColumn(
            "head", from_json("payload", _ENVELOPE_HEADER_SCHEMA, {"mode": "FAILFAST"})
        )
        .selectExpr(
            "coalesce(head.trip.RunID, head.rejection.RunID) AS run_id",
            "message_key",
            "head.kind",
            "payload",
            "partition_id",
            "offset_id",
        )
    )


def replay_through_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline in streaming mode and build a per-file report from the stored tables."""
    root = output or new_work_dir(spark, "stream-mode")
    log = EventLog(spark, f"{root}/log")
    core_store = open_working_store(spark, root=f"{root}/core")
    alert_store = open_working_store(spark, data_dir, RULES, root=f"{root}/alerts")
    files = replay.describe_source_files(read_source_rows(spark, data_dir))
    snapshot = run_streaming_replay(
        log, files, load_source_events(spark, data_dir), core_store, alert_store
    )
    alert_counts = (
        alert_store.latest()
        .read(ALERTS)
        .groupBy("dataset_id")
        .agg(expr("count(*) alert_count"))
    )
    return with_metrics(
        replay.run_report(snapshot), ["dataset_id"], alert_counts
    ).select(
        "source_sha256",
        "state",
        "input_count",
        "accepted_count",
        "rejected_count",
        "total_fare_cents",
        "alert_count",
    )


def baseline_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay each file that has an open run and reconcile stored metrics against the source baseline."""
    store = open_working_store(spark, data_dir, DATASETS, RUNS, root=output)
    events = load_source_events(spark, data_dir)
    open_runs = runs.open_runs(*map(store.latest().read, (RUNS, DATASETS)))
    file_runs = first_per_key(open_runs, ["source_sha256"], RUN_ORDER)
    snapshot = replay.commit_events(store, events, file_runs, order=())
    stored_metrics = reconcile.stored_measures(
        file_runs, snapshot.read(OUTCOMES), snapshot.read(HOURLY_TOTALS)
    )
    report = reconcile.compare_metrics(
        reconcile.source_baseline(events), stored_metrics
    )
    return write_report(
        report, store.folder.path(f"reconciliation/{snapshot.version:010d}")
    )
