"""Queries that run the analytics and alert consumers, including fault-injection scenarios.

A log export is not ordered across files. An export that fits in one batch is read directly. If it
is larger, or a consumer must stop partway through, it is first split into offset-ordered segments.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit

from tripledger.execution import run_concurrently
from tripledger.filesystem import Folder
from tripledger.jobs import triage
from tripledger.jobs.replay import complete_runs
from tripledger.jobs.totals import read_hourly_totals
from tripledger.model import (
    ALERT_DEAD_LETTERS,
    ALERT_OUTCOMES,
    ALERTS,
    ALERTS_GROUP,
    ANALYTICS_GROUP,
    CONSUMER_OFFSETS,
    DATASETS,
    DEAD_LETTERS,
    OUTCOMES,
    PARTITION_COLUMNS,
    RAW_EVENTS,
    REJECTIONS,
    REQUESTS,
    RULES,
    RUN_COUNTER_COLUMNS,
    RUNS,
    TRIPS,
    Table,
)
from tripledger.operators import lag, log_admin, reconcile, runs
from tripledger.operators.keys import anti_join, union_all, with_metrics
from tripledger.sources.store import Snapshot, Store, open_working_store
from tripledger.sources.tables import read_table, stream_table, table_path
from tripledger.streaming.alerting import AlertConsumer, RolloutConsumer
from tripledger.streaming.analytics import AnalyticsConsumer
from tripledger.streaming.consumer import MAX_BATCH_BYTES, Consumer
from tripledger.streaming.drills import Playback, crash_consumer


def _create_analytics_consumer(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    consumer_group: str = ANALYTICS_GROUP,
) -> AnalyticsConsumer:
    store = open_working_store(
        spark, data_dir, DATASETS, RUNS, OUTCOMES, TRIPS, REJECTIONS, root=root
    )
    return AnalyticsConsumer(store, consumer_group)


def _create_playback(
    spark: SparkSession, data_dir: str, num_segments: int = 2
) -> Playback:
    return Playback(
        read_table(spark, data_dir, RAW_EVENTS), RAW_EVENTS, "offset_id", num_segments
    )


def consume_log(
    consumer: Consumer, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> Snapshot:
    """Consume the exported log, splitting it into ordered batches if it exceeds `max_batch_bytes`."""
    spark = consumer.store.spark
    num_batches = math.ceil(
        Folder(spark, table_path(data_dir, RAW_EVENTS)).size_bytes() / max_batch_bytes
    )
    if num_batches <= 1:
        return consumer.drain(stream_table(spark, data_dir, RAW_EVENTS))
    playback = _create_playback(spark, data_dir, num_batches)
    playback.finish()
    return consumer.work_off(playback.folder, max_batch_bytes)


def build_store_from_log(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Store:
    """Build a store from a data directory's tables and run both consumers over its log."""
    store = open_working_store(
        spark,
        data_dir,
        DATASETS,
        RUNS,
        OUTCOMES,
        TRIPS,
        REJECTIONS,
        RULES,
        ALERTS,
        root=root,
    )
    for consumer in (AnalyticsConsumer(store), AlertConsumer(store)):
        consume_log(consumer, data_dir)
    return store


def stream_analytics_consumer(
    spark: SparkSession,
    data_dir: str,
    consumer_group: str = ANALYTICS_GROUP,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply the log to the trip ledger and return hourly totals for the whole ledger."""
    return read_hourly_totals(
        consume_log(
            _create_analytics_consumer(spark, data_dir, output, consumer_group),
            data_dir,
            max_batch_bytes,
        )
    )


def stream_analytics_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the analytics consumer and return its dead-letter records."""
    snapshot = consume_log(
        _create_analytics_consumer(spark, data_dir, output), data_dir
    )
    return snapshot.read(DEAD_LETTERS).drop("failed_at")


def stream_analytics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate analytics consumer crashes before and after a commit, and return the inserted outcomes."""
    consumer = _create_analytics_consumer(spark, data_dir)
    playback = _create_playback(spark, data_dir)
    initial_snapshot = consumer.store.latest()
    crash_consumer(consumer, playback.advance(), "before_commit")
    crash_consumer(consumer, playback.stream(), "after_commit")
    return (
        consumer.drain(playback.finish())
        .read(OUTCOMES, since=initial_snapshot)
        .drop("recorded_at")
    )


def stream_drain_and_complete_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drain the log, then complete open runs whose outcome count matches the client's expected count."""
    consumer = _create_analytics_consumer(spark, data_dir, output)
    drained_snapshot = consume_log(consumer, data_dir)
    expected_counts = runs.get_expected_counts(read_table(spark, data_dir, REQUESTS))
    final_snapshot = complete_runs(consumer.store, expected_counts)
    previously_open_runs = drained_snapshot.read(RUNS).filter("state = 'RUNNING'")
    return (
        runs.with_counters(
            final_snapshot.read(RUNS).join(previously_open_runs, "run_id", "left_semi"),
            final_snapshot.read(OUTCOMES),
        )
        .join(expected_counts, "run_id", "left")
        .select("run_id", "state", "expected_input_count", *RUN_COUNTER_COLUMNS)
    )


def stream_full_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger sizes before and after consuming the log, and after a new consumer replays it."""
    initial_consumer = _create_analytics_consumer(spark, data_dir)
    replay_consumer = AnalyticsConsumer(initial_consumer.store, "analytics-replay")
    snapshots = [
        initial_consumer.store.latest(),
        *(
            consume_log(consumer, data_dir)
            for consumer in (initial_consumer, replay_consumer)
        ),
    ]

    def compute_ledger_sizes(pass_number: int, snapshot: Snapshot) -> DataFrame:
        tables = map(snapshot.read, (DATASETS, RUNS, TRIPS, REJECTIONS, OUTCOMES))
        return reconcile.ledger_sizes(*tables, read_hourly_totals(snapshot)).select(
            lit(pass_number).alias("pass_number"),
            "dataset_id",
            "trips",
            "rejections",
            "outcomes",
            "total_fare_cents",
        )

    return union_all(
        compute_ledger_sizes(pass_number, snapshot)
        for pass_number, snapshot in enumerate(snapshots)
    )


def stream_alert_consumer(
    spark: SparkSession,
    data_dir: str,
    consumer_group: str = ALERTS_GROUP,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run the alert consumer and return the alerts that were not already stored."""
    store = open_working_store(spark, data_dir, RULES, ALERTS, root=output)
    initial_snapshot = store.latest()
    final_snapshot = consume_log(
        AlertConsumer(store, consumer_group), data_dir, max_batch_bytes
    )
    new_alerts = anti_join(
        final_snapshot.read(ALERTS, since=initial_snapshot),
        initial_snapshot.read(ALERTS),
        ALERTS.key,
    )
    return new_alerts.drop("created_at")


def stream_alert_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the alert consumer and return its dead-letter records."""
    snapshot = consume_log(
        AlertConsumer(open_working_store(spark, root=output)), data_dir
    )
    return snapshot.read(ALERT_DEAD_LETTERS).drop("failed_at")


def stream_alert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an alert consumer crash after a commit, and return its outcome per log position."""
    consumer = AlertConsumer(open_working_store(spark, data_dir, RULES))
    playback = _create_playback(spark, data_dir)
    crash_consumer(consumer, playback.advance(), "after_commit")
    return consumer.drain(playback.finish()).read(ALERT_OUTCOMES)


def stream_alerts_rule_rollout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each enabled rule version, count the records published since its creation and their alerts."""
    consumer = RolloutConsumer(open_working_store(spark, data_dir, RULES, root=output))
    consume_log(consumer, data_dir)
    return consumer.report()


def stream_independent_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an alert consumer outage: analytics finishes the log, then alerting catches up."""
    playback = _create_playback(spark, data_dir)
    analytics_consumer = _create_analytics_consumer(spark, data_dir)
    alert_consumer = AlertConsumer(open_working_store(spark, data_dir, RULES))

    analytics_query = analytics_consumer.start(
        playback.advance(), interval="100 milliseconds"
    )
    try:
        crash_consumer(alert_consumer, playback.stream(), "after_commit")
        playback.finish()
        analytics_query.processAllAvailable()
    finally:
        analytics_query.stop()
    analytics_consumer.drain(playback.stream())
    alert_consumer.drain(playback.stream())

    record_counts = (
        playback.folder.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count_distinct("offset_id").alias("records"))
    )

    def compute_progress(snapshot: Snapshot, dead_letter_table: Table) -> DataFrame:
        dead_letter_counts = (
            snapshot.read(dead_letter_table)
            .groupBy(*PARTITION_COLUMNS)
            .agg(expr("count(*) dead_letters"))
        )
        return with_metrics(
            snapshot.read(CONSUMER_OFFSETS),
            PARTITION_COLUMNS,
            record_counts,
            dead_letter_counts,
        )

    progress_dfs = [
        compute_progress(analytics_consumer.store.latest(), DEAD_LETTERS),
        compute_progress(alert_consumer.store.latest(), ALERT_DEAD_LETTERS),
    ]
    return union_all(progress_dfs).selectExpr(
        *CONSUMER_OFFSETS.key,
        "records",
        "outcomes",
        "dead_letters",
        "records - outcomes - dead_letters AS skipped",
        "next_offset",
    )


def stream_consumer_lag(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Report both consumers' lag before processing a backlog and after each batch."""
    playback = _create_playback(spark, data_dir, batches)
    playback.finish()

    def sample_lag(
        consumer: Consumer, batches_read: int, snapshot: Snapshot
    ) -> DataFrame:
        samples = log_admin.sample_offsets(
            playback.folder.bounds(), snapshot.read(CONSUMER_OFFSETS), consumer.name
        )
        return lag.compute_poll_lag(samples).selectExpr(
            f"{batches_read} AS batches_read", "* EXCEPT (observed_at)"
        )

    def track_lag(consumer: Consumer) -> DataFrame:
        snapshots = chain(
            [consumer.store.latest()], consumer.batches(playback.folder, max_bytes=0)
        )
        return union_all(
            sample_lag(consumer, batches_read, snapshot)
            for batches_read, snapshot in enumerate(snapshots)
        )

    consumers = [
        _create_analytics_consumer(spark, data_dir),
        AlertConsumer(open_working_store(spark, data_dir, RULES)),
    ]
    return union_all(run_concurrently(spark, track_lag, consumers))


def dead_letter_impact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return both consumers' dead letters with payload metadata and whether each event was stored."""
    analytics_consumer = _create_analytics_consumer(spark, data_dir, output)
    consume_log(analytics_consumer, data_dir)
    snapshot = consume_log(AlertConsumer(analytics_consumer.store), data_dir)
    return triage.assess_dead_letter_impact(
        snapshot, read_table(spark, data_dir, RAW_EVENTS)
    ).drop("failed_at")
