"""Streaming replay through the event log and its analytics and alert consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.execution import run_concurrently
from tripledger.jobs.replay import complete_runs, start_runs, join_file_runs
from tripledger.sources.event_log import EventLog
from tripledger.sources.kafka import KafkaLog
from tripledger.sources.store import Snapshot, Store
from tripledger.streaming.alerting import AlertConsumer
from tripledger.streaming.analytics import AnalyticsConsumer


def run_streaming_replay(
    log: EventLog | KafkaLog,
    files: DataFrame,
    events: DataFrame,
    core_store: Store,
    alert_store: Store,
) -> Snapshot:
    """Publish the files' events, drain both consumers concurrently, then complete the runs."""
    file_runs = start_runs(core_store, files)
    log.publish(join_file_runs(events, file_runs))
    consumers = [AnalyticsConsumer(core_store), AlertConsumer(alert_store)]
    run_concurrently(
        core_store.spark, lambda consumer: consumer.drain(log.stream()), consumers
    )
    return complete_runs(core_store, file_runs)
