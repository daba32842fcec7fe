"""Operational monitoring: consumer lag, log retention, redeliveries and latency."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripledger.execution import materialize, new_work_dir
from tripledger.functions.times import timestamp_literal
from tripledger.model import OFFSET_SAMPLES, RAW_EVENTS, REQUESTS
from tripledger.operators import lag, latency, log_admin
from tripledger.sources.event_log import EventLog
from tripledger.sources.reports import write_report
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import read_table, read_tables, stream_table
from tripledger.streaming.lag_alarm import LAG_ALARMS, LagAlarmConsumer
from tripledger.streaming.resume import READ_PROGRESS, ConsumerGroupReader


def consumer_lag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each consumer group's lag at every poll. Also writes the per-partition lag."""
    samples = read_table(spark, data_dir, OFFSET_SAMPLES)
    lag.partition_lag(samples).write.parquet(
        output or new_work_dir(spark, "partition-lag")
    )
    return lag.compute_poll_lag(samples)


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-partition lag for every successful poll."""
    return lag.partition_lag(read_table(spark, data_dir, OFFSET_SAMPLES))


def lag_drain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's backlog drain rate and estimated time to zero lag."""
    return lag.compute_drain_rates(
        lag.compute_poll_lag(read_table(spark, data_dir, OFFSET_SAMPLES))
    )


def stream_lag_alarm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alarm for each sustained breach of the lag threshold by a consumer group."""
    samples = stream_table(spark, data_dir, OFFSET_SAMPLES)
    return (
        LagAlarmConsumer(open_working_store(spark, root=output))
        .drain(samples)
        .read(LAG_ALARMS)
    )


def stream_resume_from_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume each consumer group from its last committed offsets, falling back to the earliest offsets."""
    records, samples = read_tables(spark, data_dir, RAW_EVENTS, OFFSET_SAMPLES)
    reader = ConsumerGroupReader(open_working_store(spark, root=output))
    reader.assign(log_admin.get_resume_offsets(records, samples))
    return reader.drain(stream_table(spark, data_dir, RAW_EVENTS)).read(READ_PROGRESS)


def reset_offsets_to_timestamp(
    spark: SparkSession,
    data_dir: str,
    timestamp: datetime = datetime(2025, 3, 6, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Write the starting offsets needed to consume every record published at or after `timestamp`."""
    offsets = log_admin.find_offsets_for_time(
        read_table(spark, data_dir, RAW_EVENTS), timestamp_literal(timestamp)
    )
    return write_report(offsets, output or new_work_dir(spark, "start-positions"))


def log_retention_expiry(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = log_admin.RETENTION,
    output: str | None = None,
) -> DataFrame:
    """Write the log without expired records and count unread expired records per consumer group."""
    records, samples = read_tables(spark, data_dir, RAW_EVENTS, OFFSET_SAMPLES)
    cutoffs = materialize(log_admin.compute_retention_cutoffs(records, retention))
    EventLog(spark, output or new_work_dir(spark, "log")).append(
        log_admin.apply_retention(records, cutoffs)
    )
    return log_admin.count_expired_unread_records(records, cutoffs, samples)


def log_redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile redelivered, republished, late and missing records per partition."""
    return log_admin.profile_redeliveries(read_table(spark, data_dir, RAW_EVENTS))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct event counts in the log."""
    return log_admin.estimate_daily_distinct_keys(
        read_table(spark, data_dir, RAW_EVENTS)
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request latency per operation."""
    return latency.summarize_latency(read_table(spark, data_dir, REQUESTS))


def replay_throughput_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether each run met the release thresholds."""
    report = latency.release_gate(
        read_table(spark, data_dir, REQUESTS), latency.ReleaseThresholds()
    )
    return write_report(report, output or new_work_dir(spark, "release-gate"))
