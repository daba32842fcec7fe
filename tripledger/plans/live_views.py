"""Streaming trip deduplication and provisional totals, independent of runs and ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.model import TRIPS
from tripledger.plans.consumers import consume_log
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import stream_table
from tripledger.streaming import dedup, live_totals


def stream_event_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the event log, keeping the first record of each trip."""
    consumer = dedup.ExactDeduplicator(open_working_store(spark, root=output))
    return consume_log(consumer, data_dir).read(dedup.FIRST_TRIPS)


def stream_bounded_dedup(
    spark: SparkSession,
    data_dir: str,
    dedup_window: str = "24 hours",
    output: str | None = None,
) -> DataFrame:
    """Deduplicate trips within `dedup_window` and return those to forward to the ledger."""
    consumer = dedup.BoundedDeduplicator(
        open_working_store(spark, root=output), dedup_window
    )
    deduplicated_trips = consume_log(consumer, data_dir).read(dedup.FILTERED_TRIPS)
    return deduplicated_trips.drop(*dedup.FILTERED_TRIPS.key)


def stream_hourly_live(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute provisional hourly zone totals directly from the event log."""
    consumer = live_totals.ProvisionalTotalsConsumer(
        open_working_store(spark, root=output)
    )
    snapshot = consume_log(consumer, data_dir)
    return snapshot.read(live_totals.PROVISIONAL_TOTALS)


def stream_sliding_zone_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute totals per pickup zone over one-hour windows that slide every 15 minutes."""
    consumer = live_totals.SlidingTotalsConsumer(open_working_store(spark, root=output))
    return consumer.drain(stream_table(spark, data_dir, TRIPS)).read(
        live_totals.SLIDING_TOTALS
    )
