"""Fault injection utilities: replay an export segment by segment and crash a consumer on demand."""

from __future__ import annotations

from copy import copy
from itertools import islice
from typing import Literal

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from tripledger.errors import TripLedgerError
from tripledger.execution import new_work_dir
from tripledger.model import RAW_EVENTS, Table
from tripledger.sources.event_log import EventLog, SegmentFolder
from tripledger.sources.store import Snapshot, Store
from tripledger.streaming.consumer import Consumer


class Playback:
    """Replays a table's rows, unchanged, as roughly equal segments published to `folder` on demand.

    Segments are consecutive ranges of `order_col`, so a log split on its offset column is replayed
    in log order.
    """

    def __init__(self, df: DataFrame, table: Table, order_col: str, segments: int = 2):
        spark = df.sparkSession
        root = new_work_dir(df.sparkSession, "playback")
        self.folder = (
            EventLog(spark, root)
            if table == RAW_EVENTS
            else SegmentFolder(spark, root, table)
        )
        percentiles = [i / segments for i in range(1, segments + 1)]
        upper_bounds = df.select(percentile_approx(order_col, percentiles)).scalar()
        segment_index = expr(
            f"least(size(filter(_ends, last -> {order_col} > last)), {segments - 1})"
        )
        self._waiting = islice(
            self.folder.stage(df.withColumn("_ends", upper_bounds), segment_index),
            segments,
        )

    def stream(self) -> DataFrame:
        return self.folder.stream()

    def advance(self) -> DataFrame:
        """Publish the next segment and return the stream."""
        self.folder.release(next(self._waiting))
        return self.stream()

    def finish(self) -> DataFrame:
        """Publish all remaining segments and return the stream."""
        for staged_segment in self._waiting:
            self.folder.release(staged_segment)
        return self.stream()


class InjectedFailure(TripLedgerError):
    """Raised deliberately to simulate a crash."""


class _FaultInjectingStore(Store):
    """A view of a store that raises `InjectedFailure` on its next commit."""

    def __init__(self, store: Store, after_commit: bool):
        super().__init__(store.spark, store.folder.root)
        self.after_commit = after_commit
        self.has_stopped = False

    def publish(self, snapshot: Snapshot) -> Snapshot:
        if self.after_commit:
            super().publish(snapshot)
        self.has_stopped = True
        raise InjectedFailure("stopped on purpose by a drill")


def crash_consumer(
    consumer: Consumer,
    stream: DataFrame,
    crash_point: Literal["before_commit", "after_commit"],
) -> None:
    """Run a consumer and inject a failure into its next batch, leaving its offsets uncommitted.

    With "before_commit", the batch's files are written but invisible to readers. With
    "after_commit", the batch is applied but will still be redelivered. Other errors propagate.
    """
    failing_consumer = copy(consumer)
    failing_consumer.store = store = _FaultInjectingStore(
        consumer.store, crash_point == "after_commit"
    )
    try:
        failing_consumer.drain(stream)
    except StreamingQueryException:
        if not store.has_stopped:
            raise
