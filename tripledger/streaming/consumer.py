"""Base class for consumers that combine at-least-once delivery with idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripledger.errors import Conflict
from tripledger.sources.event_log import SegmentFolder
from tripledger.sources.store import Snapshot, Store

MAX_COMMIT_CONFLICTS = 5
MAX_BATCH_BYTES = 8 << 30


class Consumer(ABC):
    """Applies each micro-batch of a stream to a store in a single commit.

    Spark commits offsets only after `apply` returns. An error stops the query without advancing
    the checkpoint, and the batch is redelivered on restart, so `apply` must be idempotent. A
    consumer with a new `name` has no checkpoint and reads from the beginning.
    """

    output_mode = "append"

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Process one micro-batch of the prepared stream and commit the result."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query triggered every `interval`. If omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_despite_conflicts)
            .option(
                "checkpointLocation", self.store.folder.path(f"_positions/{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> Snapshot:
        """Process all available data and return the store's latest snapshot."""
        self.start(stream).awaitTermination()
        return self.store.latest()

    def batches(
        self, log: SegmentFolder, max_bytes: int = MAX_BATCH_BYTES
    ) -> Iterator[Snapshot]:
        """Process a backlog in order, in batches of whole segments, yielding a snapshot after each.

        Progress is recorded in the store itself, so a restored backup also resumes where it left off.
        """
        progress_key = f"segments read by {self.name} from {log.root}"
        for stream, end_segment in log.backlog(
            self.store.latest().marks.get(progress_key, 0), max_bytes
        ):
            snapshot = self.drain(stream)
            # Losing this progress update to a concurrent writer only causes these segments to be redelivered.
            with suppress(Conflict):
                snapshot = snapshot.commit({}, marks={progress_key: end_segment})
            yield snapshot

    def work_off(
        self, log: SegmentFolder, max_bytes: int = MAX_BATCH_BYTES
    ) -> Snapshot:
        """Process the entire backlog via `batches` and return the latest snapshot."""
        deque(self.batches(log, max_bytes), maxlen=0)
        return self.store.latest()

    def _apply_despite_conflicts(self, batch: DataFrame, _batch_id: int) -> None:
        """Apply a batch, retrying on commit conflicts, e.g. if a rule changes or a run ends mid-batch."""
        for _ in range(MAX_COMMIT_CONFLICTS):
            with suppress(Conflict):
                return self.apply(batch)
        return self.apply(batch)
