"""Consumers that deduplicate trips from the event log without reading run or ledger state."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    current_timestamp,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from tripledger.execution import cached, spread
from tripledger.model import (
    LOG_ORDER,
    POSITION_COLUMNS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    Table,
)
from tripledger.operators.envelope import TRIP_FIELDS, decode_valid_trips
from tripledger.operators.keys import anti_join, first_per_key
from tripledger.sources.store import Snapshot, Store
from tripledger.streaming.consumer import Consumer

FIRST_TRIPS = Table(
    "first_trips",
    key=TRIPS.key,
    columns={
        "dataset_id": "string",
        "event_id": "string",
        **POSITION_COLUMNS,
        "run_id": "string",
        "source_row_number": "bigint",
        **TRIP_VALUE_COLUMNS,
    },
)
FILTERED_TRIPS = Table(
    "filtered_trips",
    key=tuple(POSITION_COLUMNS),
    columns={**FIRST_TRIPS.columns, "source_sha256": "string"},
    revisable=True,
)


class ExactDeduplicator(Consumer):
    """Keeps the first record in log order for each (dataset, event) key. Keys never expire.

    Spark's `dropDuplicates` would keep an arbitrary record within a batch and hold every key in
    streaming state. This consumer anti-joins against its output table instead.
    """

    def __init__(self, store: Store, name: str = "exact-dedup"):
        super().__init__(store, name)

    def apply(self, batch: DataFrame) -> None:
        snapshot = self.store.latest()
        trips = decode_valid_trips(spread(batch)).select(*FIRST_TRIPS.columns)
        with cached(first_per_key(trips, FIRST_TRIPS.key, LOG_ORDER)) as deduped_trips:
            new_trips = anti_join(
                deduped_trips,
                snapshot.read_for(FIRST_TRIPS, deduped_trips),
                FIRST_TRIPS.key,
            )
            snapshot.commit(self.changes(snapshot, new_trips))

    def changes(
        self, snapshot: Snapshot, new_trips: DataFrame
    ) -> dict[Table, DataFrame]:
        """Return the table changes to commit for previously unseen trips."""
        return {FIRST_TRIPS: new_trips}


class BoundedDeduplicator(Consumer):
    """Drops duplicates that arrive within `watermark_delay` of each other, using bounded state.

    The downstream ledger never loses a trip: records only count as duplicates if their run and all
    values match. The watermark uses processing time because Spark drops rows behind the watermark,
    which would discard records with a late producer timestamp.
    """

    def __init__(
        self,
        store: Store,
        watermark_delay: str = "24 hours",
        name: str = "bounded-dedup",
    ):
        super().__init__(store, name)
        self.memory = watermark_delay

    def prepare(self, stream: DataFrame) -> DataFrame:
        hash_cols = [
            unix_micros(field.column) if field.kind == "time" else field.column
            for field in TRIP_FIELDS
        ]
        digest = unhex(sha2(to_json(struct(*hash_cols)), 256))
        trips = decode_valid_trips(stream).select(
            *FILTERED_TRIPS.columns, digest.alias("digest")
        )
        return (
            trips.mapInArrow(_deduplicate_before_shuffle, trips.schema)
            .withColumn("arrived_at", current_timestamp())
            .withWatermark("arrived_at", self.memory)
            .dropDuplicatesWithinWatermark(["digest"])
        )

    def apply(self, batch: DataFrame) -> None:
        self.store.latest().commit({FILTERED_TRIPS: batch})


def _deduplicate_before_shuffle(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by digest to reduce shuffle volume during bursts of duplicates.

    Spark's streaming deduplication has no map-side step of its own.
    """
    for chunk in chunks:
        yield chunk.take(pc.index_in(chunk["digest"].unique(), chunk["digest"]))
