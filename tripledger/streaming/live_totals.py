"""Streaming zone totals. Windows are never finalized, so late-arriving trips are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripledger.jobs.totals import compute_updated_totals
from tripledger.model import (
    HOURLY_TOTALS,
    QUARANTINE,
    SOURCE_KEY_COLUMNS,
    TOTALS_COLUMNS,
    TRIP_VALUE_COLUMNS,
    Table,
)
from tripledger.operators import normalize
from tripledger.operators.keys import anti_join
from tripledger.operators.totals import sliding_totals
from tripledger.sources.store import Snapshot, Store
from tripledger.streaming.consumer import Consumer
from tripledger.streaming.dedup import ExactDeduplicator

PROVISIONAL_TOTALS = Table(
    "provisional_hourly_stats",
    key=HOURLY_TOTALS.key,
    columns=HOURLY_TOTALS.columns,
    revisable=True,
)
SLIDING_TOTALS = Table(
    "sliding_zone_stats",
    key=("pickup_zone_id", "window_start"),
    columns={
        "pickup_zone_id": "bigint",
        "window_start": "timestamp",
        "window_end": "timestamp",
        **TOTALS_COLUMNS,
    },
    revisable=True,
)
ARRIVAL_TOTALS = Table(
    "arrival_hourly_stats",
    key=("pickup_zone_id", "pickup_hour_utc"),
    columns={
        "pickup_zone_id": "bigint",
        "pickup_hour_utc": "timestamp",
        **TOTALS_COLUMNS,
    },
    revisable=True,
)
ARRIVED_ROWS = Table(
    "arrived_rows",
    key=tuple(SOURCE_KEY_COLUMNS),
    columns={**QUARANTINE.columns, **TRIP_VALUE_COLUMNS},
)


class ProvisionalTotalsConsumer(ExactDeduplicator):
    """Computes hourly totals directly from the log, before trips are validated against a run or dataset."""

    def __init__(self, store: Store, name: str = "provisional-totals"):
        super().__init__(store, name)

    def changes(
        self, snapshot: Snapshot, new_trips: DataFrame
    ) -> dict[Table, DataFrame]:
        updated_totals = compute_updated_totals(snapshot, new_trips, PROVISIONAL_TOTALS)
        return {
            **super().changes(snapshot, new_trips),
            PROVISIONAL_TOTALS: updated_totals,
        }


class SlidingTotalsConsumer(Consumer):
    """Aggregates a stream of accepted trips per zone over one-hour windows sliding every 15 minutes.

    State holds one row per zone and window, so it grows with the time range rather than trip volume.
    """

    output_mode = "update"

    def __init__(self, store: Store, name: str = "sliding-totals"):
        super().__init__(store, name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sliding_totals(stream)

    def apply(self, batch: DataFrame) -> None:
        self.store.latest().commit({SLIDING_TOTALS: batch})


class SourceArrivalConsumer(Consumer):
    """Normalizes incoming source rows, aggregating valid trips and quarantining rejected rows."""

    def __init__(self, store: Store, zones: DataFrame, name: str = "source-arrivals"):
        super().__init__(store, name)
        self.zones = zones

    def apply(self, batch: DataFrame) -> None:
        snapshot = self.store.latest()
        existing_rows = snapshot.read_for(ARRIVED_ROWS, batch)
        new_rows = anti_join(
            normalize.deduplicate_source_rows(batch), existing_rows, ARRIVED_ROWS.key
        )
        events = normalize.normalize(new_rows, self.zones)
        staged_events = snapshot.stage(
            ARRIVED_ROWS, events, col("kind"), ["TRIP", "SOURCE_REJECTION"]
        )
        trips = staged_events.only("TRIP").read(ARRIVED_ROWS)
        snapshot.commit(
            {
                ARRIVED_ROWS: staged_events,
                QUARANTINE: staged_events.only("SOURCE_REJECTION"),
                ARRIVAL_TOTALS: compute_updated_totals(snapshot, trips, ARRIVAL_TOTALS),
            }
        )
