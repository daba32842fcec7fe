"""Keep stored totals in sync with the trip ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.errors import Conflict
from tripledger.functions.times import hour_start
from tripledger.model import HOURLY_TOTALS, TRIPS, Table
from tripledger.operators.totals import merge_totals, compute_hourly_totals
from tripledger.sources.store import Snapshot, Store

INCREMENT_MARKER = "last_totals_increment"


def read_hourly_totals(snapshot: Snapshot) -> DataFrame:
    """Read the hourly totals, or compute them from the trip ledger if the store has no totals table."""
    if snapshot.has(HOURLY_TOTALS):
        return snapshot.read(HOURLY_TOTALS)
    return compute_hourly_totals(snapshot.read(TRIPS))


def compute_updated_totals(
    snapshot: Snapshot, new_trips: DataFrame, table: Table = HOURLY_TOTALS
) -> DataFrame:
    """Return the totals to upsert for `new_trips`. The table's key must end with pickup zone and hour."""
    trips_with_hour = new_trips.withColumn("pickup_hour_utc", hour_start("pickup_at"))
    increment = compute_hourly_totals(new_trips, per=table.key[:-2])
    return merge_totals(snapshot.read_for(table, trips_with_hour), increment, table.key)


def rebuild_totals(store: Store) -> Snapshot:
    """Recompute the hourly totals from the trip ledger and overwrite the stored table."""
    snapshot = store.latest()
    return snapshot.commit(
        {HOURLY_TOTALS: compute_hourly_totals(snapshot.read(TRIPS))},
        replace=[HOURLY_TOTALS],
    )


def merge_increment(
    store: Store, increment_number: int, new_trips: DataFrame
) -> Snapshot:
    """Idempotently merge an increment into the hourly totals. Increments are numbered from 1."""
    snapshot = store.latest()
    last_merged = snapshot.marks.get(INCREMENT_MARKER, 0)
    if increment_number <= last_merged:
        return snapshot
    if increment_number > last_merged + 1:
        raise Conflict(
            f"increment {last_merged + 1} must be merged before increment {increment_number}"
        )
    changes = {HOURLY_TOTALS: compute_updated_totals(snapshot, new_trips)}
    return snapshot.commit(changes, marks={INCREMENT_MARKER: increment_number})
