"""Read the log for consumer groups, resuming from offsets stored in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripledger.model import (
    CONSUMER_OFFSETS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    Table,
)
from tripledger.operators.keys import anti_join, adaptive_lookup
from tripledger.operators.log_admin import count_records_from_offsets
from tripledger.sources.store import Snapshot, Store
from tripledger.streaming.consumer import Consumer

READ_PROGRESS = Table(
    "read_progress",
    key=CONSUMER_OFFSETS.key,
    columns={
        "consumer_group": "string",
        **PARTITION_COLUMNS,
        "start_offset": "bigint",
        "records_read": "bigint",
        "payload_bytes": "bigint",
        "next_offset": "bigint",
    },
)


def filter_from_offsets(
    stream: DataFrame, offsets_df: DataFrame, offset_col: str = "next_offset"
) -> DataFrame:
    """Return the records at or above their partition's `offset_col` value in `offsets_df`.

    Pass the result to any consumer to start it from those offsets. A partition with no offset
    is read from the beginning.
    """
    start_offsets_df = offsets_df.select(
        *PARTITION_COLUMNS, col(offset_col).alias("_start")
    )
    filtered_df = adaptive_lookup(stream, start_offsets_df, PARTITION_COLUMNS).filter(
        "(offset_id < _start) IS NOT TRUE"
    )
    return filtered_df.select(*stream.columns)


class ConsumerGroupReader(Consumer):
    """Advance multiple consumer groups in one log read, tracking record and byte counts for each.

    The stored offsets determine which records are consumed, so a reader without a streaming
    checkpoint still skips records that were already processed.
    """

    def __init__(self, store: Store, name: str = "group-reader"):
        super().__init__(store, name)

    def assign(self, start_offsets_df: DataFrame) -> Snapshot:
        """Initialize each group's `start_offset` for partitions where it has no stored offset yet."""
        snapshot = self.store.latest()
        initial_progress_df = anti_join(
            start_offsets_df, snapshot.read(READ_PROGRESS), READ_PROGRESS.key
        ).selectExpr(
            "*",
            "0 AS records_read",
            "0 AS payload_bytes",
            "start_offset AS next_offset",
        )
        return snapshot.commit({READ_PROGRESS: initial_progress_df})

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            *POSITION_COLUMNS, "coalesce(length(payload), 0) AS size"
        )

    def apply(self, batch_df: DataFrame) -> None:
        snapshot = self.store.latest()
        current_progress_df = snapshot.read(READ_PROGRESS).withColumn(
            "offset_id", col("next_offset")
        )
        updated_progress_df = count_records_from_offsets(
            batch_df.distinct(), current_progress_df
        ).selectExpr(
            *READ_PROGRESS.key,
            "start_offset",
            "records_read + records AS records_read",
            "payload_bytes + bytes AS payload_bytes",
            "coalesce(last_offset + 1, next_offset) AS next_offset",
        )
        snapshot.commit({READ_PROGRESS: updated_progress_df}, replace=[READ_PROGRESS])
