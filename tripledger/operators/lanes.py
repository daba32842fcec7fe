"""Event bucketing: a single shuffle shared by all event id comparisons and the ledger layout.

A bucket holds all events of one dataset or, for a large dataset, one hash partition of its event
ids. DataFrames with the same bucketing are co-partitioned, so they can be joined and ranked
without another shuffle as long as the key includes the bucket column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, pmod, struct, when

from tripledger.functions.identity import try_event_id
from tripledger.model import SOURCE_KEY_COLUMNS

BUCKET_COLUMN = "_lane"
# Each task gets several buckets to balance the load, but few enough rows to sort in memory.
LANE_ROWS, TASK_ROWS = 32_768, 262_144

# By default, Spark reshuffles both sides of a join unless they are partitioned by all join keys.
BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class EventBucketing:
    per_dataset: Column
    tasks: int

    @classmethod
    def measure(cls, df: DataFrame, events_per_row: str = "1") -> EventBucketing:
        """Derive bucket and task counts from the number of events per `dataset_id`.

        Only the ids of datasets that need multiple buckets are collected to the driver.
        """
        sizes = df.groupBy("dataset_id").agg(
            expr(f"coalesce(sum({events_per_row}), 0) AS size")
        )
        size_by_id = dict(
            sizes.groupBy(expr(f"if(size > {LANE_ROWS}, dataset_id, NULL)"))
            .sum("size")
            .collect()
        )
        total_events = sum(size_by_id.values())
        ids_by_bucket_count = defaultdict(list)
        size_by_id.pop(None, None)
        for dataset_id, size in size_by_id.items():
            ids_by_bucket_count[1 << (size // LANE_ROWS).bit_length()].append(
                dataset_id
            )
        bucket_counts = (
            when(col("dataset_id").isin(ids), count)
            for count, ids in ids_by_bucket_count.items()
        )
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_events / LANE_ROWS),
        )
        # Use at least two partitions, since Spark reshuffles a single partition before a join.
        return cls(
            coalesce(*bucket_counts, lit(1)),
            max(2, parallelism, math.ceil(total_events / TASK_ROWS)),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a bucket column derived from `dataset_id` and `event_id`, and repartition by it.

        Event ids are incompressible and dominate the row size, so ids that can be derived from the
        source file hash and row number are nulled before the shuffle and recomputed after it.
        All other ids are shuffled with their rows.
        """
        bucket_index = pmod(F.hash("event_id"), self.per_dataset)
        df = df.withColumn(BUCKET_COLUMN, F.hash("dataset_id", bucket_index))
        if not SOURCE_KEY_COLUMNS.keys() <= set(df.columns):
            return df.repartition(self.tasks, BUCKET_COLUMN)
        derived_id = try_event_id(col("source_sha256"), col("source_row_number"))
        return (
            df.withColumn(
                "event_id",
                when(~derived_id.eqNullSafe(col("event_id")), struct("event_id")),
            )
            .repartition(self.tasks, BUCKET_COLUMN)
            .withColumn(
                "event_id",
                when(isnull("event_id"), derived_id).otherwise(
                    col("event_id")["event_id"]
                ),
            )
        )


def prefix_key_with_bucket(df: DataFrame, key: Iterable[str]) -> list[str]:
    """Return `key`, prefixed with the bucket column if `df` is bucketed."""
    return [BUCKET_COLUMN, *key] if BUCKET_COLUMN in df.columns else list(key)
