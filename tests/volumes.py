"""Helpers for generating trip data of any size and measuring shuffle volume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def source_rows(spark: SparkSession, row_count: int, files: int = 4) -> DataFrame:
    """Generate valid synthetic trip rows."""
    return spark.range(row_count, numPartitions=2).selectExpr(
        f"sha2(string(id DIV {row_count // files}), 256) AS source_sha256",
        f"id % {row_count // files} AS source_row_number",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ'2024-01-05 08:00:00') AS tpep_pickup_datetime",
        "timestampadd(SECOND, id + 600, TIMESTAMP_NTZ'2024-01-05 08:00:00') AS tpep_dropoff_datetime",
        "id % 5 + 1 AS pulocationid",
        "id % 7 + 1 AS dolocationid",
        "double(id % 9) AS trip_distance",
        "string(id % 40) AS fare_amount",
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
