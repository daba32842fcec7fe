"""Service latency percentiles and the release gate that a replay must pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, unix_micros

from tripledger.functions.amounts import is_finite
from tripledger.functions.times import SECOND
from tripledger.operators.keys import lookup, with_metrics
from tripledger.operators.ordering import compute_percentiles


@dataclass(frozen=True)
class ReleaseThresholds:
    min_events_per_second: float = 1000
    max_ack_p95_ms: float = 250
    max_query_p95_ms: float = 300


def _with_latency_ms(requests: DataFrame) -> DataFrame:
    seconds = col("duration_seconds")
    return requests.filter(is_finite(seconds)).withColumn("ms", seconds * 1000)


def summarize_latency(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact latency percentiles, min, max and mean per operation, in milliseconds.

    All metrics are 0 for an operation with no valid durations.
    """
    latencies = _with_latency_ms(requests)
    summary_stats = latencies.groupBy("operation").agg(
        count("*").alias("timed_calls"),
        F.min("ms").alias("min"),
        F.max("ms").alias("max"),
        avg("ms").alias("avg"),
    )
    operations = requests.select("operation").distinct()
    percentile_stats = compute_percentiles(latencies, ["operation"], "ms", percentiles)
    metric_columns = [
        *(f"p{percentile}" for percentile in percentiles),
        "min",
        "max",
        "avg",
    ]
    return with_metrics(
        operations, ["operation"], summary_stats, percentile_stats
    ).select(
        "operation",
        "timed_calls",
        *(bround(name, 2).alias(f"{name}_ms") for name in metric_columns),
    )


def release_gate(requests: DataFrame, thresholds: ReleaseThresholds) -> DataFrame:
    """Check each run's throughput, p95 batch latency and p95 dataset query latency against `thresholds`."""
    latencies = _with_latency_ms(requests)
    batches = latencies.filter("operation = 'INGEST_BATCH' AND run_id IS NOT NULL")
    queries = latencies.filter("operation = 'ZONE_HOURLY'")

    # Compute end times relative to the run start: a double holding epoch seconds would have too
    # little precision left for the durations.
    run_starts = batches.groupBy("run_id").agg(F.min("received_at").alias("started_at"))
    seconds_since_start = (
        unix_micros("received_at") - unix_micros("started_at")
    ) / SECOND
    runs = (
        lookup(batches, run_starts, ["run_id"])
        .groupBy("run_id")
        .agg(
            expr("sum(coalesce(record_count, 0)) AS records"),
            F.max(seconds_since_start + col("duration_seconds")).alias(
                "elapsed_seconds"
            ),
            F.min("dataset_id").alias("dataset_id"),
        )
    )
    ack_p95 = compute_percentiles(batches, ["run_id"], "ms", [95]).withColumnRenamed(
        "p95", "ack_p95_ms"
    )
    query_p95 = compute_percentiles(queries, ["dataset_id"], "ms", [95])
    passed = (
        (col("events_per_second") >= thresholds.min_events_per_second)
        & (col("ack_p95_ms") < thresholds.max_ack_p95_ms)
        & (col("query_p95_ms") < thresholds.max_query_p95_ms)
    )
    return (
        lookup(runs.join(ack_p95, "run_id"), query_p95, ["dataset_id"])
        .selectExpr(
            "run_id",
            "records",
            "elapsed_seconds",
            "if(elapsed_seconds > 0, records / elapsed_seconds, 0D) AS events_per_second",
            "ack_p95_ms",
            "coalesce(p95, 0D) AS query_p95_ms",
        )
        .withColumn("passed", passed)
    )
