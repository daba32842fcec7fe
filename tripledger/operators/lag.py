"""Compute consumer lag from samples of committed and end offsets.

A poll is the set of samples for one consumer group at one timestamp. A failed offset read is
reported as a failure, never as zero lag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    struct,
    unix_micros,
    when,
)

from tripledger.execution import materialize
from tripledger.functions.times import SECOND, utc_date
from tripledger.model import TOPIC
from tripledger.operators.keys import anti_join, adaptive_lookup
from tripledger.operators.ordering import (
    WindowAggregate,
    group_max,
    max_before,
    running,
    sum_before,
)

POLL_KEY = ("consumer_group", "observed_at")


@dataclass(frozen=True)
class AlarmPolicy:
    """Alarm thresholds. An alarm fires when lag exceeds `max_lag` for more than `patience_seconds`."""

    max_lag: int = 5_000
    patience_seconds: int = 180
    critical_lag: int = 50_000

    def is_breached(self) -> Column:
        """Return whether a poll's total lag exceeds `max_lag`; false for a failed poll."""
        return expr(f"(total_lag > {self.max_lag}) IS TRUE")


def _with_lag(samples: DataFrame, topic: str) -> DataFrame:
    is_valid = (col("topic") == topic) & expr("committed_offset <= end_offset")
    lag = when(is_valid, expr("end_offset - committed_offset"))
    return samples.distinct().withColumn("lag", lag)


def compute_poll_lag(samples: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Compute each poll's lag on `topic`. Lag metrics are null if `status` is NO_OFFSETS or BAD_OFFSETS."""
    status_expr = """CASE WHEN partition_count = 0 THEN 'NO_OFFSETS'
                     WHEN usable < partition_count THEN 'BAD_OFFSETS' ELSE 'OK' END"""
    return (
        _with_lag(samples, topic)
        .groupBy(*POLL_KEY)
        .agg(
            count_if(col("topic") == topic).alias("partition_count"),
            expr("count(lag) AS usable"),
            expr("sum(lag) AS total_lag"),
            expr("max(lag) AS max_lag"),
            expr(
                "min_by(partition_id, (-lag, partition_id)) FILTER (WHERE lag >= 0) AS worst"
            ),
        )
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *POLL_KEY,
            "status",
            "partition_count",
            "if(status = 'OK', total_lag, NULL) AS total_lag",
            "if(status = 'OK', max_lag, NULL) AS max_lag",
            "if(status = 'OK', worst, NULL) AS worst_partition_id",
        )
    )


def partition_lag(samples: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Return per-partition lag for successful polls, ordered by poll and partition."""
    topic_samples = _with_lag(samples, topic).filter(col("topic") == topic)
    failed_samples = topic_samples.filter("lag IS NULL")
    return anti_join(topic_samples, failed_samples, POLL_KEY).orderBy(
        *POLL_KEY, "partition_id"
    )


def _with_running_poll_aggregates(
    polls: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    return running(
        polls,
        ["consumer_group"],
        ["observed_at"],
        utc_date("observed_at"),
        **aggregates,
    )


def compute_drain_rates(polls: DataFrame) -> DataFrame:
    """Compute the backlog drain rate since the previous successful poll and the estimated time to drain."""
    successful_polls = polls.filter("status = 'OK'").select(*POLL_KEY, "total_lag")
    elapsed_seconds = (
        unix_micros("observed_at") - unix_micros("previous.observed_at")
    ) / SECOND
    return (
        _with_running_poll_aggregates(
            successful_polls, previous=max_before(struct("observed_at", "total_lag"))
        )
        .filter("previous IS NOT NULL")
        .withColumn("elapsed_seconds", elapsed_seconds)
        .withColumn(
            "drain_per_second",
            expr("(previous.total_lag - total_lag) / elapsed_seconds"),
        )
        .withColumn(
            "seconds_to_drain",
            expr(
                """CASE WHEN total_lag = 0 THEN 0D
                           WHEN drain_per_second > 0 THEN total_lag / drain_per_second END"""
            ),
        )
        .drop("previous")
    )


def detect_lag_alarms(polls: DataFrame, policy: AlarmPolicy) -> DataFrame:
    """Return one row per episode of consecutive breaching polls lasting longer than `patience_seconds`."""
    observed_at = col("observed_at")
    sessionized = _with_running_poll_aggregates(
        polls.select(*POLL_KEY, "total_lag"),
        # Gaps and islands: breaches preceded by the same number of non-breaching polls share an episode.
        episode=sum_before((~policy.is_breached()).cast("int")),
        latest_poll_at=group_max(observed_at),
    )
    breaches = materialize(sessionized.filter(policy.is_breached()))
    episode_key = ["consumer_group", "episode"]
    episode_starts = breaches.groupBy(*episode_key).agg(
        F.min(observed_at).alias("first_poll_at")
    )
    elapsed_micros = unix_micros(observed_at) - unix_micros("first_poll_at")
    return (
        adaptive_lookup(breaches, episode_starts, episode_key)
        .groupBy("consumer_group", "first_poll_at")
        .agg(
            F.max(observed_at).alias("last_poll_at"),
            F.min(
                when(elapsed_micros > policy.patience_seconds * SECOND, observed_at)
            ).alias("fired_at"),
            count("*").alias("polls"),
            F.max("total_lag").alias("peak_lag"),
            (F.max("total_lag") > policy.critical_lag).alias("is_critical"),
            bool_or(observed_at == col("latest_poll_at")).alias("is_open"),
        )
        .filter("fired_at IS NOT NULL")
    )
