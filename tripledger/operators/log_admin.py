"""Event log administration: offsets, retention, redeliveries and dead letters."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from tripledger.execution import materialize
from tripledger.functions.times import utc_date
from tripledger.model import (
    CONSUMER_OFFSETS,
    LOG_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from tripledger.operators.keys import adaptive_lookup, top_per_key, union_all
from tripledger.operators.ordering import (
    integer_blocks,
    max_before,
    running,
    sum_before,
)

RETENTION = timedelta(days=7)
GROUP_BUCKETS = 8
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's `first_offset` and `end_offset` (the next offset to be written)."""
    return records.groupBy(*PARTITION_COLUMNS).agg(
        expr("min(offset_id) AS first_offset"), expr("max(offset_id) + 1 AS end_offset")
    )


def advance_offsets(
    offsets: DataFrame,
    consumer_group: str,
    consumed_records: DataFrame,
    applied_records: DataFrame,
) -> DataFrame:
    """Return a consumer group's updated offset rows after it has read `consumed_records`.

    `applied_records` is the subset that produced a new outcome, so reprocessing records does not
    increase the outcome count.
    """
    progress_dfs = [
        offsets.filter(col("consumer_group") == consumer_group),
        consumed_records.selectExpr(
            *PARTITION_COLUMNS, "offset_id + 1 AS next_offset", "0 AS outcomes"
        ),
        applied_records.selectExpr(*PARTITION_COLUMNS, "1 AS outcomes"),
    ]
    return (
        union_all(progress_dfs)
        .groupBy(*PARTITION_COLUMNS)
        .agg(expr("max(next_offset) AS next_offset"), expr("sum(outcomes) AS outcomes"))
        .withColumn("consumer_group", lit(consumer_group))
    )


def sample_offsets(
    bounds: DataFrame, offsets: DataFrame, consumer_group: str
) -> DataFrame:
    """Sample a consumer group's current offsets in the schema the lag operators expect.

    `bounds` is the output of `partition_bounds`. If the group has not read a partition yet, its
    committed offset defaults to the partition's first offset.
    """
    group_offsets = offsets.filter(col("consumer_group") == consumer_group)
    return bounds.join(group_offsets, list(PARTITION_COLUMNS), "left").select(
        lit(consumer_group).alias("consumer_group"),
        lit(datetime.now(UTC)).alias("observed_at"),
        *PARTITION_COLUMNS,
        coalesce("next_offset", "first_offset").alias("committed_offset"),
        "end_offset",
    )


def _get_publish_times(records: DataFrame) -> DataFrame:
    return records.select(*POSITION_COLUMNS, "published_at").distinct()


def find_offsets_for_time(records: DataFrame, timestamp: Column) -> DataFrame:
    """Find the `reset_offset` per partition that covers all records published at or after `timestamp`.

    Producer timestamps are not monotonic in offset order, so reading from that offset may also
    return older records. These are counted in `earlier_stamped`.
    """
    publish_times = _get_publish_times(records).withColumn(
        "is_recent", col("published_at") >= timestamp
    )
    reset_offsets = publish_times.groupBy(*PARTITION_COLUMNS).agg(
        expr(
            "coalesce(min(if(is_recent, offset_id, NULL)), max(offset_id) + 1) AS reset_offset"
        )
    )
    return (
        adaptive_lookup(publish_times, materialize(reset_offsets), PARTITION_COLUMNS)
        .groupBy(*PARTITION_COLUMNS, "reset_offset")
        .agg(
            expr("count_if(offset_id >= reset_offset) AS records_to_read"),
            expr("count_if(offset_id < reset_offset) AS records_skipped"),
            expr(
                "count_if(offset_id >= reset_offset AND NOT is_recent) AS earlier_stamped"
            ),
        )
    )


def compute_retention_cutoffs(
    records: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Compute each partition's `first_kept_offset`, measuring `retention` from the log's latest record."""
    cutoff_micros = unix_micros(F.max("published_at")) - retention // timedelta(
        microseconds=1
    )
    return find_offsets_for_time(
        records, records.select(timestamp_micros(cutoff_micros)).scalar()
    ).selectExpr(
        *PARTITION_COLUMNS,
        "reset_offset AS first_kept_offset",
        "records_skipped AS expired_records",
        "records_to_read AS kept_records",
    )


def apply_retention(records: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the distinct records at or above the retention `cutoffs`. Only a prefix of a log can expire."""
    retained = adaptive_lookup(records, cutoffs, PARTITION_COLUMNS).filter(
        "offset_id >= first_kept_offset"
    )
    return retained.select(*records.columns).distinct()


def with_committed_offsets(partitions: DataFrame, samples: DataFrame) -> DataFrame:
    """Cross join partitions with consumer groups and add the last known `committed_offset`.

    A group gets a row even for a partition it has never read. The cross join is done through
    hash buckets, so neither side has to fit on a single node.
    """
    consumer_groups = (
        samples.select("consumer_group")
        .distinct()
        .withColumn("bucket", expr(f"pmod(hash(consumer_group), {GROUP_BUCKETS})"))
    )
    latest_commits = (
        samples.filter("committed_offset IS NOT NULL")
        .groupBy(*CONSUMER_OFFSETS.key)
        .agg(expr("max_by(committed_offset, observed_at) AS committed_offset"))
    )
    return (
        partitions.withColumn(
            "bucket", expr(f"explode(sequence(0, {GROUP_BUCKETS - 1}))")
        )
        .join(consumer_groups, "bucket")
        .drop("bucket")
        .join(latest_commits, list(CONSUMER_OFFSETS.key), "left")
    )


def get_resume_offsets(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the `start_offset` per group and partition: the last commit, or else the first offset."""
    commits = with_committed_offsets(partition_bounds(records), samples)
    start_offset = coalesce("committed_offset", "first_offset")
    return commits.select(*CONSUMER_OFFSETS.key, start_offset.alias("start_offset"))


def count_records_from_offsets(
    records: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Add `records`, `bytes` and `last_offset` for the records at or above each start `offset_id`.

    Records must be deduplicated and have a `size` column. The start offsets are unioned with the
    records to pick up running aggregates, so the cost scales with the sum of the two row counts
    rather than their product.
    """
    running_totals = running(
        union_all(
            [
                records.selectExpr(*POSITION_COLUMNS, "size", "true AS is_record"),
                start_offsets,
            ]
        ),
        PARTITION_COLUMNS,
        [desc("offset_id"), desc_nulls_last("is_record")],
        -integer_blocks("offset_id"),
        records=sum_before(expr("int(is_record)")),
        bytes=sum_before(col("size")),
        last_offset=max_before(expr("if(is_record, offset_id, NULL)")),
    )
    return running_totals.filter("is_record IS NULL").drop("size", "is_record")


def count_expired_unread_records(
    records: DataFrame, cutoffs: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the retention `cutoffs` per group and partition, with the `lost_records` that expire unread."""
    positions = with_committed_offsets(cutoffs, samples)
    start_offsets = positions.withColumn(
        "offset_id", least("committed_offset", "first_kept_offset")
    )
    unread = count_records_from_offsets(
        records.selectExpr(*POSITION_COLUMNS, "0 AS size").distinct(), start_offsets
    )
    return unread.selectExpr(
        *positions.columns,
        "nvl2(committed_offset, records - kept_records, expired_records) AS lost_records",
    )


def profile_redeliveries(records: DataFrame) -> DataFrame:
    """Count deliveries, records, republished payloads, late records and missing offsets per partition."""
    delivery_counts = (
        records.groupBy(*POSITION_COLUMNS, expr("unhex(sha2(payload, 256)) AS digest"))
        .count()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            expr("sum(count) AS deliveries"),
            expr("count(*) AS records"),
            expr("count(digest) - count(DISTINCT digest) AS republished"),
        )
    )
    publish_micros = unix_micros("published_at")
    blocks = integer_blocks("offset_id")
    lateness_stats = (
        running(
            _get_publish_times(records),
            PARTITION_COLUMNS,
            ["offset_id"],
            blocks,
            newest=max_before(publish_micros),
        )
        .withColumn("lateness", greatest(col("newest") - publish_micros, lit(0)))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            expr("count_if(lateness > 0) AS late_records"),
            expr("max(lateness) AS max_lateness_micros"),
            expr("max(offset_id) - min(offset_id) + 1 - count(*) AS missing_offsets"),
        )
    )
    return delivery_counts.join(lateness_stats, list(PARTITION_COLUMNS))


def estimate_daily_distinct_keys(records: DataFrame) -> DataFrame:
    """Count deliveries per UTC day, and estimate daily and cumulative distinct message keys."""
    daily_sketches = records.groupBy(
        utc_date("published_at").alias("published_date")
    ).agg(
        expr("count(*) AS deliveries"),
        # Add a prefix because the sketch ignores empty strings, which are valid keys here.
        expr(f"hll_sketch_agg(concat('#', message_key), {SKETCH_BITS}) AS keys"),
    )
    # The unpartitioned window processes only one small sketch per day, not the raw records.
    return daily_sketches.selectExpr(
        "published_date",
        "deliveries",
        "hll_sketch_estimate(keys) AS distinct_events",
        """hll_sketch_estimate(hll_union_agg(keys) OVER (ORDER BY published_date))
           AS cumulative_distinct_events""",
    )


def get_latest_dead_letters(dead_letters: DataFrame, limit: int = 10) -> DataFrame:
    """Return each consumer group's latest dead letters, with the group's total count for each reason."""
    sort_order = [desc(name) for name in ("failed_at", *LOG_ORDER)]
    reason_counts = dead_letters.groupBy("consumer_group", "reason").count()
    return (
        top_per_key(dead_letters, ["consumer_group"], sort_order, limit)
        .join(reason_counts, ["consumer_group", "reason"])
        .selectExpr(
            "consumer_group",
            "item_number",
            *POSITION_COLUMNS,
            "failed_at",
            "reason",
            "count AS same_reason_count",
        )
    )
