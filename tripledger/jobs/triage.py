"""Dead-letter triage. Nothing here runs a consumer or modifies the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, length

from tripledger.execution import materialize
from tripledger.model import (
    ALERT_DEAD_LETTERS,
    DEAD_LETTERS,
    LOG_ORDER,
    POSITION_COLUMNS,
    REJECTIONS,
    TRIPS,
)
from tripledger.operators.envelope import with_declared_version
from tripledger.operators.keys import flag_present, lookup, adaptive_lookup, union_all
from tripledger.sources.store import Snapshot


def dead_letters(snapshot: Snapshot) -> DataFrame:
    """Return the stored dead letters of both consumers."""
    return union_all(map(snapshot.read, (DEAD_LETTERS, ALERT_DEAD_LETTERS)))


def sort_newest_first(dlq_df: DataFrame) -> DataFrame:
    return dlq_df.orderBy(*map(desc, ("failed_at", *LOG_ORDER)), "consumer_group")


def assess_dead_letter_impact(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Enrich each dead letter with payload details from the log `records` and whether its event was stored.

    `failed_in_both` is true if another consumer group also failed on the record. `schema_version` is
    the version declared by a well-formed payload. `event_stored` is true if the message key matches
    the id of a stored trip or rejection; otherwise the event may be lost.
    """
    dlq_df = dead_letters(snapshot)
    failed_records = adaptive_lookup(
        records.select(*POSITION_COLUMNS, "payload"),
        dlq_df.select(*POSITION_COLUMNS),
        POSITION_COLUMNS,
        "left_semi",
    )
    payloads = with_declared_version(failed_records).withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )

    failed_keys = materialize(
        dlq_df.filter("message_key <> ''").select("message_key").distinct()
    )
    stored_keys = union_all(
        snapshot.read(table).selectExpr("event_id AS message_key")
        for table in (TRIPS, REJECTIONS)
    )
    matched_keys = adaptive_lookup(
        stored_keys, failed_keys, ["message_key"], "left_semi"
    ).distinct()

    # A log position has at most one dead letter per consumer group.
    flagged = dlq_df.withColumn(
        "failed_in_both", count("*").over(Window.partitionBy(*LOG_ORDER)) > 1
    )
    enriched = lookup(flagged, payloads.drop("payload").distinct(), POSITION_COLUMNS)
    impact_columns = "failed_in_both", "payload_bytes", "schema_version", "event_stored"
    report = flag_present(enriched, matched_keys, ["message_key"], "event_stored")
    return report.select(
        "consumer_group", *POSITION_COLUMNS, "reason", *impact_columns, "failed_at"
    )
