"""Batch queries that decode and validate log records and apply them to the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.execution import checkpoint, materialize, spread, new_work_dir
from tripledger.jobs import ingest
from tripledger.model import (
    ALERTS_GROUP,
    ANALYTICS_GROUP,
    DATASETS,
    OUTCOMES,
    POSITION_COLUMNS,
    RAW_EVENTS,
    REJECTIONS,
    RUNS,
    TRIPS,
)
from tripledger.operators import alerts, envelope, ledger
from tripledger.operators.keys import lookup
from tripledger.operators.log_admin import get_latest_dead_letters
from tripledger.sources.reports import write_apart
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import read_table, read_tables


def _read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, RAW_EVENTS))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's envelope status and, if the status is OK, its fields as typed columns."""
    decoded = envelope.decode(_read_event_log(spark, data_dir))
    return decoded.select(
        *POSITION_COLUMNS, "status", *envelope.EVENT_COLUMNS
    ).distinct()


def validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first field validation error, if any, for each decodable record.

    Invalid records are written separately, with their payloads.
    """
    validated = (
        envelope.validate(_read_event_log(spark, data_dir))
        .filter("status = 'OK'")
        .selectExpr(
            *POSITION_COLUMNS,
            "kind",
            "fault",
            "if(fault IS NULL, NULL, payload) AS payload",
            "if(fault IS NULL, 'sound', 'faulty') AS verdict",
        )
        .distinct()
    )
    report = write_apart(
        validated, "verdict", output or new_work_dir(spark, "validation")
    )
    return report.select(*POSITION_COLUMNS, "kind", "fault")


def _load_decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate the log, checkpointing it because both claims and delivery results use it."""
    runs, datasets = read_tables(spark, data_dir, RUNS, DATASETS)
    return checkpoint(
        ledger.validate_deliveries(
            ledger.deliveries(_read_event_log(spark, data_dir)), runs, datasets
        )
    )


def _resolve_against_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = _load_decoded_log(spark, data_dir)
    outcomes, trips = read_tables(spark, data_dir, OUTCOMES, TRIPS)
    return ledger.resolve_results(
        deliveries,
        ledger.deduplicate_claims(ledger.claims(deliveries, outcomes), trips),
        outcomes,
    )


def resolve_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each record would be applied, treated as a retry, or dead-lettered."""
    return _resolve_against_ledger(spark, data_dir).select(
        *POSITION_COLUMNS, "result", "outcome", "reason_code"
    )


def delivery_ack_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's acknowledgements at the publish and ledger commit stages."""
    return ledger.count_acknowledgements(_resolve_against_ledger(spark, data_dir))


def merge_trip_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new trips from the log into the trip ledger and return them."""
    store = open_working_store(
        spark, data_dir, DATASETS, RUNS, OUTCOMES, TRIPS, root=output
    )
    return ingest.merge_ledger(store, TRIPS, _read_event_log(spark, data_dir)).drop(
        "ingested_at"
    )


def merge_rejection_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new rejections from the log into the rejection ledger and return them."""
    store = open_working_store(
        spark, data_dir, DATASETS, RUNS, OUTCOMES, REJECTIONS, root=output
    )
    inserted_rejections = ingest.merge_ledger(
        store, REJECTIONS, _read_event_log(spark, data_dir)
    )
    return inserted_rejections.drop("rejected_at")


def dead_letter_triage(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest records each consumer would dead-letter, with counts per failure reason."""
    records, outcomes = read_tables(spark, data_dir, RAW_EVENTS, OUTCOMES)
    deliveries = _load_decoded_log(spark, data_dir)
    claims = ledger.claims(deliveries, outcomes)
    analytics_dead_letters = materialize(
        ledger.dead_letters(deliveries, claims, outcomes, ANALYTICS_GROUP)
    )
    # Alert validation is less strict, so only the analytics dead letters need to be parsed again.
    candidates = lookup(records, analytics_dead_letters, POSITION_COLUMNS, "left_semi")
    dead_letters = analytics_dead_letters.unionByName(
        alerts.dead_letters(alerts.deliveries(candidates), ALERTS_GROUP)
    )
    return get_latest_dead_letters(
        dead_letters.withColumnRenamed("published_at", "failed_at"), count
    )


def redrive_dead_letters(
    spark: SparkSession,
    data_dir: str,
    approved_version: str = "raw-event:v2",
    output: str | None = None,
) -> DataFrame:
    """Apply the log, then redrive dead letters that use a newly approved envelope version."""
    store = open_working_store(
        spark, data_dir, DATASETS, RUNS, OUTCOMES, TRIPS, REJECTIONS, root=output
    )
    records = _read_event_log(spark, data_dir)
    ingest.apply_records(store, records)
    return ingest.redrive(store, records, approved_version).select(
        *POSITION_COLUMNS, "result", "outcome"
    )
