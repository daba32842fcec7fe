"""Data quality audits and cross-table reconciliation for the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, concat, lit

from tripledger.execution import checkpoint, spread
from tripledger.model import (
    DATASETS,
    HOURLY_TOTALS,
    LOG_ORDER,
    OUTCOMES,
    RAW_EVENTS,
    REJECTIONS,
    RUNS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    Table,
)
from tripledger.operators import audits, envelope, overlap, reconcile
from tripledger.operators.keys import first_per_key
from tripledger.operators.totals import compute_hourly_totals
from tripledger.sources.tables import read_table, read_tables


def _read_or_derive_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read a table, deriving hourly totals from trips because they are not stored in `data_dir`."""
    if table == HOURLY_TOTALS:
        return compute_hourly_totals(read_table(spark, data_dir, TRIPS))
    return read_table(spark, data_dir, table)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared check constraint."""
    return audits.count_constraint_violations(
        partial(_read_or_derive_table, spark, data_dir)
    )


def audit_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates for each declared or natural key."""
    return audits.count_duplicate_keys(partial(_read_or_derive_table, spark, data_dir))


def audit_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference a missing dataset, run, rule version or trip."""
    return audits.count_orphan_rows(partial(_read_or_derive_table, spark, data_dir))


def audit_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored event and alert ids that do not match the ids derived from their inputs."""
    return audits.find_invalid_derived_ids(
        partial(_read_or_derive_table, spark, data_dir)
    )


def check_ledger_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dataset's ledgers. Fails if its hourly counts do not sum to its trip count."""
    tables = (DATASETS, RUNS, TRIPS, REJECTIONS, OUTCOMES, HOURLY_TOTALS)
    report = reconcile.ledger_agreement(
        *(_read_or_derive_table(spark, data_dir, table) for table in tables)
    )
    message = concat(lit("hourly counts do not add up to the trips of "), "dataset_id")
    return report.filter(assert_true("totals_agree", message).isNull()).drop(
        "totals_agree"
    )


def ledger_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored trips against the first record of each trip in the event log."""
    records, trips = read_tables(spark, data_dir, RAW_EVENTS, TRIPS)
    first_records = first_per_key(
        envelope.decode_valid_trips(spread(records)), TRIPS.key, LOG_ORDER
    )
    logged_trips = first_records.select(
        *TRIPS.key, "source_row_number", *TRIP_VALUE_COLUMNS
    )
    return reconcile.trip_differences(checkpoint(logged_trips), trips)


def missing_row_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source row ranges missing from both the trip and rejection ledgers."""
    return reconcile.missing_ranges(*read_tables(spark, data_dir, TRIPS, REJECTIONS))


def run_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes between consecutive runs of each dataset."""
    return reconcile.outcome_changes(*read_tables(spark, data_dir, RUNS, OUTCOMES))


def rejection_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection rates by dataset, validation policy and reason."""
    return reconcile.rejection_reasons(*read_tables(spark, data_dir, REJECTIONS, TRIPS))


def cross_dataset_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that duplicate a trip in another dataset."""
    return overlap.find_cross_dataset_duplicates(read_table(spark, data_dir, TRIPS))


def overlapping_dataset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets that share trips and measure the overcount in their combined totals."""
    return overlap.group_overlapping_datasets(read_table(spark, data_dir, TRIPS))
