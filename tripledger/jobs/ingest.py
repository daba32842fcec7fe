"""Ingest log records into the ledgers, as a single batch or per streaming micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr

from tripledger.execution import cached, checkpoint, planned_with
from tripledger.jobs.totals import compute_updated_totals
from tripledger.model import (
    ANALYTICS_GROUP,
    CONSUMER_OFFSETS,
    DATASETS,
    DEAD_LETTERS,
    HOURLY_TOTALS,
    LOG_ORDER,
    OUTCOMES,
    POSITION_COLUMNS,
    REJECTIONS,
    RUNS,
    TRIPS,
    Table,
)
from tripledger.operators import ledger
from tripledger.operators.keys import anti_join, lookup, adaptive_lookup, union_all
from tripledger.operators.lanes import BUCKET_JOIN_CONF, BUCKET_COLUMN, EventBucketing
from tripledger.operators.log_admin import advance_offsets
from tripledger.operators.totals import compute_hourly_totals
from tripledger.sources.store import Snapshot, StagedWrite, Store
from tripledger.sources.tables import empty_table

# Each claim is written once, with the columns of all three ledgers, and each ledger references the
# files it needs. This avoids storing event IDs twice and caching the input for multiple writes.
CLAIMS = Table(
    "claims",
    key=OUTCOMES.key,
    columns={
        **OUTCOMES.columns,
        **TRIPS.columns,
        **REJECTIONS.columns,
        **POSITION_COLUMNS,
    },
    # A run belongs to one dataset, so clustering by run also benefits scans by dataset.
    owner="run_id",
)
_KIND_BY_LEDGER = {TRIPS: "TRIP", REJECTIONS: "SOURCE_REJECTION"}


def write_claims(
    snapshot: Snapshot, claims: DataFrame, in_order: bool = False
) -> StagedWrite:
    """Stage deduplicated claims, partitioned into new trips, new rejections and duplicates.

    Set `in_order` if the claims are already clustered by dataset or run, to write them in input order.
    """
    partition_expr = (
        f"if(is_new, if(kind = 'TRIP', '{TRIPS.name}', '{REJECTIONS.name}'), 'repeats')"
    )
    # Claims that were not read from the log get null position columns.
    df = union_all(
        [ledger.with_write_timestamps(claims), empty_table(claims.sparkSession, CLAIMS)]
    )
    partitions = [TRIPS.name, REJECTIONS.name, "repeats"]
    with planned_with(claims.sparkSession, BUCKET_JOIN_CONF):
        return snapshot.stage(
            CLAIMS,
            df,
            expr(partition_expr),
            partitions,
            gathered=BUCKET_COLUMN in claims.columns,
            in_order=in_order,
        )


def build_ledger_changes(
    snapshot: Snapshot, staged_claims: StagedWrite
) -> dict[Table, DataFrame | StagedWrite]:
    """Build the changes to the three ledgers and hourly totals from staged claims. Commit them atomically."""
    trips = staged_claims.only(TRIPS.name)
    changes = {
        OUTCOMES: staged_claims,
        TRIPS: trips,
        REJECTIONS: staged_claims.only(REJECTIONS.name),
    }
    if not snapshot.has(HOURLY_TOTALS):
        changes[HOURLY_TOTALS] = compute_hourly_totals(
            trips.read(TRIPS).union(snapshot.read(TRIPS))
        )
    elif trips.folders:
        changes[HOURLY_TOTALS] = compute_updated_totals(snapshot, trips.read(TRIPS))
    return changes


def _validate_deliveries(snapshot: Snapshot, deliveries: DataFrame) -> DataFrame:
    return ledger.validate_deliveries(
        deliveries, snapshot.read(RUNS), snapshot.read(DATASETS)
    )


def _resolve_and_stage_claims(
    snapshot: Snapshot, deliveries: DataFrame, outcomes: DataFrame
) -> StagedWrite:
    valid_deliveries = deliveries.filter("refusal IS NULL")
    existing_events = union_all(
        snapshot.read_for(table, deliveries) for table in (TRIPS, REJECTIONS)
    )
    active_runs = (
        snapshot.read(RUNS).filter("state = 'RUNNING'").select("run_id", "dataset_id")
    )
    existing_outcomes = adaptive_lookup(outcomes, active_runs, ["run_id"], "inner")
    bucketing = EventBucketing.measure(
        union_all(df.select("dataset_id") for df in (valid_deliveries, existing_events))
    )
    claims = ledger.claims(
        bucketing.deal(valid_deliveries), bucketing.deal(existing_outcomes)
    )
    return write_claims(
        snapshot, ledger.deduplicate_claims(claims, bucketing.deal(existing_events))
    )


def apply_records(
    store: Store, records: DataFrame, consumer_group: str = ANALYTICS_GROUP
) -> Snapshot:
    """Process log records and commit the ledger rows, totals, dead letters and consumer group offsets.

    Idempotent: records that were already applied have stored outcomes and change nothing.
    """
    snapshot = store.latest()
    with cached(
        _validate_deliveries(snapshot, ledger.deliveries(records))
    ) as deliveries:
        outcomes = snapshot.read_for(OUTCOMES, deliveries)
        staged_claims = _resolve_and_stage_claims(snapshot, deliveries, outcomes)
        applied_claims = staged_claims.read(CLAIMS)
        offsets = advance_offsets(
            snapshot.read(CONSUMER_OFFSETS), consumer_group, deliveries, applied_claims
        )
        changes = {
            **build_ledger_changes(snapshot, staged_claims),
            CONSUMER_OFFSETS: offsets,
        }
        invalid_df = deliveries.filter("refusal IS NOT NULL")
        if not invalid_df.isEmpty():
            new_dead_letters = anti_join(
                ledger.dead_letters(
                    invalid_df,
                    applied_claims,
                    snapshot.read_for(OUTCOMES, invalid_df),
                    consumer_group,
                ),
                snapshot.read_for(DEAD_LETTERS, invalid_df, LOG_ORDER),
                DEAD_LETTERS.key,
            )
            changes[DEAD_LETTERS] = new_dead_letters.withColumn(
                "failed_at", current_timestamp()
            )
        return snapshot.commit(changes)


def merge_ledger(store: Store, table: Table, records: DataFrame) -> DataFrame:
    """Merge log records into the trip or rejection ledger and return the inserted rows.

    Outcomes and totals are written in the same commit, so a consumer can resume from this store.
    """
    snapshot = store.latest()
    claims = ledger.claims(
        _validate_deliveries(snapshot, ledger.deliveries(records)),
        snapshot.read(OUTCOMES),
    )
    ledger_claims = claims.filter(col("kind") == _KIND_BY_LEDGER[table])
    changes = build_ledger_changes(
        snapshot,
        write_claims(
            snapshot, ledger.deduplicate_claims(ledger_claims, snapshot.read(table))
        ),
    )
    del changes[REJECTIONS if table == TRIPS else TRIPS]
    if table == REJECTIONS:
        changes.pop(HOURLY_TOTALS, None)
    return snapshot.commit(changes).read(table, since=snapshot)


def redrive(store: Store, records: DataFrame, version: str) -> DataFrame:
    """Reprocess dead letters with a newly approved envelope `version` and return the result for each.

    Dead letters do not store payloads, so these are looked up in `records` by log position.
    """
    snapshot = store.latest()
    dead_letter_records = lookup(
        records, snapshot.read(DEAD_LETTERS), POSITION_COLUMNS, "left_semi"
    )
    supported_deliveries = ledger.deliveries(dead_letter_records, version).filter(
        "status NOT IN ('MALFORMED', 'UNSUPPORTED_VERSION')"
    )
    deliveries = checkpoint(_validate_deliveries(snapshot, supported_deliveries))
    outcomes = snapshot.read_for(OUTCOMES, deliveries)
    staged_claims = _resolve_and_stage_claims(snapshot, deliveries, outcomes)
    snapshot.commit(build_ledger_changes(snapshot, staged_claims))
    return ledger.resolve_results(deliveries, staged_claims.read(CLAIMS), outcomes)
