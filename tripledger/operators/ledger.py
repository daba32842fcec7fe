"""Exactly-once processing of events with at-least-once delivery.

Events are deduplicated on two keys. The first valid delivery of a (run, event) *claims* it and
gets an outcome; later deliveries are retries. The first trip claim for a (dataset, event) is
ACCEPTED and written to the trip ledger; claims from later runs are DUPLICATE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from tripledger.model import (
    ENVELOPE_VERSION,
    LOG_ORDER,
    OUTCOME_NAMES,
    OUTCOMES,
    POSITION_COLUMNS,
    REJECTIONS,
    TRIPS,
)
from tripledger.operators import envelope
from tripledger.operators.keys import (
    anti_join,
    reorder_key_for_sort,
    first_per_key,
    flag_present,
    lookup,
    union_all,
)
from tripledger.operators.lanes import prefix_key_with_bucket

# Wire names of the two producer acknowledgement stages.
PUBLISHED_STAGE = "ACK_STAGE_KAFKA_PUBLISHED"
COMMITTED_STAGE = "ACK_STAGE_DATABASE_COMMITTED"

_CLAIM_COLUMNS = [name for name in envelope.EVENT_COLUMNS if name != "source_sha256"]
_DEAD_LETTER_COLUMNS = ["message_key", "payload_sha256", "published_at"]
_LOG_POSITION_EXPR = f"struct({', '.join(LOG_ORDER)})"


def deliveries(records: DataFrame, version: str = ENVELOPE_VERSION) -> DataFrame:
    """Validate log records and replace each payload with its SHA-256 digest."""
    digest = expr("sha2(coalesce(payload, X''), 256)")
    return (
        envelope.validate(records, version)
        .withColumn("payload_sha256", digest)
        .drop("payload")
    )


def validate_deliveries(
    deliveries_df: DataFrame, runs: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Add a `refusal` column with the reason a delivery failed validation, or null if it is valid.

    Columns needed only for dead letters are nulled on valid rows, since the result is usually cached.
    """
    active_runs = runs.filter("state = 'RUNNING'")
    flagged = flag_present(
        deliveries_df,
        active_runs,
        ["dataset_id", "run_id"],
        "run_is_open",
        measure=True,
    )
    flagged = flag_present(
        flagged,
        datasets,
        ["dataset_id", "source_sha256"],
        "source_matches",
        measure=True,
    )
    refusal_expr = """CASE WHEN fault IS NOT NULL THEN 'INVALID_RECORD'
                      WHEN NOT run_is_open THEN 'RUN_NOT_RUNNING'
                      WHEN kind = 'TRIP' AND NOT source_matches THEN 'SOURCE_MISMATCH' END"""
    return flagged.withColumn("refusal", expr(refusal_expr)).selectExpr(
        *POSITION_COLUMNS,
        *envelope.EVENT_COLUMNS,
        "refusal",
        *(
            f"if(refusal IS NULL, NULL, {name}) AS {name}"
            for name in _DEAD_LETTER_COLUMNS
        ),
    )


def claims(validated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the first valid delivery, in log order, for each (run, event) with no stored outcome."""
    key = prefix_key_with_bucket(validated, OUTCOMES.key)
    candidates = validated.filter("refusal IS NULL").select(
        *prefix_key_with_bucket(validated, POSITION_COLUMNS), *_CLAIM_COLUMNS
    )
    return anti_join(first_per_key(candidates, key, LOG_ORDER), outcomes, key)


def deduplicate_claims(
    claims_df: DataFrame, *ledgers: DataFrame, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Add each claim's `outcome` and an `is_new` flag for trips and rejections new to the ledgers.

    `ledgers` are the trip ledger, the rejection ledger or both. `order` ranks claims on the same
    event from different runs (at most one per run). Leave it empty to skip a sort when each
    dataset has a single run. Either all inputs use the same `EventBucketing`, or none is bucketed.
    """
    # Key trips like rejections with an empty policy, so one join covers both ledgers.
    join_key = reorder_key_for_sort(
        prefix_key_with_bucket(claims_df, ["policy", *TRIPS.key])
    )
    policy = expr("coalesce('under ' || validation_policy_version, '')")
    ledger_entries = union_all(
        [
            claims_df.select(*prefix_key_with_bucket(claims_df, REJECTIONS.key)).limit(
                0
            ),
            *ledgers,
        ]
    )
    existing_keys = ledger_entries.withColumn("policy", policy).selectExpr(
        *join_key, "true AS is_stored"
    )
    is_new = col("is_stored").isNull()
    if order:
        is_new &= row_number().over(Window.partitionBy(*join_key).orderBy(*order)) == 1
    joined = claims_df.withColumn("policy", policy).join(
        existing_keys, join_key, "left"
    )
    return with_outcome(joined, is_new).drop("policy", "is_stored")


def with_outcome(claims_df: DataFrame, is_new: Column) -> DataFrame:
    """Add the `is_new` flag and the `outcome` derived from it."""
    outcome_expr = "if(kind = 'TRIP', if(is_new, 'ACCEPTED', 'DUPLICATE'), 'REJECTED')"
    return claims_df.withColumn("is_new", is_new).withColumn(
        "outcome", expr(outcome_expr)
    )


def with_write_timestamps(claims_df: DataFrame) -> DataFrame:
    """Set each ledger's write timestamp column to the current time."""
    now = current_timestamp()
    return claims_df.withColumns(
        {"ingested_at": now, "rejected_at": now, "recorded_at": now}
    )


def resolve_results(
    validated: DataFrame, claims_df: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Deduplicate records and add their `result`: APPLIED, RETRY or the refusal reason.

    A retry gets the original `outcome` and `reason_code`, even if its run has since ended.
    `outcomes` is the ledger snapshot from before the claims. Claims with no outcome assigned yet
    leave `outcome` null, which is sufficient for identifying dead letters.
    """
    first_outcomes = union_all(
        [outcomes, claims_df.withColumn("claimed_at", expr(_LOG_POSITION_EXPR))]
    )
    first_outcomes = first_outcomes.selectExpr(
        *OUTCOMES.key, "struct(claimed_at, outcome, reason_code) AS first"
    )
    result_expr = f"""CASE WHEN refusal = 'INVALID_RECORD' OR first IS NULL THEN refusal
                      WHEN first.claimed_at > {_LOG_POSITION_EXPR} THEN refusal
                      WHEN first.claimed_at = {_LOG_POSITION_EXPR} THEN 'APPLIED'
                      ELSE 'RETRY' END"""
    record_columns = [*POSITION_COLUMNS, *_DEAD_LETTER_COLUMNS, "run_id", "kind"]
    records = validated.select(*record_columns, "event_id", "refusal").distinct()
    return (
        lookup(records, first_outcomes, OUTCOMES.key)
        .withColumn("result", expr(result_expr))
        .selectExpr(
            *record_columns,
            "result",
            "if(result IN ('APPLIED', 'RETRY'), first.outcome, NULL) AS outcome",
            "if(result IN ('APPLIED', 'RETRY'), first.reason_code, NULL) AS reason_code",
        )
    )


def dead_letters(
    validated: DataFrame, claims_df: DataFrame, outcomes: DataFrame, consumer_group: str
) -> DataFrame:
    """Return records that failed validation with their `reason`, excluding harmless retries."""
    return (
        resolve_results(validated.filter("refusal IS NOT NULL"), claims_df, outcomes)
        .filter("result <> 'RETRY'")
        .select(
            *POSITION_COLUMNS,
            lit(consumer_group).alias("consumer_group"),
            expr("coalesce(message_key, '') AS message_key"),
            "payload_sha256",
            col("result").alias("reason"),
            "published_at",
        )
    )


def count_acknowledgements(results: DataFrame) -> DataFrame:
    """Count each run's well-formed records by acknowledgement stage and outcome code.

    Duplicates are not known at publish time, so the published and committed counts can differ.
    """
    published_code = when(col("kind") == "TRIP", "ACCEPTED").otherwise("REJECTED")
    outcome = col("outcome")
    committed_code = when(outcome.isin(*OUTCOME_NAMES), outcome).otherwise(
        "UNSPECIFIED"
    )
    code_by_stage = create_map(
        lit(PUBLISHED_STAGE), published_code, lit(COMMITTED_STAGE), committed_code
    )
    return (
        results.filter("result <> 'INVALID_RECORD'")
        .select("run_id", explode(code_by_stage).alias("ack_stage", "code"))
        .groupBy(
            "run_id", "ack_stage", expr("concat('OUTCOME_', code) AS outcome_code")
        )
        .agg(expr("count(*) AS records"))
    )
