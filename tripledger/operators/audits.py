"""Data quality audits. Parquet does not enforce constraints, so they are checked with queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, count, count_if, expr, lit

from tripledger import model
from tripledger.functions.identity import alert_id, is_digest, try_event_id
from tripledger.functions.times import hour_start
from tripledger.model import (
    ALERTS,
    DATASETS,
    HOURLY_TOTALS,
    OUTCOMES,
    RAW_EVENTS,
    REJECTIONS,
    RULES,
    RUNS,
    SOURCE_TRIPS,
    TRIPS,
    Table,
)
from tripledger.operators.catalog import FILE_KEY
from tripledger.operators.keys import lookup, union_all

# A function that reads a table as a DataFrame, such as `Snapshot.read`.
TableReader = Callable[[Table], DataFrame]


class ForeignKey(NamedTuple):
    """A constraint that each `child` row references a `parent` row by its primary key."""

    child: Table
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(RUNS, DATASETS),
    ForeignKey(TRIPS, DATASETS),
    ForeignKey(REJECTIONS, DATASETS),
    ForeignKey(OUTCOMES, RUNS),
    ForeignKey(ALERTS, RULES),
    ForeignKey(ALERTS, TRIPS),
)
_KEYED_TABLES = (
    SOURCE_TRIPS,
    RAW_EVENTS,
    DATASETS,
    RUNS,
    TRIPS,
    REJECTIONS,
    OUTCOMES,
    RULES,
    ALERTS,
)
UNIQUE_KEYS = (
    *((table, table.key) for table in _KEYED_TABLES),
    (DATASETS, FILE_KEY),
    (TRIPS, ("dataset_id", "source_row_number")),
)


def build_violation_conditions() -> dict[Table, dict[str, Column]]:
    """Return the predicates that match invalid rows, keyed by table and check name."""

    def is_invalid_digest(column: str) -> Column:
        return ~is_digest(col(column))

    def is_not_in(column: str, allowed_values: Sequence[str]) -> Column:
        return ~col(column).isin(*allowed_values)

    return {
        DATASETS: {
            "digest": is_invalid_digest("source_sha256"),
            "domain": is_not_in("status", model.DATASET_STATUSES),
            "range": expr("source_size_bytes < 0"),
        },
        RUNS: {
            "domain": is_not_in("state", model.RUN_STATES),
            "time_order": expr(
                "finished_at IS NOT NULL AND (started_at <= finished_at) IS NOT TRUE"
            ),
        },
        TRIPS: {
            "digest": is_invalid_digest("event_id"),
            "range": expr("""source_row_number < 0 OR distance_milli_miles < 0
                   OR pickup_zone_id < 1 OR dropoff_zone_id < 1"""),
            "time_order": expr("dropoff_at < pickup_at"),
        },
        REJECTIONS: {
            "digest": is_invalid_digest("event_id"),
            "range": expr("source_row_number < 0"),
        },
        OUTCOMES: {
            "digest": is_invalid_digest("event_id"),
            "domain": is_not_in("outcome", model.OUTCOME_NAMES),
            "reason": expr("reason_code IS NOT NULL AND outcome <> 'REJECTED'"),
        },
        HOURLY_TOTALS: {
            "range": expr("pickup_zone_id < 1 OR total_distance_milli_miles < 0"),
        },
    }


def validate_totals(totals: DataFrame) -> DataFrame:
    """Return the hourly totals unchanged, failing the job if a row violates an internal invariant."""
    is_hour_aligned = col("pickup_hour_utc") == hour_start("pickup_hour_utc")
    is_valid = is_hour_aligned & expr("fare_observed_count BETWEEN 0 AND trip_count")
    message = "an hourly total is off the hour or observes more fares than trips"
    return totals.filter(assert_true(is_valid, message).isNull())


def count_constraint_violations(read_table: TableReader) -> DataFrame:
    """Count violations per table and check, scanning each table once."""

    def audit_table(table: Table, checks: dict[str, Column]) -> DataFrame:
        df = (
            validate_totals(read_table(table))
            if table == HOURLY_TOTALS
            else read_table(table)
        )
        violation_counts = (
            count_if(condition).alias(name) for name, condition in checks.items()
        )
        return (
            df.agg(count("*").alias("checked_rows"), *violation_counts)
            .unpivot("checked_rows", list(checks), "check_name", "violations")
            .selectExpr(
                f"'{table.name}' AS table_name",
                "check_name",
                "checked_rows",
                "violations",
            )
        )

    return union_all(
        audit_table(table, checks)
        for table, checks in build_violation_conditions().items()
    )


def count_duplicate_keys(
    read_table: TableReader,
    unique_keys: Sequence[tuple[Table, Sequence[str]]] = UNIQUE_KEYS,
) -> DataFrame:
    """Return duplicate key statistics, one row per table and unique key."""

    def audit_key(table: Table, key_columns: Sequence[str]) -> DataFrame:
        key_counts = read_table(table).groupBy(*key_columns).count()
        return key_counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{','.join(key_columns)}' AS key_columns",
            "coalesce(sum(count), 0) AS total_rows",
            "count(*) AS distinct_keys",
            "count_if(count > 1) AS repeated_keys",
            "coalesce(max(count), 0) AS max_rows_per_key",
        )

    return union_all(
        audit_key(table, key_columns) for table, key_columns in unique_keys
    )


def count_orphan_rows(
    read_table: TableReader, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the child rows with no matching parent, one row per foreign key."""

    def audit_foreign_key(child: Table, parent: Table) -> DataFrame:
        parent_keys = read_table(parent).selectExpr(*parent.key, "true AS present")
        child_counts = read_table(child).groupBy(*parent.key).count()
        return child_counts.join(parent_keys, list(parent.key), "left").selectExpr(
            f"'{child.name}' AS child_table",
            f"'{parent.name}' AS parent_table",
            "coalesce(sum(count), 0) AS child_rows",
            "coalesce(sum(if(present, 0, count)), 0) AS orphan_rows",
            "count_if(present IS NULL) AS missing_keys",
        )

    return union_all(audit_foreign_key(*foreign_key) for foreign_key in foreign_keys)


def find_invalid_derived_ids(read_table: TableReader) -> DataFrame:
    """Recompute trip, rejection and alert ids and return those flagged UNDERIVABLE or MISMATCH."""
    ledger_rows = union_all(
        read_table(table).selectExpr(
            f"'{table.name}' AS table_name",
            "dataset_id",
            "event_id AS stored_id",
            f"{policy_expr} AS policy",
            "source_row_number",
        )
        for table, policy_expr in (
            (TRIPS, "''"),
            (REJECTIONS, "validation_policy_version"),
        )
    )
    events = lookup(ledger_rows, read_table(DATASETS), ["dataset_id"]).withColumn(
        "expected_id", try_event_id(col("source_sha256"), col("source_row_number"))
    )
    alerts = read_table(ALERTS).select(
        lit(ALERTS.name).alias("table_name"),
        "dataset_id",
        col("alert_id").alias("stored_id"),
        lit("").alias("policy"),
        alert_id(col("event_id"), col("rule_id"), col("rule_version")).alias(
            "expected_id"
        ),
    )
    return (
        alerts.unionByName(events.select(*alerts.columns))
        .filter("expected_id IS DISTINCT FROM stored_id")
        .withColumn(
            "problem", expr("if(expected_id IS NULL, 'UNDERIVABLE', 'MISMATCH')")
        )
    )
