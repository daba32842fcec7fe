"""Read-only data quality checks on a live store. No consumers are run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, to_json

from tripledger.functions.identity import is_digest
from tripledger.model import (
    ALERT_DEAD_LETTERS,
    ALERT_OUTCOMES,
    DEAD_LETTERS,
    HOURLY_TOTALS,
    OUTCOMES,
    RUN_COUNTER_COLUMNS,
    RUNS,
    TOTALS_COLUMNS,
    TRIPS,
    Table,
)
from tripledger.operators.keys import union_all
from tripledger.operators.runs import with_counters
from tripledger.operators.totals import compute_hourly_totals
from tripledger.sources.reports import write_report
from tripledger.sources.store import Snapshot


def audit_store(snapshot: Snapshot, violations_path: str) -> DataFrame:
    """Run all checks and return the `checked` and `violations` counts per `check_name`.

    Each violation is written to the new directory `violations_path`, with its table and key.
    """
    checks = {
        "totals": (HOURLY_TOTALS, _totals(snapshot)),
        "counters": (RUNS, _check_run_counters(snapshot)),
        "dead_letters": (DEAD_LETTERS, _check_dead_letters(snapshot)),
        "alert_outcomes": (ALERT_OUTCOMES, _check_alert_outcomes(snapshot)),
    }
    write_report(
        union_all(_get_violations(name, *check) for name, check in checks.items()),
        violations_path,
    )
    counts = (
        "coalesce(sum(items), 0) AS checked",
        "coalesce(sum(if(is_faulty, items, 0)), 0) AS violations",
    )
    return union_all(
        results.selectExpr(f"'{name}' AS check_name", *counts)
        for name, (_, results) in checks.items()
    )


def _get_violations(check_name: str, table: Table, results: DataFrame) -> DataFrame:
    """Return the keys that failed a check. `results` has an `items` count and an `is_faulty` flag per key."""
    return results.filter("is_faulty").select(
        lit(check_name).alias("check_name"),
        (
            col("table_name")
            if "table_name" in results.columns
            else lit(table.name).alias("table_name")
        ),
        to_json(struct(*table.key), {"timeZone": "UTC"}).alias("key"),
        "items",
    )


def _totals(snapshot: Snapshot) -> DataFrame:
    """Check that each dataset, zone and hour has exactly one totals row, matching the aggregated trips."""
    metrics = f"struct({', '.join(TOTALS_COLUMNS)})"
    totals_dfs = [
        snapshot.read_with_repeats(HOURLY_TOTALS).selectExpr(
            *HOURLY_TOTALS.key, f"{metrics} AS stored"
        ),
        compute_hourly_totals(snapshot.read(TRIPS)).selectExpr(
            *HOURLY_TOTALS.key, f"{metrics} AS actual"
        ),
    ]
    is_violation = expr(
        "count(stored) <> 1 OR max(stored) IS DISTINCT FROM max(actual) AS is_faulty"
    )
    return (
        union_all(totals_dfs)
        .groupBy(*HOURLY_TOTALS.key)
        .agg(expr("1L AS items"), is_violation)
    )


def _check_run_counters(snapshot: Snapshot) -> DataFrame:
    """Check that each completed run's stored counters match those recomputed from its outcomes."""
    completed = (
        snapshot.read(RUNS)
        .filter("state = 'COMPLETED'")
        .withColumn("frozen", struct(*RUN_COUNTER_COLUMNS))
    )
    mismatch_expr = " OR ".join(
        f"frozen.{name} <> {name}" for name in RUN_COUNTER_COLUMNS
    )
    recomputed = with_counters(completed, snapshot.read(OUTCOMES))
    return recomputed.selectExpr(
        "run_id", "1L AS items", f"({mismatch_expr}) IS TRUE AS is_faulty"
    )


def _check_dead_letters(snapshot: Snapshot) -> DataFrame:
    """Check dead letters for duplicate keys, negative partitions or offsets, and malformed non-null digests."""
    dead_letters = union_all(
        snapshot.read_with_repeats(table).withColumn("table_name", lit(table.name))
        for table in (DEAD_LETTERS, ALERT_DEAD_LETTERS)
    )
    digest = col("payload_sha256")
    is_invalid = expr(
        "partition_id < 0 OR offset_id < 0"
    ) | digest.isNotNull() & ~is_digest(digest)
    return dead_letters.groupBy(*DEAD_LETTERS.key).agg(
        F.min("table_name").alias("table_name"),
        count("*").alias("items"),
        ((count("*") > 1) | bool_or(is_invalid)).alias("is_faulty"),
    )


def _check_alert_outcomes(snapshot: Snapshot) -> DataFrame:
    """Check that alert outcomes are unique per consumer group and log position."""
    per_position = snapshot.read(ALERT_OUTCOMES).groupBy(*ALERT_OUTCOMES.key)
    return per_position.agg(
        expr("count(*) AS items"), expr("count(*) > 1 AS is_faulty")
    )
