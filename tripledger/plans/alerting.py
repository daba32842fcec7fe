"""Queries for managing alert rules and evaluating them against stored trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.jobs import admin, alerting
from tripledger.model import ALERTS, REQUESTS, RULES, TRIPS, ZONES
from tripledger.operators import alerts, rules, zones
from tripledger.operators.keys import flag_present
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import read_table, read_tables


def rule_seed_defaults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert any missing default rules and return the updated rule table."""
    store = open_working_store(spark, data_dir, RULES, root=output)
    inserted_rules = admin.seed_rules(store)
    return flag_present(
        store.latest().read(RULES), inserted_rules, RULES.key, "is_new"
    ).drop("created_at")


def rule_create_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid rule definitions under the requested version, defaulting to the next version."""
    store = open_working_store(spark, data_dir, RULES, root=output)
    return admin.create_rules(store, read_table(spark, data_dir, REQUESTS)).drop(
        "created_at"
    )


def rule_set_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enable and disable rule versions as requested."""
    store = open_working_store(spark, data_dir, RULES, root=output)
    return admin.toggle_rules(store, read_table(spark, data_dir, REQUESTS)).drop(
        "received_at"
    )


def rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rule versions with their effective thresholds and alert counts."""
    return rules.catalog(*read_tables(spark, data_dir, RULES, ALERTS))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule version on stored trips and compare it with the previous version."""
    return rules.backtest(*read_tables(spark, data_dir, TRIPS, RULES))


def alert_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill and return alerts that are missing because of outages or newer rules."""
    store = open_working_store(spark, data_dir, RULES, ALERTS, root=output)
    return alerting.backfill(store, read_table(spark, data_dir, TRIPS)).drop(
        "created_at"
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored alert with its trip's measured value and its rule version's threshold."""
    return alerts.evidence(*read_tables(spark, data_dir, ALERTS, RULES, TRIPS))


def alert_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of trips with an alert in each pickup zone."""
    return zones.compute_alert_rates(
        *read_tables(spark, data_dir, TRIPS, ALERTS, ZONES)
    )
