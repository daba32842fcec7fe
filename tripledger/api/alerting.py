"""API for managing rules and listing alerts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.functions import col, desc

from tripledger.api import calls
from tripledger.api.calls import apply_filters
from tripledger.jobs import admin
from tripledger.model import ALERTS, RULES
from tripledger.operators.ordering import with_position
from tripledger.operators.paging import PAGE_SIZE
from tripledger.operators.rules import get_latest_versions
from tripledger.sources.store import Store

MAX_PAGE_SIZE = 500
# Pages up to this offset use a top-k query; beyond it, k would be too large for a single task.
MAX_TOP_K_OFFSET = 100_000


class AlertPage(NamedTuple):
    items: list[Row]
    page: int
    limit: int
    total: int


class Alerting:
    """API for the store written by the alert consumer."""

    def __init__(self, store: Store):
        self.store = store

    def list_rules(self, rule_id: str | None = None) -> list[Row]:
        """Return all rule versions, ordered by rule ID and then newest first."""
        rules_df = apply_filters(self.store.latest().read(RULES), rule_id=rule_id)
        return rules_df.orderBy("rule_id", desc("rule_version")).collect()

    def get_rule(self, rule_id: str, version: int | None = None) -> Row:
        """Return the given rule version, defaulting to the latest."""
        versions_df = self.store.latest().read(RULES).filter(col("rule_id") == rule_id)
        rule_df = get_latest_versions(apply_filters(versions_df, rule_version=version))
        return calls.found(rule_df, f"such version of rule {rule_id}")

    def create_rule(
        self,
        rule_id: str,
        kind: str,
        parameters: Mapping[str, object] | None = None,
        version: int | None = None,
        enabled: bool = True,
    ) -> Row:
        """Create the given or next rule version. Older versions are unchanged, including their enabled status."""
        rule_change = {
            "rule_id": rule_id,
            "rule_version": version,
            "kind": kind,
            "parameters": json.dumps(parameters or {}),
            "enabled": enabled,
        }
        request_df = calls.create_request_df(
            self.store.spark, "CREATE_RULE", rule_change=rule_change
        )
        response = calls.collect_response(
            admin.create_rules(self.store, request_df), f"create rule {rule_id}"
        )
        return self.get_rule(rule_id, response.rule_version)

    def set_rule_status(
        self, rule_id: str, enabled: bool, version: int | None = None
    ) -> Row:
        """Enable or disable the given rule version, defaulting to the latest."""
        rule_change = {"rule_id": rule_id, "rule_version": version, "enabled": enabled}
        request_df = calls.create_request_df(
            self.store.spark, "SET_RULE_STATUS", rule_change=rule_change
        )
        response = calls.collect_response(
            admin.toggle_rules(self.store, request_df), f"switch rule {rule_id}"
        )
        return self.get_rule(rule_id, response.rule_version)

    def list_alerts(
        self,
        dataset_id: str | None = None,
        rule_id: str | None = None,
        page: int = 0,
        limit: int = PAGE_SIZE,
    ) -> AlertPage:
        """Return a page of alerts, newest first. Out-of-range `page` and `limit` values are clamped."""
        page = max(page, 0)
        limit = min(max(limit, 1), MAX_PAGE_SIZE)
        alerts_df = apply_filters(
            self.store.latest().read(ALERTS), dataset_id=dataset_id, rule_id=rule_id
        )
        sort_order = [desc("created_at"), "alert_id"]
        offset = page * limit
        if offset <= MAX_TOP_K_OFFSET:
            remaining_df = alerts_df.orderBy(*sort_order).offset(offset)
        else:
            ranked_df = with_position(alerts_df, [], sort_order).filter(
                col("position") >= offset
            )
            remaining_df = ranked_df.select(*alerts_df.columns).orderBy(*sort_order)
        return AlertPage(remaining_df.take(limit), page, limit, alerts_df.count())
