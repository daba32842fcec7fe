"""Versioned threshold rules: evaluation, version creation and status updates."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tripledger.functions.json_values import variant_to_long, with_json_object
from tripledger.functions.times import duration_seconds
from tripledger.model import REQUEST_ORDER, RULES
from tripledger.operators.keys import (
    first_per_key,
    fits_broadcast,
    last_per_key,
    lookup,
    union_all,
    with_metrics,
)
from tripledger.operators.ordering import (
    integer_blocks,
    max_before,
    running,
    sum_before,
)


@dataclass(frozen=True)
class RuleKind:
    """A rule kind: its threshold's JSON key and default value, and the trip metric it checks.

    `test` returns whether a measured value violates a threshold.
    """

    name: str
    parameter: str
    default: int
    measure: Callable[[], Column]
    test: Callable[[Column, Column], Column] = operator.gt


RULE_KINDS = (
    RuleKind("HIGH_FARE", "threshold_cents", 10_000, lambda: col("fare_cents")),
    RuleKind(
        "LONG_DISTANCE",
        "threshold_milli_miles",
        50_000,
        lambda: col("distance_milli_miles"),
    ),
    RuleKind(
        "UNUSUAL_DURATION",
        "max_duration_seconds",
        10_800,
        duration_seconds,
        lambda seconds, limit: ~seconds.between(0, limit),
    ),
)


def _case_by_kind(
    kind: Column, get_value: Callable[[RuleKind], Column | int]
) -> Column:
    """Return the result of `get_value` for the row's rule kind, or null for an unknown kind."""
    return coalesce(
        *(
            when(kind == rule_kind.name, get_value(rule_kind))
            for rule_kind in RULE_KINDS
        )
    )


def _with_setting(rules: DataFrame) -> DataFrame:
    """Parse `parameters` into `settings` (null unless a JSON object) and extract the kind's `setting`."""
    schema = ", ".join(f"{kind.parameter} variant" for kind in RULE_KINDS)
    return with_json_object(rules, "settings", col("parameters"), schema).withColumn(
        "setting",
        _case_by_kind(col("kind"), lambda kind: col(f"settings.{kind.parameter}")),
    )


def with_thresholds(rules: DataFrame) -> DataFrame:
    """Add the effective `threshold` and `uses_default`; both are null for an unknown kind."""
    configured = variant_to_long(col("setting"))
    default = _case_by_kind(col("kind"), lambda kind: kind.default)
    threshold_columns = {
        "threshold": coalesce(configured, default),
        "uses_default": when(default.isNotNull(), configured.isNull()),
    }
    return (
        _with_setting(rules).withColumns(threshold_columns).drop("settings", "setting")
    )


def measured_value(kind: Column) -> Column:
    """Return the trip metric that a rule of this kind checks."""
    return _case_by_kind(kind, lambda rule_kind: rule_kind.measure())


def trip_matches(kind: Column, threshold: Column) -> Column:
    """Return whether the trip matches a rule of this kind and threshold."""
    return coalesce(
        _case_by_kind(
            kind, lambda rule_kind: rule_kind.test(rule_kind.measure(), threshold)
        ),
        lit(False),
    )


def evaluate_rules(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate each trip against each rule version from `with_thresholds`, adding `is_caught`.

    A small rule table is broadcast as an array, so trips are evaluated without a shuffle. A larger
    one is cross joined with the trips through a grid of evenly sized hash buckets.
    """
    trips = trips.drop("kind")
    if fits_broadcast(rules):
        versions = rules.select(collect_list(struct("*"))).scalar()
        trip_rule_pairs = trips.withColumn("_versions", versions).select(
            *trips.columns, inline("_versions")
        )
    else:
        grid_size = 4 * math.isqrt(
            int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        hash_bucket = f"pmod(hash(*), {grid_size})"
        all_buckets = f"explode(sequence(0, {grid_size - 1}))"
        trip_rule_pairs = (
            trips.selectExpr("*", f"{hash_bucket} AS _row", f"{all_buckets} AS _column")
            .join(
                rules.selectExpr(
                    "*", f"{hash_bucket} AS _column", f"{all_buckets} AS _row"
                ),
                ["_row", "_column"],
            )
            .drop("_row", "_column")
        )
    return trip_rule_pairs.withColumn(
        "is_caught", trip_matches(col("kind"), col("threshold"))
    )


def get_latest_versions(rules: DataFrame) -> DataFrame:
    """Return each rule's highest version, whether or not it is enabled."""
    return last_per_key(rules, ["rule_id"], ["rule_version"])


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build one enabled rule per kind, named after the kind, at version 1 with the default threshold."""
    default_rules = [
        struct(
            lit(kind.name.lower()).alias("rule_id"),
            lit(kind.name).alias("kind"),
            lit(json.dumps({kind.parameter: kind.default})).alias("parameters"),
        )
        for kind in RULE_KINDS
    ]
    return spark.tvf.inline(array(*default_rules)).selectExpr(
        "*", "1 AS rule_version", "true AS enabled", "current_timestamp() AS created_at"
    )


def create_versions(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Process CREATE_RULE requests in order, returning INVALID, CONFLICT, or CREATED with the new row."""
    create_requests = requests.filter("operation = 'CREATE_RULE'").selectExpr(
        *REQUEST_ORDER,
        "rule_change.rule_id",
        "rule_change.rule_version AS asked_version",
        "upper(rule_change.kind) AS kind",
        "coalesce(rule_change.parameters, '{}') AS parameters",
        "coalesce(rule_change.enabled, true) AS enabled",
    )
    valid_requests = _with_setting(create_requests).filter(
        col("rule_id").rlike(r"\P{javaWhitespace}")
        & col("kind").isin([kind.name for kind in RULE_KINDS])
        & col("settings").isNotNull()
        & (col("setting").isNull() | variant_to_long(col("setting")).isNotNull())
    )
    versioned_requests = _assign_versions(
        valid_requests.drop("settings", "setting"), rules
    )

    # Keep the earliest request per version. Existing rows sort first, so they take precedence.
    deduplicated = first_per_key(
        union_all(
            [
                rules.select(*RULES.key),
                versioned_requests.filter("rule_version IS NOT NULL"),
            ]
        ),
        RULES.key,
        REQUEST_ORDER,
    )
    created_versions = deduplicated.withColumnRenamed("received_at", "created_at")
    return (
        create_requests.select("request_id")
        .join(
            valid_requests.selectExpr("request_id", "true AS is_valid"),
            "request_id",
            "left",
        )
        .join(created_versions, "request_id", "left")
        .selectExpr(
            "request_id",
            """CASE WHEN rule_id IS NOT NULL THEN 'CREATED'
                    WHEN is_valid THEN 'CONFLICT' ELSE 'INVALID' END AS result""",
            *RULES.columns,
        )
    )


def _assign_versions(valid_requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rule_version`: the requested version, or the rule's highest version so far plus one.

    This looks sequential but reduces to two running aggregates. Each request without a version
    increments the highest version. After `steps` increments, the highest version is `steps` plus
    the maximum base `level` so far, where an explicit version v after s increments has level v - s.
    """
    stored_max_versions = rules.groupBy("rule_id").agg(
        F.max("rule_version").alias("stored_level")
    )
    requests_with_steps = running(
        lookup(valid_requests, stored_max_versions, ["rule_id"]),
        ["rule_id"],
        REQUEST_ORDER,
        turn=sum_before(lit(1)),
        steps=sum_before(expr("int(asked_version IS NULL)")),
    )
    level_sql = "coalesce(asked_version - steps, if(turn = 0 AND stored_level IS NULL, 0, NULL))"
    requests_with_level = running(
        requests_with_steps,
        ["rule_id"],
        ["turn"],
        integer_blocks("turn"),
        level=max_before(expr(level_sql)),
    )
    max_version_sql = "coalesce(greatest(level, stored_level), 0) + steps"
    version_sql = f"coalesce(asked_version, try_cast({max_version_sql} + 1 AS int))"
    return requests_with_level.withColumn("rule_version", expr(version_sql))


def set_status(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Process SET_RULE_STATUS requests in order, returning INVALID, NOT_FOUND or UPDATED.

    UPDATED responses include `enabled_before` and `enabled_after`. A request without a version
    targets the rule's highest version.
    """
    status_requests = requests.filter("operation = 'SET_RULE_STATUS'").selectExpr(
        *REQUEST_ORDER,
        "rule_change.rule_id",
        "rule_change.rule_version",
        "rule_change.enabled AS enabled_after",
    )
    max_versions = rules.groupBy("rule_id").agg(F.max("rule_version").alias("highest"))
    resolved_requests = lookup(
        status_requests.filter("enabled_after IS NOT NULL"), max_versions, ["rule_id"]
    ).withColumn("rule_version", coalesce("rule_version", "highest"))
    updates = running(
        lookup(
            resolved_requests, rules.select(*RULES.key, "enabled"), RULES.key, "inner"
        ),
        RULES.key,
        REQUEST_ORDER,
        previous=max_before(struct(*REQUEST_ORDER, "enabled_after")),
    ).selectExpr(
        "request_id",
        *RULES.key,
        "coalesce(previous.enabled_after, enabled) AS enabled_before",
        "enabled_after",
    )
    return (
        status_requests.selectExpr(
            *REQUEST_ORDER, "enabled_after IS NOT NULL AS is_valid"
        )
        .join(updates, "request_id", "left")
        .selectExpr(
            *REQUEST_ORDER,
            """CASE WHEN rule_id IS NOT NULL THEN 'UPDATED'
                    WHEN is_valid THEN 'NOT_FOUND' ELSE 'INVALID' END AS result""",
            *RULES.key,
            "enabled_before",
            "enabled_after",
        )
    )


def get_updated_versions(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rule versions updated in the `set_status` responses, with their final `enabled` flag."""
    latest_updates = last_per_key(
        responses.filter("result = 'UPDATED'"), RULES.key, REQUEST_ORDER
    )
    return rules.join(latest_updates, list(RULES.key)).withColumn(
        "enabled", col("enabled_after")
    )


def catalog(rules: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return all rule versions numbered in listing order, with their threshold and alert statistics."""
    alert_stats = alerts.groupBy(*RULES.key).agg(
        count("*").alias("alert_count"), F.max("created_at").alias("last_alert_at")
    )
    # These windows stay small: they cover hand-written rule configuration, never alerts or trips.
    version_desc = desc("rule_version")
    return (
        with_thresholds(rules)
        .join(alert_stats, list(RULES.key), "left")
        .select(
            *RULES.key,
            row_number()
            .over(Window.orderBy("rule_id", version_desc))
            .alias("item_number"),
            "kind",
            "enabled",
            expr(
                "rule_version = max(rule_version) OVER (PARTITION BY rule_id) AS is_latest"
            ),
            "threshold",
            "uses_default",
            zeroifnull("alert_count").alias("alert_count"),
            "last_alert_at",
        )
    )


def backtest(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matches per rule version, enabled or not, and those gained or lost since the previous one."""
    version_window = Window.partitionBy("rule_id").orderBy("rule_version")
    rules_with_previous = with_thresholds(rules).select(
        *RULES.key,
        "kind",
        "threshold",
        lag(struct("rule_version", "kind", "threshold"))
        .over(version_window)
        .alias("previous"),
    )
    matches_previous = trip_matches(col("previous.kind"), col("previous.threshold"))
    match_counts = (
        evaluate_rules(trips, rules_with_previous)
        .filter("is_caught")
        .groupBy(*RULES.key)
        .agg(
            count("*").alias("matched_trips"),
            count_distinct("dataset_id").alias("matched_datasets"),
            count_if(matches_previous).alias("shared_trips"),
        )
    )
    total_trip_count = trips.select(count("*")).scalar()
    return with_metrics(rules_with_previous, RULES.key, match_counts).select(
        *RULES.key,
        "matched_trips",
        "matched_datasets",
        zeroifnull(try_divide("matched_trips", total_trip_count)).alias("match_rate"),
        col("previous.rule_version").alias("previous_version"),
        expr(
            "if(previous IS NULL, NULL, matched_trips - shared_trips) AS gained_trips"
        ),
        (lag("matched_trips").over(version_window) - col("shared_trips")).alias(
            "lost_trips"
        ),
    )
