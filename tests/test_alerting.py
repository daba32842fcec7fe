from random import Random

import pytest

from tests.samples import at, log_records, make_requests, make_rule
from tests.support import records, settings, collect_sorted_tuples
from tripledger.jobs import admin
from tripledger.model import (
    RAW_EVENTS,
    REQUESTS,
    RULES,
    TRIPS,
)
from tripledger.operators import rules
from tripledger.sources.event_log import EventLog
from tripledger.sources.tables import create_literal_table


@pytest.fixture
def log(spark, tmp_path):
    return EventLog(spark, str(tmp_path / "log"))


def publish_payloads(log, payloads, first_offset=0):
    log.append(
        create_literal_table(log.spark, RAW_EVENTS, log_records(payloads, first_offset))
    )
    return log.stream()


def add_rules(store, *rule_rows):
    store.latest().commit({RULES: create_literal_table(store.spark, RULES, rule_rows)})


def test_only_a_top_level_number_overrides_the_default_threshold(spark):
    numeric_cases = {
        "12000.9": 12_000,
        "-1.9": -1,
        "5.5e3": 5500,
        "1e30": 2**63 - 1,
        "-1e30": -(2**63),
    }
    fallback_cases = [
        '"4500"',
        "null",
        "true",
        "[1]",
        '{"threshold_cents": 1}',
        "1} and more",
        "NaN",
    ]
    rule_rows = [
        make_rule(parameters=f'{{"threshold_cents": {value}}}', rule_version=version)
        for version, value in enumerate([*numeric_cases, *fallback_cases])
    ]
    rule_rows.append(make_rule(kind="NIGHT_RIDE", rule_version=99))
    actual = records(
        rules.with_thresholds(create_literal_table(spark, RULES, rule_rows)),
        "rule_version",
    )
    assert [(row["threshold"], row["uses_default"]) for row in actual] == [
        *((threshold, False) for threshold in numeric_cases.values()),
        *[(10_000, True)] * len(fallback_cases),
        (None, None),
    ]


def test_batch_version_assignment_matches_sequential_processing(spark, store):
    rng = Random(4)
    add_rules(
        store, make_rule("stored", rule_version=5), make_rule("stored", rule_version=40)
    )
    requested_versions = [
        ("below_zero", -5),
        ("below_zero", None),
        ("fresh", None),
        ("fresh", -9),
        ("fresh", None),
    ]
    requested_versions += [
        (
            rng.choice(["stored", "stored", "new"]),
            rng.choice([None, rng.randrange(i + 9)]),
        )
        for i in range(300)
    ]
    versions_by_rule = {"stored": {5, 40}}
    expected = []
    for request_id, (rule_id, version) in enumerate(requested_versions):
        versions = versions_by_rule.setdefault(rule_id, set())
        version = max(versions, default=0) + 1 if version is None else version
        expected.append(
            (request_id, "CONFLICT", None)
            if version in versions
            else (request_id, "CREATED", version)
        )
        versions.add(version)

    changes = [
        {"rule_id": rule_id, "rule_version": version, "kind": "high_fare"}
        for rule_id, version in requested_versions
    ]
    requests = make_requests(
        *({"operation": "CREATE_RULE", "rule_change": change} for change in changes)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        responses_df = admin.create_rules(
            store, create_literal_table(spark, REQUESTS, requests)
        )
    assert (
        collect_sorted_tuples(responses_df, "request_id", "result", "rule_version")
        == expected
    )
    expected_keys = sorted(
        (rule_id, version)
        for rule_id, versions in versions_by_rule.items()
        for version in versions
    )
    assert (
        collect_sorted_tuples(store.latest().read(RULES), *RULES.key) == expected_keys
    )


def test_rejects_invalid_rule_definitions(spark):
    valid_rule = {
        "rule_id": "r",
        "kind": "HIGH_FARE",
        "parameters": '{"max_duration_seconds": "x"}',
    }
    invalid_overrides = [
        *({"rule_id": text} for text in (None, "", " \t\n\u2003")),
        *({"kind": text} for text in (None, " HIGH_FARE", "NIGHT_RIDE")),
        *(
            {"parameters": text}
            for text in ("", "null", "[1]", "{} x", '{"threshold_cents": null}')
        ),
    ]
    changes = [
        *({**valid_rule, **override} for override in invalid_overrides),
        None,
        valid_rule,
    ]
    requests = make_requests(
        *({"operation": "CREATE_RULE", "rule_change": change} for change in changes)
    )
    responses_df = rules.create_versions(
        create_literal_table(spark, REQUESTS, requests),
        create_literal_table(spark, RULES, []),
    )
    results = [row["result"] for row in records(responses_df, "request_id")]
    assert results == ["INVALID"] * (len(invalid_overrides) + 1) + ["CREATED"]
