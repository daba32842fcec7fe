"""Query tests with hand-computed results, covering ties, page boundaries and range boundaries."""

import base64
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.samples import (
    at,
    dataset,
    digest,
    log_records,
    rejection_envelope,
    make_requests,
    make_rule,
    run,
    source_row,
    trip,
    trip_envelope,
)
from tests.support import collect_sorted_tuples
from tripledger import model
from tripledger.jobs.totals import merge_increment
from tripledger.plans import (
    alerting,
    deliveries,
    intake,
    mobility,
    operations,
    quality,
    reading,
    replays,
)

TABLES = [table for table in vars(model).values() if isinstance(table, model.Table)]
ZONES = [
    {"location_id": zone, "borough": "Harbor", "zone_name": f"Pier {zone}"}
    for zone in (1, 2, 10, 11)
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on rows passed by table name; all other tables are empty."""

    def run_query(query, *columns, options=None, **rows):
        for table in TABLES:
            schema = to_arrow_schema(StructType.fromDDL(table.schema))
            pq.write_table(
                pa.Table.from_pylist(rows.get(table.name, []), schema),
                tmp_path / f"{table.name}.parquet",
            )
        return collect_sorted_tuples(
            query(spark, str(tmp_path), **(options or {})), *columns
        )

    return run_query


def cursor(key):
    return (
        base64.urlsafe_b64encode(f"2024-01-01T12:00:00Z|{key}".encode())
        .decode()
        .rstrip("=")
    )


def rejection(event, row=0, reason="INVALID_FARE"):
    key_fields = {
        "dataset_id": "d1",
        "event_id": event,
        "validation_policy_version": "v1",
    }
    return {
        **key_fields,
        "source_row_number": row,
        "reason_code": reason,
        "rejected_at": at(),
    }


def outcome(run_id, event, result):
    return {"run_id": run_id, "event_id": event, "outcome": result}


def make_alert(alert_id, event="e", rule_id="high_fare"):
    rule_key = {"rule_id": rule_id, "rule_version": 1}
    return {
        "alert_id": alert_id,
        "dataset_id": "d1",
        "event_id": digest(event),
        **rule_key,
        "created_at": at(),
    }


def make_hourly_request(start, end, **overrides):
    time_range = {"range_start": at(hours=start), "range_end": at(hours=end)}
    return {"operation": "ZONE_HOURLY", "dataset_id": "d1", **time_range, **overrides}


HOURLY_CASE = {
    "datasets": [dataset()],
    "trip_events": [
        trip("first instant", pickup_at=at(), pickup_zone_id=11, fare_cents=100),
        trip("last instant", pickup_at=at(hours=1, microseconds=-1), fare_cents=None),
        trip("next hour", pickup_at=at(hours=1.9), fare_cents=-30),
    ],
    "api_requests": make_requests(
        make_hourly_request(0, 1),
        make_hourly_request(0.5, 1.1),
        make_hourly_request(0, 1.1, page_limit=1),
        make_hourly_request(1, 1),
        make_hourly_request(0, 1, dataset_id="d2"),
        make_hourly_request(-1, 0),
    ),
}


def test_range_totals_ignore_the_page_limit(answer):
    assert answer(reading.range_totals_requests, **HOURLY_CASE) == [
        (0, 2, 5000, 100, 1, 2, 100),
        (1, 1, 2500, -30, 1, 1, -30),
        (2, 3, 7500, 70, 2, 2, 35),
        (5, 0, 0, 0, 0, 0, None),
    ]


def test_hourly_trend_includes_hour_index_and_peak(answer):
    assert answer(reading.hourly_trend, **HOURLY_CASE) == [
        ("d1", at(), 1, 2, 2),
        ("d1", at(hours=1), 2, 1, 2),
    ]


def test_rejections_with_equal_timestamps_are_paginated_by_key(answer):
    request = {"operation": "LIST_REJECTIONS", "dataset_id": "d1", "page_limit": 2}
    requests = make_requests(
        request,
        {**request, "page_cursor": cursor("c:v1")},
        {**request, "page_cursor": "?"},
    )
    tables = {
        "datasets": [dataset()],
        "rejected_events": list(map(rejection, "abcd")),
        "api_requests": requests,
    }
    actual = answer(
        reading.rejection_page_requests,
        "request_id",
        "item_number",
        "item_key",
        "next_cursor",
        **tables,
    )
    assert actual == [
        (0, 1, "d:v1", None),
        (0, 2, "c:v1", cursor("c:v1")),
        (1, 1, "b:v1", None),
        (1, 2, "a:v1", None),
        (2, 0, None, None),
    ]


def test_full_last_page_of_datasets_has_no_cursor(answer):
    datasets = [dataset(f"d{number:02d}") for number in range(100)]
    runs = [
        run("a", "COMPLETED", dataset_id="d00"),
        run("b", "FAILED", dataset_id="d00"),
    ]
    pages = answer(reading.dataset_pages, datasets=datasets, replay_runs=runs)
    assert pages[0] == ("d00", 2, 50, True, "FAILED", None)
    assert [row for row in pages if row[-1]] == [
        ("d50", 1, 50, False, None, cursor("d50"))
    ]


def test_run_listing_has_a_cursor_only_when_it_exceeds_the_page_size(answer):
    runs = [run("r00", "FAILED"), *(run(f"r{number:02d}") for number in range(1, 51))]
    pages = answer(
        reading.run_pages,
        "item_number",
        "listing",
        "run_id",
        "next_cursor",
        replay_runs=runs,
    )
    assert len(pages) == 50 + 50 + 51 + 51
    assert [row[1:] for row in pages[-4:]] == [
        ("ALL", "r01", cursor("r01")),
        ("DATASET", "r01", cursor("r01")),
        ("DATASET_STATE", "r01", None),
        ("STATE", "r01", None),
    ]


def test_alerts_with_equal_timestamps_are_paginated_by_ascending_id(answer):
    alerts = [
        make_alert("a00", rule_id="HIGH_FARE"),
        *(make_alert(f"a{number:02d}") for number in range(1, 51)),
    ]
    pages = answer(
        reading.alert_pages,
        "alert_id",
        "listing",
        "page_number",
        "item_number",
        "total_alerts",
        alerts=alerts,
    )
    assert [row[1:] for row in pages[-4:]] == [
        ("ALL", 1, 1, 51),
        ("DATASET", 1, 1, 51),
        ("DATASET_RULE", 0, 50, 50),
        ("RULE", 0, 50, 50),
    ]


def test_ledger_is_compared_with_the_first_logged_version(answer):
    trips = [
        trip(name, source_row_number=7) for name in ("same", "changed", "unlogged")
    ] + [trip("x", dataset_id="d2")]
    envelopes = [
        trip_envelope("same"),
        trip_envelope("same", FareCents=1),
        trip_envelope("unstored"),
    ]
    envelopes.append(trip_envelope("changed", FareCents=None, PickupZoneID=3))
    actual = answer(
        quality.ledger_log_diff,
        "difference",
        "changed_columns",
        trip_events=trips,
        raw_events=log_records(envelopes),
    )
    assert actual == [
        ("CHANGED", "pickup_zone_id,fare_cents"),
        ("ONLY_LEDGER", None),
        ("ONLY_LOG", None),
    ]


def test_gaps_start_at_row_zero_and_end_at_the_highest_known_row(answer):
    trips = [trip(row, source_row_number=row) for row in (-4, 2, 3, 40_000)]
    gaps = answer(
        quality.missing_row_ranges,
        trip_events=trips,
        rejected_events=[rejection("a", 3), rejection("b", 5)],
    )
    assert gaps == [("d1", 0, 1, 2), ("d1", 4, 4, 1), ("d1", 6, 39_999, 39_994)]


def test_run_comparison_skips_runs_without_outcomes(answer):
    outcomes = [outcome("r1", event, "ACCEPTED") for event in "abc"] + [
        outcome("r3", event, "DUPLICATE") for event in "bcd"
    ]
    actual = answer(
        quality.run_outcome_changes,
        replay_runs=list(map(run, ["r3", "r2", "r1"])),
        run_event_outcomes=outcomes,
    )
    assert actual == [
        ("r3", "ABSENT", "DUPLICATE", "d1", "r1", 1),
        ("r3", "ACCEPTED", "ABSENT", "d1", "r1", 1),
        ("r3", "ACCEPTED", "DUPLICATE", "d1", "r1", 2),
    ]


def test_rejection_share_counts_an_event_in_both_ledgers_once(answer):
    rejections = [
        rejection(digest("both"), 8),
        rejection("b", 3),
        rejection("c", 1, "INVALID_DISTANCE"),
    ]
    actual = answer(
        quality.rejection_reason_report,
        rejected_events=rejections,
        trip_events=[trip("both"), trip("t")],
    )
    assert actual == [
        ("d1", "v1", "INVALID_DISTANCE", 1, 1, 0, 0.25),
        ("d1", "v1", "INVALID_FARE", 2, 3, 1, 0.5),
    ]


def test_cross_dataset_duplicates_reference_the_earliest_ingested_trip(answer):
    def make_trip(dataset_id, event, day, fare=None):
        return trip(
            "",
            dataset_id=dataset_id,
            event_id=event,
            ingested_at=at(days=day),
            fare_cents=fare,
        )

    trips = [
        make_trip("d2", "b", 0),
        make_trip("d2", "c", 0),
        make_trip("d1", "a", 1),
        make_trip("d3", "d", 1, fare=0),
    ]
    assert answer(quality.cross_dataset_duplicates, trip_events=trips) == [
        ("d1", "a", "d2", "b", 2)
    ]


def test_borough_report_uses_local_dates_and_breaks_ties_by_lowest_zone_id(answer):
    trips = [
        trip(1, pickup_at=at(hours=17, seconds=-1), pickup_zone_id=11),
        trip(2),
        trip(3, pickup_at=at(hours=17), pickup_zone_id=99, fare_cents=None),
    ]
    assert answer(
        mobility.borough_daily_report, trip_events=trips, taxi_zones=ZONES
    ) == [
        ("Harbor", date(2024, 1, 1), 2, 5000, 2468, 2, 1234, 10),
        ("Unknown", date(2024, 1, 2), 1, 2500, 0, 0, None, 99),
    ]


def test_zone_flows_use_the_upper_median(answer):
    dropoffs = [(20, 60), (20, 90), (10, -0.5), (30, 5), (None, 5)]
    trips = [
        trip(pair, dropoff_zone_id=pair[0], dropoff_at=at(minutes=15, seconds=pair[1]))
        for pair in dropoffs
    ]
    flows = answer(
        mobility.zone_flow_matrix,
        "dropoff_zone_id",
        "origin_share",
        "median_duration_seconds",
        trip_events=trips,
    )
    assert flows == [(10, 0.25, -1), (20, 0.5, 90), (30, 0.25, 5)]


def test_alert_rate_counts_distinct_alerted_trips(answer):
    alerts = [
        make_alert("1", rule_id="a"),
        make_alert("2", rule_id="B"),
        make_alert("3", "unknown trip", "a"),
    ]
    rates = answer(
        alerting.alert_rate_by_zone,
        trip_events=[trip("e"), trip("f")],
        alerts=alerts,
        taxi_zones=ZONES,
    )
    assert rates == [(10, "Pier 10", "Harbor", 2, 1, 2, 0.5, "B")]


def test_alert_evidence_reports_missing_references_and_uses_an_exclusive_threshold(
    answer,
):
    alerts = [
        make_alert("1", "dear"),
        make_alert("2", "at"),
        make_alert("3", "gone"),
        make_alert("4", "gone", "unknown rule"),
    ]
    trips = [trip("dear", fare_cents=10_001), trip("at", fare_cents=10_000)]
    columns = "alert_id", "threshold", "measured_value", "status"
    actual = answer(
        alerting.alert_evidence,
        *columns,
        alerts=alerts,
        trip_events=trips,
        alert_rules=[make_rule(enabled=False)],
    )
    assert actual == [
        ("1", 10_000, 10_001, "CONFIRMED"),
        ("2", 10_000, 10_000, "NOT_MATCHED"),
        ("3", 10_000, None, "NO_TRIP"),
        ("4", None, None, "NO_RULE"),
    ]


def test_backtest_reports_gained_and_lost_matches_when_rule_kind_changes(answer):
    versions = [
        make_rule("r", '{"threshold_cents": 5}'),
        make_rule("r", rule_version=4, kind="LONG_DISTANCE", enabled=False),
    ]
    trips = [
        trip(pair, fare_cents=pair[0], distance_milli_miles=pair[1])
        for pair in [(5, 0), (6, 0), (6, 50_001), (None, 50_001)]
    ]
    assert answer(alerting.rule_backtest, alert_rules=versions, trip_events=trips) == [
        ("r", 1, 2, 1, 0.5, None, None, None),
        ("r", 4, 2, 1, 0.5, 1, 1, 1),
    ]


def test_drain_rates_skip_a_failed_poll(answer):
    partition = {
        "consumer_group": "g",
        "topic": model.TOPIC,
        "partition_id": 0,
        "end_offset": 100,
    }
    polls = [
        {**partition, "observed_at": at(seconds=10 * n), "committed_offset": c}
        for n, c in enumerate([0, None, 60, 50])
    ]
    assert answer(operations.lag_drain_rate, offset_samples=polls * 2) == [
        ("g", at(seconds=20), 40, 20, 3, 40 / 3),
        ("g", at(seconds=30), 50, 10, -1, None),
    ]


def test_distinguishes_redelivered_republished_late_and_missing_records(answer):
    first, republished, _, *null_records = log_records(
        [b"a", b"a", b"lost", None, None]
    )
    records = [
        first,
        first,
        {**republished, "published_at": at(seconds=3.5)},
        *null_records,
    ]
    assert answer(operations.log_redelivery_profile, raw_events=records) == [
        (model.TOPIC, 0, 5, 4, 1, 1, 500_000, 1)
    ]


def test_latency_percentiles_do_not_interpolate(answer):
    durations = [number / 1000 for number in range(1, 21)] + [None, float("inf")]
    requests = make_requests(
        *({"operation": "A", "duration_seconds": seconds} for seconds in durations),
        {"operation": "B"},
    )
    assert answer(operations.latency_percentiles, api_requests=requests) == [
        ("A", 20, 11, 20, 20, 1, 20, 10.5),
        ("B", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_throughput_threshold_is_inclusive_and_latency_threshold_is_exclusive(answer):
    batches = [
        ("at the rate", 125, 0.125),
        ("at the latency", 500, 0.25),
        ("slow", 124, 0.125),
    ]
    columns = ("run_id", "record_count", "duration_seconds")
    requests = make_requests(
        *(
            {"operation": "INGEST_BATCH", **dict(zip(columns, batch))}
            for batch in batches
        )
    )
    actual = answer(
        operations.replay_throughput_gate, "run_id", "passed", api_requests=requests
    )
    assert actual == [("at the latency", False), ("at the rate", True), ("slow", False)]


def test_duplicates_are_reported_only_at_the_commit_stage(answer):
    envelopes = [
        trip_envelope("old"),
        trip_envelope("new"),
        rejection_envelope("new"),
        trip_envelope("x", SourceSHA256="0" * 64),
    ]
    tables = {
        "datasets": [dataset()],
        "replay_runs": [run()],
        "trip_events": [trip("old")],
        "raw_events": log_records(envelopes),
    }
    assert answer(
        deliveries.delivery_ack_stages, "ack_stage", "outcome_code", "records", **tables
    ) == [
        ("ACK_STAGE_DATABASE_COMMITTED", "OUTCOME_ACCEPTED", 2),
        ("ACK_STAGE_DATABASE_COMMITTED", "OUTCOME_DUPLICATE", 1),
        ("ACK_STAGE_DATABASE_COMMITTED", "OUTCOME_UNSPECIFIED", 1),
        ("ACK_STAGE_KAFKA_PUBLISHED", "OUTCOME_ACCEPTED", 3),
        ("ACK_STAGE_KAFKA_PUBLISHED", "OUTCOME_REJECTED", 1),
    ]


def test_triage_reason_counts_include_dead_letters_beyond_the_limit(answer):
    records = log_records([None, None, trip_envelope("of no run")])
    columns = (
        "consumer_group",
        "item_number",
        "offset_id",
        "reason",
        "same_reason_count",
    )
    assert answer(
        deliveries.dead_letter_triage,
        *columns,
        options={"count": 2},
        raw_events=records * 2,
    ) == [
        ("alerts-v1", 1, 1, "MALFORMED", 2),
        ("alerts-v1", 2, 0, "MALFORMED", 2),
        ("analytics-v1", 1, 2, "RUN_NOT_RUNNING", 1),
        ("analytics-v1", 2, 1, "INVALID_RECORD", 2),
    ]


def test_quality_profile_counts_all_violations_per_row(answer):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    rows = [
        source_row(0),
        source_row(1, tpep_pickup_datetime=dst_gap_time, fare_amount="x"),
        source_row(2, dolocationid=99),
    ]
    [(_, *metrics)] = answer(
        intake.source_quality_profile, source_trips=rows * 2, taxi_zones=ZONES
    )
    assert metrics == [3, 0, 1, 1, 0, 1, 0, 1, 1, 1]


def test_reconciliation_fails_on_a_corrupted_ledger(answer, store):
    tables = {
        "source_trips": [source_row()],
        "taxi_zones": ZONES,
        "datasets": [dataset()],
        "replay_runs": [run()],
    }

    def reconcile_fares():
        report = answer(
            replays.baseline_reconcile, options={"output": store.folder.root}, **tables
        )
        return [row[2:] for row in report if row[1] == "fare_cents"]

    assert reconcile_fares() == [(1235, 1235, "PASS")]
    merge_increment(store, 1, store.latest().read(model.TRIPS))
    assert reconcile_fares() == [(1235, 2470, "FAIL")]
