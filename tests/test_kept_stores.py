"""Tests for jobs that run against an existing store: reruns, sweeps, audits, triage and lineage."""

import json

import pytest

from tests.samples import (
    at,
    dataset,
    digest,
    make_sample_trips,
    run,
    trip,
    write_trip_file,
)
from tests.support import collect_sorted_tuples
from tripledger.errors import NotFound
from tripledger.jobs import audit, landing, lineage, totals, triage
from tripledger.model import (
    ALERT_OUTCOMES,
    DATASETS,
    DEAD_LETTERS,
    HOURLY_TOTALS,
    OUTCOMES,
    REJECTIONS,
    RUNS,
    TRIPS,
)
from tripledger.plans import deliveries
from tripledger.sources.tables import create_literal_table


def commit(store, rows_by_table):
    return store.latest().commit(
        {
            table: create_literal_table(store.spark, table, rows)
            for table, rows in rows_by_table.items()
        }
    )


def test_sweep_ingests_each_filename_once_and_deduplicates_by_content(
    store, zones, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing zone"
    for name in ("b.parquet", "a.parquet"):
        write_trip_file(landing_dir / name, make_sample_trips())
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        # Fail the first attempt after its rows are committed but before its runs are marked completed.
        patch.delattr(landing.runs, "completed")
        landing.sweep(store, str(landing_dir), zones)
    landing.sweep(store, str(landing_dir), zones)

    write_trip_file(landing_dir / "later" / "a.parquet", make_sample_trips())
    (landing_dir / "empty.parquet").touch()
    snapshot = landing.sweep(store, str(landing_dir), zones)
    assert collect_sorted_tuples(landing.sweep_report(snapshot)) == [
        ("a.parquet", 1, "CREATED", "a.parquet", 90, 0, 10, 90, 137_250),
        ("b.parquet", 1, "EXISTING", "a.parquet", 0, 90, 10, 90, 137_250),
        ("empty.parquet", 2, "REFUSED", *[None] * 6),
        ("later/a.parquet", 2, "EXISTING", "a.parquet", 0, 90, 10, 90, 137_250),
    ]
    assert collect_sorted_tuples(snapshot.read(RUNS), "state") == [("COMPLETED",)] * 3
    assert landing.sweep(store, str(landing_dir), zones).version == snapshot.version


def test_audit_reports_each_injected_violation(store, tmp_path):
    commit(store, {TRIPS: [trip(zone, pickup_zone_id=zone) for zone in (1, 2, 3)]})
    hourly_total = (
        totals.rebuild_totals(store).read(HOURLY_TOTALS).toArrow().to_pylist()[0]
    )
    consumer_partition = {"topic": "t", "partition_id": 0, "consumer_group": "g"}
    corrupt_snapshot = commit(
        store,
        {
            TRIPS: [trip("uncounted", pickup_zone_id=4)],
            HOURLY_TOTALS: [
                {**hourly_total, "pickup_zone_id": 2, "total_fare_cents": 1}
            ]
            + [{**hourly_total, "pickup_zone_id": zone} for zone in (3, 3, 5)],
            RUNS: [
                run("right", "COMPLETED", input_count=0),
                run("wrong", "COMPLETED", input_count=1),
                run("open"),
            ],
            DEAD_LETTERS: [
                {**consumer_partition, "offset_id": offset} for offset in (-1, 0, 1, 1)
            ]
            + [
                {
                    **consumer_partition,
                    "offset_id": 2,
                    "payload_sha256": digest(2).upper(),
                }
            ],
            ALERT_OUTCOMES: [
                {**consumer_partition, "offset_id": offset} for offset in (0, 1, 1)
            ],
        },
    )
    report = audit.audit_store(corrupt_snapshot, str(tmp_path / "found"))
    assert collect_sorted_tuples(report) == [
        ("alert_outcomes", 3, 2),
        ("counters", 2, 1),
        ("dead_letters", 5, 4),
        ("totals", 5, 4),
    ]
    violations = collect_sorted_tuples(
        store.spark.read.json(str(tmp_path / "found")), "table_name", "key"
    )
    assert [
        json.loads(key)["pickup_zone_id"]
        for name, key in violations
        if name == HOURLY_TOTALS.name
    ] == [2, 3, 4, 5]
    assert (RUNS.name, '{"run_id":"wrong"}') in violations
    assert store.latest().version == corrupt_snapshot.version


def test_traces_lineage_by_store_dataset_and_run(store):
    def make_outcome(run_id, event_id, outcome, seconds):
        return {
            "run_id": run_id,
            "event_id": event_id,
            "outcome": outcome,
            "recorded_at": at(seconds=seconds),
        }

    def make_rejection(policy, row_number, reason):
        event = {"dataset_id": "d1", "event_id": "b", "rejected_at": at()}
        return {
            **event,
            "validation_policy_version": policy,
            "source_row_number": row_number,
            "reason_code": reason,
        }

    snapshot = commit(
        store,
        {
            DATASETS: [dataset()],
            RUNS: [run("r1"), run("r2", "FAILED")],
            TRIPS: [
                trip("", event_id="a", source_row_number=4),
                trip("", event_id="a", dataset_id="d2"),
            ],
            REJECTIONS: [
                make_rejection("v1", 6, "OLD"),
                make_rejection("v2", 9, "NEW"),
            ],
            OUTCOMES: [
                make_outcome("r2", "a", "ACCEPTED", 0),
                make_outcome("r1", "a", "DUPLICATE", 1),
            ]
            + [
                make_outcome("r1", "b", "REJECTED", 1),
                make_outcome("unknown", "c", "ACCEPTED", 0),
            ],
        },
    )
    expected = [
        ("d1", "a", "trips.parquet", 4, True, 2, "r2", "r1", "DUPLICATE", None, 0),
        ("d1", "b", "trips.parquet", 6, False, 1, "r1", "r1", "REJECTED", "NEW", 0),
        ("d2", "a", None, 0, True, 0, None, None, None, None, 0),
    ]
    assert collect_sorted_tuples(lineage.trace(snapshot)) == expected
    assert collect_sorted_tuples(lineage.trace_dataset(snapshot, "d1")) == expected[:2]
    assert collect_sorted_tuples(lineage.trace_run(snapshot, "r2")) == expected[:1]
    with pytest.raises(NotFound):
        lineage.trace_run(snapshot, "unknown")
