from random import Random

import pytest

from tests.samples import (
    CHECKSUM,
    dataset,
    log_records,
    rejection_envelope,
    run,
    trip_envelope,
)
from tests.support import collect_sorted_tuples
from tripledger.jobs import ingest
from tripledger.model import (
    DATASETS,
    HOURLY_TOTALS,
    RAW_EVENTS,
    REJECTIONS,
    RUNS,
    TRIPS,
)
from tripledger.operators import keys
from tripledger.sources.event_log import EventLog
from tripledger.sources.tables import create_literal_table

OPEN_RUNS = {"r1": "d1", "r2": "d1", "r3": "d2"}


@pytest.fixture(autouse=True)
def catalog(spark, store):
    runs = [
        run(run_id, dataset_id=dataset_id) for run_id, dataset_id in OPEN_RUNS.items()
    ] + [run("over", "FAILED")]
    store.latest().commit(
        {
            DATASETS: create_literal_table(
                spark, DATASETS, [dataset("d1"), dataset("d2")]
            ),
            RUNS: create_literal_table(spark, RUNS, runs),
        }
    )


@pytest.fixture
def log(spark, tmp_path):
    return EventLog(spark, str(tmp_path / "log"))


def make_records_df(spark, payloads, first_offset=0):
    return create_literal_table(spark, RAW_EVENTS, log_records(payloads, first_offset))


def make_conflicting_payloads(count):
    """Generate trip and rejection payloads that reuse event IDs across runs and cover each failure type."""
    rng = Random(3)
    payloads = []
    for row_number in range(count):
        run_id = rng.choice([*OPEN_RUNS, *OPEN_RUNS, "over", "unknown"])
        dataset_id = OPEN_RUNS.get(run_id, "d1") if rng.random() < 0.85 else "d2"
        ids = {"RunID": run_id, "DatasetID": dataset_id, "SourceRowNumber": row_number}
        event = rng.randrange(count // 8)
        choices = [
            trip_envelope(event, **ids, FareCents=row_number),
            trip_envelope(event, **ids, SourceSHA256="cd" * 32),
            rejection_envelope(event, **ids, ValidationPolicyVersion=rng.choice("ab")),
            None,
        ]
        payloads.append(rng.choices(choices, weights=[12, 3, 5, 1])[0])
    return payloads


def build_reference_ledger(payloads):
    """Compute the expected ledger rows and dead letters by processing records sequentially."""
    outcomes = {}
    trips = {}
    rejections = {}
    dead_letters = []
    for offset, payload in enumerate(payloads):
        if payload is None:
            dead_letters.append((offset, "INVALID_RECORD"))
            continue
        fields = payload.get("trip") or payload["rejection"]
        outcome_key = (fields["RunID"], fields["EventID"])
        event_key = (fields["DatasetID"], fields["EventID"])
        if outcome_key in outcomes:
            continue
        if OPEN_RUNS.get(fields["RunID"]) != fields["DatasetID"]:
            dead_letters.append((offset, "RUN_NOT_RUNNING"))
        elif "rejection" in payload:
            outcomes[outcome_key] = "REJECTED"
            rejections.setdefault(
                (*event_key, fields["ValidationPolicyVersion"]), offset
            )
        elif fields["SourceSHA256"] != CHECKSUM:
            dead_letters.append((offset, "SOURCE_MISMATCH"))
        else:
            outcomes[outcome_key] = "DUPLICATE" if event_key in trips else "ACCEPTED"
            trips.setdefault(event_key, fields["FareCents"])
    ledgers = (outcomes, trips, rejections)
    return (
        *(sorted((*key, value) for key, value in ledger.items()) for ledger in ledgers),
        dead_letters,
    )


def test_merge_ledger_is_idempotent(spark, store):
    records_df = make_records_df(
        spark, [trip_envelope("a"), rejection_envelope("b"), rejection_envelope("a")]
    )
    for expected in (1, 0):
        assert ingest.merge_ledger(store, TRIPS, records_df).count() == expected
        assert ingest.merge_ledger(store, REJECTIONS, records_df).count() == expected


def test_redrive_applies_only_approved_schema_version_and_is_idempotent(spark, store):
    def make_versioned_envelope(version, event, **changes):
        return {**trip_envelope(event, **changes), "schema_version": version}

    payloads = [
        make_versioned_envelope("v2", "known"),
        trip_envelope("known"),
        make_versioned_envelope("v2", "new"),
        make_versioned_envelope("v2", "unsound", PickupZoneID=0),
        make_versioned_envelope("v3", "waits"),
    ]
    records_df = make_records_df(spark, payloads)
    ingest.apply_records(store, records_df)
    for new_event_result in ("APPLIED", "RETRY"):
        results = collect_sorted_tuples(
            ingest.redrive(store, records_df, "v2"), "offset_id", "result"
        )
        assert results == [(0, "RETRY"), (2, new_event_result), (3, "INVALID_RECORD")]
        assert collect_sorted_tuples(
            store.latest().read(HOURLY_TOTALS), "trip_count"
        ) == [(2,)]
