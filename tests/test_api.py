import uuid

import pytest

from tests.samples import (
    CHECKSUM,
    NOON,
    at,
    dataset,
    log_records,
    rejection_envelope,
    run,
    trip_envelope,
)
from tripledger.api import alerting as alerting_module
from tripledger.api.alerting import Alerting
from tripledger.api.ledgers import Ledgers
from tripledger.errors import Conflict, InvalidArgument, NotFound
from tripledger.jobs.ingest import apply_records
from tripledger.model import ALERTS, DATASETS, RAW_EVENTS, RUNS
from tripledger.operators.dashboard import TimeRange
from tripledger.sources.tables import create_literal_table

UNKNOWN_ID = str(uuid.UUID(int=1))
DAY = TimeRange(NOON, at(days=1))


def fetch_all_pages(fetch_page):
    pages = [fetch_page(None)]
    while pages[-1].next_cursor:
        pages.append(fetch_page(pages[-1].next_cursor))
    return [page.items for page in pages]


def test_run_lifecycle_from_registration_to_completion(spark, store):
    api = Ledgers(store)
    registered, is_new = api.register_dataset(CHECKSUM, "january.parquet", 1536)
    assert is_new and api.register_dataset(CHECKSUM, "again.parquet", 1) == (
        registered,
        False,
    )
    dataset_id = registered.dataset_id
    run_id = api.create_run(dataset_id).run_id

    ids = {"DatasetID": dataset_id, "RunID": run_id}
    payloads = [
        trip_envelope("a", **ids),
        rejection_envelope("b", **ids),
        rejection_envelope("c", **ids),
    ]
    apply_records(store, create_literal_table(spark, RAW_EVENTS, log_records(payloads)))

    hourly = api.zone_hourly(dataset_id, DAY)
    assert [row.trip_count for row in hourly.items] == [
        1
    ] and not hourly.dataset_complete
    assert api.zone_hourly(dataset_id, TimeRange(at(minutes=1), at(days=1))).items == []
    assert api.range_summary(dataset_id, DAY) == (1, 1, 2.5, 12.34, 1)
    assert api.range_summary(dataset_id, DAY, pickup_zone_id=11) == (0, 0, 0, 0, 0)
    assert [(row.label, row.trip_count) for row in api.trend(dataset_id, DAY)] == [
        ("Jan 01, 12", 1)
    ]
    pages = fetch_all_pages(lambda cursor: api.list_rejections(dataset_id, 1, cursor))
    assert len({row.event_id for [row] in pages}) == len(pages) == 2

    with pytest.raises(Conflict, match="COUNT_CONFLICT"):
        api.complete_run(run_id, 4)
    completed_run = api.complete_run(run_id, 3)
    assert (
        completed_run.state,
        completed_run.accepted_count,
        completed_run.rejected_count,
    ) == ("COMPLETED", 1, 2)
    assert api.list_runs(dataset_id, "COMPLETED").items == [completed_run]
    assert api.get_dataset(dataset_id).has_completed_run
    with pytest.raises(Conflict, match="STATE_CONFLICT"):
        api.cancel_run(run_id)
    assert api.fail_run(api.create_run(dataset_id).run_id).state == "FAILED"


def test_cursor_pagination_returns_each_row_once_with_tied_timestamps(spark, store):
    datasets = [dataset(f"d{i}", created_at=at(seconds=i // 3 / 4)) for i in range(6)]
    runs = [run("r1"), run("r2", "FAILED"), run("r3")]
    store.latest().commit(
        {
            DATASETS: create_literal_table(spark, DATASETS, datasets),
            RUNS: create_literal_table(spark, RUNS, runs),
        }
    )
    api = Ledgers(store)
    pages = fetch_all_pages(lambda cursor: api.list_datasets(2, cursor))
    assert [[row.dataset_id for row in page] for page in pages] == [
        ["d5", "d4"],
        ["d3", "d2"],
        ["d1", "d0"],
    ]
    pages = fetch_all_pages(lambda cursor: api.list_runs("", "RUNNING", 1, cursor))
    assert [row.run_id for [row] in pages] == ["r3", "r1"]


@pytest.mark.parametrize(
    ("error", "call"),
    [
        (InvalidArgument, lambda api: api.register_dataset(CHECKSUM.upper(), "a", 1)),
        (InvalidArgument, lambda api: api.get_run("r1")),
        (InvalidArgument, lambda api: api.list_datasets(limit=101)),
        (InvalidArgument, lambda api: api.list_datasets(cursor="%%")),
        (InvalidArgument, lambda api: api.list_runs(state="running")),
        (InvalidArgument, lambda api: api.list_rejections(UNKNOWN_ID, limit=0)),
        (
            InvalidArgument,
            lambda api: api.zone_hourly(UNKNOWN_ID, DAY, pickup_zone_id=0),
        ),
        (InvalidArgument, lambda api: api.complete_run(UNKNOWN_ID, -1)),
        (NotFound, lambda api: api.create_run(UNKNOWN_ID)),
        (NotFound, lambda api: api.cancel_run(UNKNOWN_ID)),
        (NotFound, lambda api: api.zone_hourly(UNKNOWN_ID, DAY)),
    ],
)
def test_rejects_invalid_arguments_and_unknown_ids(store, error, call):
    with pytest.raises(error):
        call(Ledgers(store))


@pytest.mark.parametrize(
    "end", [NOON, at(days=366, microseconds=1), at(days=1).replace(tzinfo=None)]
)
def test_time_range_must_be_ordered_timezone_aware_and_at_most_366_days(end):
    TimeRange(NOON, at(days=366))
    with pytest.raises(InvalidArgument):
        TimeRange(NOON, end)


def test_rule_lifecycle(store):
    api = Alerting(store)
    assert (
        api.create_rule("night", "high_fare", {"threshold_cents": 5000}).rule_version
        == 1
    )
    with pytest.raises(Conflict):
        api.create_rule("night", "HIGH_FARE", version=1)
    with pytest.raises(InvalidArgument):
        api.create_rule("night", "NIGHT_RIDE")
    assert api.create_rule("night", "LONG_DISTANCE").parameters == "{}"
    assert api.set_rule_status("night", False) == api.get_rule("night")
    assert [(row.rule_version, row.enabled) for row in api.list_rules()] == [
        (2, False),
        (1, True),
    ]
    with pytest.raises(NotFound):
        api.get_rule("Night")


@pytest.mark.parametrize("top_k_depth", [0, 100])
def test_alert_pagination_and_filters(spark, store, monkeypatch, top_k_depth):
    monkeypatch.setattr(alerting_module, "MAX_TOP_K_OFFSET", top_k_depth)
    rows = [
        ("a", "d1", "fare", NOON),
        ("b", "d1", "length", NOON),
        ("c", "d2", "fare", at(hours=1)),
    ]
    alerts = [
        dict(zip(("alert_id", "dataset_id", "rule_id", "created_at"), row))
        for row in rows
    ]
    store.latest().commit({ALERTS: create_literal_table(spark, ALERTS, alerts)})

    def fetch_ids_and_total(**kwargs):
        page = Alerting(store).list_alerts(**kwargs)
        return "".join(row.alert_id for row in page.items), page.total

    assert fetch_ids_and_total(rule_id=" ") == ("cab", 3)
    assert fetch_ids_and_total(dataset_id="d1", rule_id="fare") == ("a", 1)
    assert fetch_ids_and_total(page=1, limit=2) == ("b", 3)
    assert fetch_ids_and_total(page=-1, limit=0) == ("c", 3)
