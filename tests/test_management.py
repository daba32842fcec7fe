import uuid
from random import Random

from tests.samples import NOON, at, dataset, digest, make_requests, run
from tests.support import assert_matches_sql, collect_sorted_tuples
from tripledger.jobs import admin
from tripledger.model import DATASETS, OUTCOMES, REQUESTS, RUN_COUNTER_COLUMNS, RUNS
from tripledger.operators import audits
from tripledger.plans import management, management_sql
from tripledger.sources.tables import create_literal_table

ALLOWED_TRANSITIONS = {
    ("CREATED", "START_RUN"): "RUNNING",
    ("CREATED", "CANCEL_RUN"): "CANCELLED",
    ("RUNNING", "COMPLETE_RUN"): "COMPLETED",
    ("RUNNING", "FAIL_RUN"): "FAILED",
    ("RUNNING", "CANCEL_RUN"): "CANCELLED",
}


def test_transitions_match_sequential_state_machine(spark, store):
    rng = Random(5)
    states = {
        f"r{n}": rng.choice(["CREATED", "CREATED", "RUNNING", "FAILED", "odd"])
        for n in range(80)
    }
    store.latest().commit(
        {
            RUNS: create_literal_table(
                spark, RUNS, [run(*entry) for entry in states.items()]
            )
        }
    )
    requests = [
        {
            "operation": rng.choice(
                ["START_RUN", "COMPLETE_RUN"] * 3 + ["FAIL_RUN", "CANCEL_RUN"]
            ),
            "run_id": rng.choice([*states, "unknown", None]),
            "expected_input_count": rng.choice([None, -1, 0, 3, 3]),
        }
        for _ in range(500)
    ]
    responses = admin.transition_runs(
        store, create_literal_table(spark, REQUESTS, make_requests(*requests))
    )

    expected = []
    for index, (operation, run_id, count) in enumerate(
        request.values() for request in requests
    ):
        expected_input_count = (count or 0) if operation == "COMPLETE_RUN" else 0
        if expected_input_count < 0:
            result = "INVALID_ARGUMENT"
        elif run_id not in states:
            result = "NOT_FOUND"
        elif (states[run_id], operation) not in ALLOWED_TRANSITIONS:
            result = "STATE_CONFLICT"
        elif expected_input_count:
            result = "COUNT_CONFLICT"
        else:
            result, states[run_id] = (
                "APPLIED",
                ALLOWED_TRANSITIONS[states[run_id], operation],
            )
        expected.append((index, run_id, result, states.get(run_id)))
    assert collect_sorted_tuples(responses) == expected
    assert collect_sorted_tuples(
        store.latest().read(RUNS), "run_id", "state"
    ) == sorted(states.items())
    violations = audits.count_constraint_violations(store.latest().read)
    assert violations.filter("check_name = 'time_order' AND violations > 0").isEmpty()


def test_transitions_set_timestamps_and_completion_sets_counters(spark, store):
    outcomes = [
        {"run_id": "done", "event_id": name, "outcome": name}
        for name in ("ACCEPTED", "odd")
    ]
    runs = [run("done", "CREATED"), run("failed"), run("idle", "CREATED")]
    store.latest().commit(
        {
            RUNS: create_literal_table(spark, RUNS, runs),
            OUTCOMES: create_literal_table(spark, OUTCOMES, outcomes),
        }
    )
    requests = make_requests(
        {"operation": "START_RUN", "run_id": "done", "received_at": at(hours=1)},
        {"operation": "FAIL_RUN", "run_id": "failed", "received_at": at(hours=2)},
        {"operation": "COMPLETE_RUN", "run_id": "done", "received_at": at(hours=3)},
    )
    requests[-1]["expected_input_count"] = 2
    admin.transition_runs(store, create_literal_table(spark, REQUESTS, requests))
    assert collect_sorted_tuples(
        store.latest().read(RUNS),
        "run_id",
        "started_at",
        "finished_at",
        *RUN_COUNTER_COLUMNS,
    ) == [
        ("done", at(hours=1), at(hours=3), 2, 1, 0, 0),
        ("failed", NOON, at(hours=2), None, None, None, None),
        ("idle", None, None, None, None, None, None),
    ]


def test_dataset_registration_and_run_creation_are_idempotent(spark, store):
    store.latest().commit(
        {DATASETS: create_literal_table(spark, DATASETS, [dataset()])}
    )
    registration = {
        **dataset(),
        "source_sha256": digest("new file"),
        "source_size_bytes": None,
    }
    requests = make_requests(
        *[{"operation": "REGISTER_DATASET", "registration": registration}] * 2,
        *[{"operation": "CREATE_RUN", "dataset_id": "d1"}] * 2,
    )
    requests_df = create_literal_table(spark, REQUESTS, requests)
    for first_result in ("CREATED", "EXISTING"):
        assert collect_sorted_tuples(
            admin.register_datasets(store, requests_df), "result"
        ) == [(first_result,), ("EXISTING",)]
        admin.create_runs(store, requests_df)
        assert collect_sorted_tuples(
            store.latest().read(DATASETS), "source_size_bytes", "status"
        ) == [
            (0, "REGISTERED"),
            (1, "REGISTERED"),
        ]
        assert store.latest().read(RUNS).count() == 2


def test_created_runs_match_sql_and_have_unique_ids(spark, data_dir, duck):
    responses = management.create_runs(spark, data_dir).toArrow()
    assert_matches_sql(
        responses.drop_columns("run_id"),
        duck,
        management_sql.RUN_CREATION_RESPONSES_SQL,
    )
    run_ids = responses["run_id"].drop_null().to_pylist()
    run_ids += [
        existing_id
        for (existing_id,) in duck.sql("SELECT run_id FROM replay_runs").fetchall()
    ]
    assert len(set(map(uuid.UUID, run_ids))) == len(run_ids)
