"""Replay run lifecycle: creation, outcome counts and state transitions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tripledger.functions.identity import derive_uuid
from tripledger.model import (
    REQUEST_ORDER,
    RUN_COUNTER_COLUMNS,
    RUN_ORDER,
    RUNS,
    SOURCE_TYPE,
)
from tripledger.operators.keys import flag_present, lookup, with_metrics


class Transition(NamedTuple):
    operation: str
    from_states: list[str]
    to_state: str


# Allowed state transitions. COMPLETED, FAILED and CANCELLED are terminal states.
START = Transition("START_RUN", ["CREATED"], "RUNNING")
FAIL = Transition("FAIL_RUN", ["RUNNING"], "FAILED")
CANCEL = Transition("CANCEL_RUN", ["CREATED", "RUNNING"], "CANCELLED")
COMPLETE = Transition("COMPLETE_RUN", ["RUNNING"], "COMPLETED")
TRANSITIONS = (START, FAIL, CANCEL, COMPLETE)


def with_counters(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each run's total and per-outcome row counts from the outcome ledger."""
    outcome_counts = outcomes.groupBy("run_id").agg(
        expr("count(*) AS input_count"),
        expr("count_if(outcome = 'ACCEPTED') AS accepted_count"),
        expr("count_if(outcome = 'DUPLICATE') AS duplicate_count"),
        expr("count_if(outcome = 'REJECTED') AS rejected_count"),
    )
    return with_metrics(runs.drop(*RUN_COUNTER_COLUMNS), ["run_id"], outcome_counts)


def open_runs(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the RUNNING runs of trip files, each with its file's `source_sha256`."""
    source_files = datasets.filter(col("source_type") == SOURCE_TYPE).select(
        "dataset_id", "source_sha256"
    )
    active_runs = runs.filter("state = 'RUNNING'").select(*RUN_ORDER, "dataset_id")
    return lookup(active_runs, source_files, ["dataset_id"], "inner")


def build_run_struct(at: Column, idempotency_key: Column) -> Column:
    """Build a RUNNING run struct whose id is determined by the row's dataset and `idempotency_key`."""
    values = {
        "run_id": derive_uuid("run", col("dataset_id"), idempotency_key),
        "dataset_id": col("dataset_id"),
        "state": lit("RUNNING"),
        "created_at": at,
        "started_at": at,
    }
    return struct(
        *(
            values.get(name, lit(None).cast(data_type)).alias(name)
            for name, data_type in RUNS.columns.items()
        )
    )


def create(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Process CREATE_RUN requests, returning NOT_FOUND, or CREATED with the new `run`."""
    create_requests = requests.filter("operation = 'CREATE_RUN'")
    idempotency_key = expr(
        "concat('request ', request_id, ' at ', unix_micros(received_at))"
    )
    return flag_present(create_requests, datasets, ["dataset_id"], "is_known").select(
        "request_id",
        "dataset_id",
        expr("if(is_known, 'CREATED', 'NOT_FOUND') AS result"),
        when(
            col("is_known"), build_run_struct(col("received_at"), idempotency_key)
        ).alias("run"),
    )


def get_expected_counts(requests: DataFrame) -> DataFrame:
    """Return the `expected_input_count` from each run's latest COMPLETE_RUN request."""
    latest_expected_count = max_by(
        zeroifnull("expected_input_count"), struct(*REQUEST_ORDER)
    )
    completion_requests = requests.filter("operation = 'COMPLETE_RUN'")
    return completion_requests.groupBy("run_id").agg(
        latest_expected_count.alias("expected_input_count")
    )


def _finish_runs(runs: DataFrame, transition: Transition) -> DataFrame:
    finished_at = expr("greatest(current_timestamp(), started_at)")
    return runs.filter(col("state").isin(transition.from_states)).withColumns(
        {
            "state": lit(transition.to_state),
            "started_at": coalesce("started_at", finished_at),
            "finished_at": finished_at,
        }
    )


def completed(
    runs: DataFrame, outcomes: DataFrame, expected_counts: DataFrame
) -> DataFrame:
    """Return the RUNNING runs whose outcome count equals `expected_input_count`, marked COMPLETED."""
    counts = expected_counts.selectExpr("run_id", "expected_input_count AS input_count")
    return with_counters(_finish_runs(runs, COMPLETE), outcomes).join(
        counts, counts.columns
    )


def cancelled(runs: DataFrame) -> DataFrame:
    """Return the runs in a non-terminal state, marked CANCELLED."""
    return _finish_runs(runs, CANCEL)


def _get_requested_transitions(requests: DataFrame) -> DataFrame:
    operation = col("operation")

    def get_transition_field(field_name: str) -> Column:
        cases = (
            when(
                operation == transition.operation, lit(getattr(transition, field_name))
            )
            for transition in TRANSITIONS
        )
        return coalesce(*cases).alias(field_name)

    return requests.filter(
        operation.isin([transition.operation for transition in TRANSITIONS])
    ).select(
        "request_id",
        "run_id",
        get_transition_field("from_states"),
        struct(*REQUEST_ORDER, get_transition_field("to_state")).alias("move"),
        expr(
            "if(operation = 'COMPLETE_RUN', coalesce(expected_input_count, 0), NULL) expected"
        ),
    )


def build_run_histories(
    requests: DataFrame, runs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Add each run's counters and the transitions its requests trigger, `first_move` and `second_move`.

    A run can transition at most twice, so its history reduces to two `min` aggregations over its
    requests. Both support partial aggregation, and requests never need sequential processing.
    """
    requested_transitions = _get_requested_transitions(requests)

    def with_next_transition(
        histories: DataFrame, column_name: str, condition: str
    ) -> DataFrame:
        earliest_transitions = (
            lookup(requested_transitions, histories, ["run_id"], "inner")
            .filter(f"{condition} AND (expected IS NULL OR expected = input_count)")
            .groupBy("run_id")
            .agg(F.min("move").alias(column_name))
        )
        return histories.join(earliest_transitions, "run_id", "left")

    runs_with_counters = with_counters(runs, outcomes)
    runs_with_first_transition = with_next_transition(
        runs_with_counters, "first_move", "array_contains(from_states, state)"
    )
    follows_first_transition = (
        "array_contains(from_states, first_move.to_state) AND move > first_move"
    )
    return with_next_transition(
        runs_with_first_transition, "second_move", follows_first_transition
    )


def build_transition_responses(
    requests: DataFrame, run_histories: DataFrame
) -> DataFrame:
    """Return each transition request's `result` and the run's resulting state, `state_after`."""

    def build_state_sql(comparison_op: str) -> str:
        return f"""CASE WHEN second_move {comparison_op} move THEN second_move.to_state
                        WHEN first_move {comparison_op} move THEN first_move.to_state ELSE state END"""

    return lookup(
        _get_requested_transitions(requests), run_histories, ["run_id"]
    ).selectExpr(
        "request_id",
        "run_id",
        f"""CASE WHEN expected < 0 THEN 'INVALID_ARGUMENT'
                 WHEN state IS NULL THEN 'NOT_FOUND'
                 WHEN NOT array_contains(from_states, {build_state_sql("<")}) THEN 'STATE_CONFLICT'
                 WHEN expected <> input_count THEN 'COUNT_CONFLICT'
                 ELSE 'APPLIED' END AS result""",
        f"{build_state_sql('<=')} AS state_after",
    )


def get_transitioned_runs(run_histories: DataFrame) -> DataFrame:
    """Return the final rows of runs that changed state. Only completed runs store their counters."""
    final_values = {
        "state": "last_move.to_state",
        "started_at": """if(first_move.to_state = 'RUNNING', first_move.received_at,
                            coalesce(started_at, first_move.received_at))""",
        **{
            name: f"if(last_move.to_state = 'COMPLETED', {name}, NULL)"
            for name in RUN_COUNTER_COLUMNS
        },
    }
    finished_at = (
        "if(state = 'RUNNING', NULL, greatest(last_move.received_at, started_at))"
    )
    return (
        run_histories.filter("first_move IS NOT NULL")
        .withColumn("last_move", coalesce("second_move", "first_move"))
        .withColumns({name: expr(value) for name, value in final_values.items()})
        .withColumn("finished_at", expr(finished_at))
        .select(*RUNS.columns)
    )
