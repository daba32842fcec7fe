"""Apply change requests to the catalog, runs and rules. Each job returns the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.execution import checkpoint
from tripledger.model import DATASETS, OUTCOMES, RULES, RUNS
from tripledger.operators import catalog, rules, runs
from tripledger.operators.keys import anti_join
from tripledger.sources.store import Store


def register_datasets(store: Store, requests: DataFrame) -> DataFrame:
    snapshot = store.latest()
    responses = checkpoint(catalog.register(requests, snapshot.read(DATASETS)))
    snapshot.commit(
        {DATASETS: responses.filter("result = 'CREATED'").select("dataset.*")}
    )
    return responses


def create_runs(store: Store, requests: DataFrame) -> DataFrame:
    snapshot = store.latest()
    responses = runs.create(requests, snapshot.read(DATASETS))
    created_runs = responses.filter("result = 'CREATED'").select("run.*")
    snapshot.commit({RUNS: anti_join(created_runs, snapshot.read(RUNS), RUNS.key)})
    return responses


def transition_runs(store: Store, requests: DataFrame) -> DataFrame:
    snapshot = store.latest()
    outcomes = snapshot.read_for(OUTCOMES, requests, ["run_id"])
    histories = checkpoint(
        runs.build_run_histories(requests, snapshot.read(RUNS), outcomes)
    )
    snapshot.commit({RUNS: runs.get_transitioned_runs(histories)})
    return runs.build_transition_responses(requests, histories)


def create_rules(store: Store, requests: DataFrame) -> DataFrame:
    """Create rule versions.

    Unlike the other jobs, this is not idempotent: a request without a version creates the next one.
    """
    snapshot = store.latest()
    responses = checkpoint(rules.create_versions(requests, snapshot.read(RULES)))
    snapshot.commit({RULES: responses.filter("result = 'CREATED'")})
    return responses


def toggle_rules(store: Store, requests: DataFrame) -> DataFrame:
    snapshot = store.latest()
    responses = rules.set_status(requests, snapshot.read(RULES))
    snapshot.commit(
        {RULES: rules.get_updated_versions(responses, snapshot.read(RULES))}
    )
    return responses


def seed_rules(store: Store) -> DataFrame:
    """Insert any missing default rules and return the inserted rows."""
    snapshot = store.latest()
    missing_rules = anti_join(
        rules.build_default_rules(store.spark), snapshot.read(RULES), RULES.key
    )
    return snapshot.commit({RULES: missing_rules}).read(RULES, since=snapshot)
