"""Request handling for dataset registration and the run lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.jobs import admin
from tripledger.model import DATASETS, OUTCOMES, REQUESTS, RUNS
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import read_table


def register_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register datasets idempotently by source type and checksum, returning one response per request."""
    store = open_working_store(spark, data_dir, DATASETS, root=output)
    return admin.register_datasets(
        store, read_table(spark, data_dir, REQUESTS)
    ).selectExpr(
        "request_id",
        "result",
        "dataset.filename",
        "dataset.source_size_bytes",
        "if(created_by_request IS NULL, dataset.dataset_id, NULL) AS stored_dataset_id",
        "created_by_request",
    )


def create_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a run for each request that references a registered dataset."""
    store = open_working_store(spark, data_dir, DATASETS, RUNS, root=output)
    return admin.create_runs(store, read_table(spark, data_dir, REQUESTS)).select(
        "request_id",
        "dataset_id",
        "result",
        "run.run_id",
        "run.state",
        "run.started_at",
    )


def apply_run_transitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Start, fail, cancel or complete runs, subject to state and outcome count checks."""
    store = open_working_store(spark, data_dir, RUNS, OUTCOMES, root=output)
    return admin.transition_runs(store, read_table(spark, data_dir, REQUESTS))
