"""The dataset catalog: one dataset per source type and file checksum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    current_timestamp,
    expr,
    format_string,
    lit,
    max_by,
    struct,
)

from tripledger.functions.identity import derive_uuid, is_digest
from tripledger.model import (
    DATASETS,
    REQUEST_ORDER,
    RUN_ORDER,
    SOURCE_SCHEMA_VERSION,
    SOURCE_TYPE,
)
from tripledger.operators.keys import anti_join, first_per_key, lookup, union_all

FILE_KEY = ("source_type", "source_sha256")


def is_supported() -> Column:
    """Return a predicate that matches files eligible for registration."""
    has_valid_metadata = expr(
        f"""(source_type = '{SOURCE_TYPE}' AND source_schema_version = '{SOURCE_SCHEMA_VERSION}'
             AND filename <> '' AND source_size_bytes >= 0) IS TRUE"""
    )
    return has_valid_metadata & is_digest(col("source_sha256"))


def _with_dataset_columns(files: DataFrame, created_at: Column) -> DataFrame:
    return files.withColumns(
        {
            "dataset_id": derive_uuid("dataset", *map(col, FILE_KEY)),
            "status": lit("REGISTERED"),
            "created_at": created_at,
        }
    )


def build_new_datasets(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Build dataset rows for the `files` that are not yet in the catalog.

    `files` has one row per `source_sha256`, with `filename` and `source_size_bytes`.
    """
    file_metadata = files.withColumns(
        {
            "source_type": lit(SOURCE_TYPE),
            "source_schema_version": lit(SOURCE_SCHEMA_VERSION),
        }
    )
    error_message = format_string(
        "cannot register %s with checksum %s", "filename", "source_sha256"
    )
    supported_files = file_metadata.filter(
        assert_true(is_supported(), error_message).isNull()
    )
    new_files = anti_join(supported_files, datasets, FILE_KEY)
    return _with_dataset_columns(new_files, current_timestamp()).select(
        *DATASETS.columns
    )


def register(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Process REGISTER_DATASET requests in order, returning UNSUPPORTED_DATASET, CREATED or EXISTING.

    Each successful response includes the resulting `dataset` and, unless it was already stored,
    the id of the request that created it.
    """
    registrations = (
        requests.filter("operation = 'REGISTER_DATASET'")
        .select(*REQUEST_ORDER, "registration.*")
        .fillna(0, "source_size_bytes")
    )
    supported = registrations.filter(is_supported())
    # Existing datasets have null request columns, so they sort before any new registration.
    candidates = union_all(
        [datasets, _with_dataset_columns(supported, col("received_at"))]
    )
    resolved_datasets = first_per_key(
        candidates, FILE_KEY, [*REQUEST_ORDER, "created_at", "dataset_id"]
    )
    resolved_datasets = resolved_datasets.select(
        *FILE_KEY,
        struct(*DATASETS.columns).alias("dataset"),
        col("request_id").alias("created_by_request"),
    )
    accepted = lookup(supported, resolved_datasets, FILE_KEY).selectExpr(
        "request_id",
        "if(created_by_request = request_id, 'CREATED', 'EXISTING') AS result",
        "dataset",
        "created_by_request",
    )
    rejected = registrations.filter(~is_supported()).selectExpr(
        "request_id", "'UNSUPPORTED_DATASET' result"
    )
    return union_all([accepted, rejected])


def with_run_status(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `has_completed_run` and `latest_run_state`, which is null for datasets with no runs."""
    run_status = runs.groupBy("dataset_id").agg(
        expr("bool_or(state = 'COMPLETED') AS has_completed_run"),
        max_by("state", struct(*RUN_ORDER)).alias("latest_run_state"),
    )
    return datasets.join(run_status, "dataset_id", "left").fillna(
        False, "has_completed_run"
    )
