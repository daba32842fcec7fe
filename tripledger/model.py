"""The data model: wire format constants, enum values, and the schema and key of every table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Names and versions that appear in stored ids, envelopes and consumer offsets.
SOURCE_TYPE = "nyc-yellow"
SOURCE_SCHEMA_VERSION = "v1"
SOURCE_TIME_ZONE = "America/New_York"
IDENTITY_PREFIX = "nyc-yellow:v1"
VALIDATION_POLICY = "nyc-yellow-validation:v1"
ENVELOPE_VERSION = "raw-event:v1"
TOPIC = "raw-events.v1"
ANALYTICS_GROUP = "analytics-v1"
ALERTS_GROUP = "alerts-v1"

# Allowed values for the status, state and outcome columns.
DATASET_STATUSES = ("REGISTERED", "UNSUPPORTED")
RUN_STATES = ("CREATED", "RUNNING", "COMPLETED", "FAILED", "CANCELLED")
OUTCOME_NAMES = ("ACCEPTED", "DUPLICATE", "REJECTED")

# Sort keys. Each defines a total order, so selecting the first row is deterministic.
LOG_ORDER = ("offset_id", "partition_id", "topic")
REQUEST_ORDER = ("received_at", "request_id")
RUN_ORDER = ("created_at", "run_id")

# Column groups shared by several tables, mapping column name to data type.
PARTITION_COLUMNS = {"topic": "string", "partition_id": "bigint"}
POSITION_COLUMNS = {**PARTITION_COLUMNS, "offset_id": "bigint"}
SOURCE_KEY_COLUMNS = {"source_sha256": "string", "source_row_number": "bigint"}
SOURCE_VALUE_COLUMNS = {
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "fare_amount": "string",
}
TRIP_VALUE_COLUMNS = {
    "pickup_at": "timestamp",
    "dropoff_at": "timestamp",
    "pickup_zone_id": "bigint",
    "dropoff_zone_id": "bigint",
    "distance_milli_miles": "bigint",
    "fare_cents": "bigint",
}
TOTALS_COLUMNS = {
    "trip_count": "bigint",
    "total_distance_milli_miles": "bigint",
    "total_fare_cents": "bigint",
    "fare_observed_count": "bigint",
}
RUN_COUNTER_COLUMNS = {
    "input_count": "bigint",
    "accepted_count": "bigint",
    "duplicate_count": "bigint",
    "rejected_count": "bigint",
}


@dataclass(frozen=True)
class Table:
    """A table's name, primary key and column types.

    A `revisable` table supports upserts by key, with last-write-wins semantics. Other tables are
    append-only. The store colocates rows by the `owner` column, such as the dataset id, because
    queries filter on it.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str] = field(compare=False)
    revisable: bool = False
    owner: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


# Input tables. Rows may be delivered more than once; rows with the same key are duplicates.

SOURCE_TRIPS = Table(
    "source_trips",
    key=tuple(SOURCE_KEY_COLUMNS),
    columns={**SOURCE_KEY_COLUMNS, **SOURCE_VALUE_COLUMNS},
)
ZONES = Table(
    "taxi_zones",
    key=("location_id",),
    columns={
        "location_id": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
)
RAW_EVENTS = Table(
    "raw_events",
    key=tuple(POSITION_COLUMNS),
    columns={
        **POSITION_COLUMNS,
        "message_key": "string",
        "payload": "binary",
        "published_at": "timestamp",
    },
)
OFFSET_SAMPLES = Table(
    "offset_samples",
    key=("consumer_group", "observed_at", *PARTITION_COLUMNS),
    columns={
        "consumer_group": "string",
        "observed_at": "timestamp",
        **PARTITION_COLUMNS,
        "committed_offset": "bigint",
        "end_offset": "bigint",
    },
)
REQUESTS = Table(
    "api_requests",
    key=("request_id",),
    columns={
        "request_id": "bigint",
        "received_at": "timestamp",
        "operation": "string",
        "duration_seconds": "double",
        "dataset_id": "string",
        "run_id": "string",
        "record_count": "int",
        "expected_input_count": "bigint",
        "range_start": "timestamp",
        "range_end": "timestamp",
        "pickup_zone_id": "bigint",
        "page_limit": "int",
        "page_cursor": "string",
        "registration": "struct<source_type: string, source_schema_version: string, "
        "source_sha256: string, filename: string, source_size_bytes: bigint>",
        "rule_change": "struct<rule_id: string, rule_version: int, kind: string, "
        "parameters: string, enabled: boolean>",
    },
)

# Catalog and ledger tables.

DATASETS = Table(
    "datasets",
    key=("dataset_id",),
    columns={
        "dataset_id": "string",
        "source_type": "string",
        "source_sha256": "string",
        "source_schema_version": "string",
        "filename": "string",
        "source_size_bytes": "bigint",
        "status": "string",
        "created_at": "timestamp",
    },
)
RUNS = Table(
    "replay_runs",
    key=("run_id",),
    columns={
        "run_id": "string",
        "dataset_id": "string",
        "state": "string",
        "created_at": "timestamp",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        **RUN_COUNTER_COLUMNS,
    },
    revisable=True,
)
TRIPS = Table(
    "trip_events",
    key=("dataset_id", "event_id"),
    columns={
        "dataset_id": "string",
        "event_id": "string",
        "run_id": "string",
        "source_row_number": "bigint",
        **TRIP_VALUE_COLUMNS,
        "ingested_at": "timestamp",
    },
    owner="dataset_id",
)
REJECTIONS = Table(
    "rejected_events",
    key=("dataset_id", "event_id", "validation_policy_version"),
    columns={
        "dataset_id": "string",
        "event_id": "string",
        "validation_policy_version": "string",
        "source_row_number": "bigint",
        "reason_code": "string",
        "detail": "string",
        "rejected_at": "timestamp",
    },
    owner="dataset_id",
)
QUARANTINE = Table(
    "quarantined_rows",
    key=tuple(SOURCE_KEY_COLUMNS),
    columns={
        **SOURCE_KEY_COLUMNS,
        "event_id": "string",
        "reason_code": "string",
        "detail": "string",
        "validation_policy_version": "string",
    },
)
OUTCOMES = Table(
    "run_event_outcomes",
    key=("run_id", "event_id"),
    columns={
        "run_id": "string",
        "event_id": "string",
        "outcome": "string",
        "reason_code": "string",
        "recorded_at": "timestamp",
    },
    owner="run_id",
)
HOURLY_TOTALS = Table(
    "hourly_zone_stats",
    key=("dataset_id", "pickup_zone_id", "pickup_hour_utc"),
    columns={
        "dataset_id": "string",
        "pickup_zone_id": "bigint",
        "pickup_hour_utc": "timestamp",
        **TOTALS_COLUMNS,
    },
    revisable=True,
    owner="dataset_id",
)

# Alerting tables.

RULES = Table(
    "alert_rules",
    key=("rule_id", "rule_version"),
    columns={
        "rule_id": "string",
        "rule_version": "int",
        "kind": "string",
        "parameters": "string",
        "enabled": "boolean",
        "created_at": "timestamp",
    },
    revisable=True,
)
ALERTS = Table(
    "alerts",
    key=("alert_id",),
    columns={
        "alert_id": "string",
        "event_id": "string",
        "rule_id": "string",
        "rule_version": "int",
        "dataset_id": "string",
        "payload": "string",
        "created_at": "timestamp",
    },
    revisable=True,
    owner="dataset_id",
)
ALERT_OUTCOMES = Table(
    "alert_event_outcomes",
    key=(*POSITION_COLUMNS, "consumer_group"),
    columns={**POSITION_COLUMNS, "consumer_group": "string", "outcome": "string"},
)

# Consumer state: dead letters and offsets.

DEAD_LETTERS = Table(
    "analytics_dead_letters",
    key=(*POSITION_COLUMNS, "consumer_group"),
    columns={
        **POSITION_COLUMNS,
        "consumer_group": "string",
        "message_key": "string",
        "payload_sha256": "string",
        "reason": "string",
        "failed_at": "timestamp",
    },
)
ALERT_DEAD_LETTERS = Table(
    "alert_dead_letters",
    key=DEAD_LETTERS.key,
    columns=DEAD_LETTERS.columns,
    revisable=True,
)
CONSUMER_OFFSETS = Table(
    "consumer_offsets",
    key=("consumer_group", *PARTITION_COLUMNS),
    columns={
        "consumer_group": "string",
        **PARTITION_COLUMNS,
        "next_offset": "bigint",
        "outcomes": "bigint",
    },
    revisable=True,
)
