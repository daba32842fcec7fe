"""Builders for small synthetic test records. `make_sample_trips` is the known-answer fixture."""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripledger.model import ENVELOPE_VERSION, TOPIC, VALIDATION_POLICY

CHECKSUM = "ab" * 32
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def digest(value: object) -> str:
    return hashlib.sha256(str(value).encode()).hexdigest()


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def source_values(**changes) -> dict:
    return {
        "tpep_pickup_datetime": datetime(2024, 1, 15, 8),
        "tpep_dropoff_datetime": datetime(2024, 1, 15, 8, 30),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 1.2345,
        "fare_amount": "12.345",
        **changes,
    }


def source_row(number: int = 0, **changes) -> dict:
    return {
        "source_sha256": CHECKSUM,
        "source_row_number": number,
        **source_values(**changes),
    }


def make_sample_trips() -> list[dict]:
    """Return 100 trips one minute apart, with five unknown pickup zones and five negative distances."""
    return [
        source_values(
            tpep_pickup_datetime=datetime(2024, 1, 8, 8) + timedelta(minutes=minute),
            tpep_dropoff_datetime=datetime(2024, 1, 8, 8, 10)
            + timedelta(minutes=minute),
            pulocationid=999 if minute in range(0, 100, 20) else 10 + minute % 3,
            trip_distance=-1.0 if minute in range(1, 100, 20) else 2.5,
            fare_amount="15.25",
        )
        for minute in range(100)
    ]


def write_trip_file(path: Path, rows: list[dict], **options) -> str:
    """Write a Parquet file and return its checksum."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), path, **options)
    return hashlib.sha256(path.read_bytes()).hexdigest()


def dataset(dataset_id: str = "d1", **changes) -> dict:
    return {
        "dataset_id": dataset_id,
        "source_type": "nyc-yellow",
        "source_sha256": CHECKSUM,
        "source_schema_version": "v1",
        "filename": "trips.parquet",
        "source_size_bytes": 1,
        "status": "REGISTERED",
        "created_at": NOON,
        **changes,
    }


def run(run_id: str = "r1", state: str = "RUNNING", **changes) -> dict:
    timestamps = {
        "created_at": NOON,
        "started_at": None if state == "CREATED" else NOON,
    }
    return {
        "run_id": run_id,
        "dataset_id": "d1",
        "state": state,
        **timestamps,
        **changes,
    }


def trip(event: object, **changes) -> dict:
    return {
        "dataset_id": "d1",
        "event_id": digest(event),
        "source_row_number": 0,
        "pickup_at": at(minutes=15),
        "dropoff_at": at(minutes=30),
        "pickup_zone_id": 10,
        "dropoff_zone_id": 20,
        "distance_milli_miles": 2500,
        "fare_cents": 1234,
        "ingested_at": NOON,
        **changes,
    }


def make_rule(rule_id: str = "high_fare", parameters: str = "{}", **changes) -> dict:
    base_fields = {"rule_id": rule_id, "rule_version": 1, "kind": "HIGH_FARE"}
    return {
        **base_fields,
        "parameters": parameters,
        "enabled": True,
        "created_at": NOON,
        **changes,
    }


def trip_envelope(event: object, **changes) -> dict:
    body = {
        "DatasetID": "d1",
        "RunID": "r1",
        "EventID": digest(event),
        "SourceSHA256": CHECKSUM,
        "SourceRowNumber": 7,
        "PickupAt": "2024-01-01T12:15:00Z",
        "DropoffAt": "2024-01-01T12:30:00Z",
        "PickupZoneID": 10,
        "DropoffZoneID": 20,
        "DistanceMilliMiles": 2500,
        "FareCents": 1234,
    }
    return {
        "schema_version": ENVELOPE_VERSION,
        "kind": "TRIP",
        "trip": {**body, **changes},
    }


def rejection_envelope(event: object, **changes) -> dict:
    body = {
        "DatasetID": "d1",
        "RunID": "r1",
        "EventID": digest(event),
        "SourceRowNumber": 7,
        "ReasonCode": "INVALID_PICKUP_ZONE",
        "ValidationPolicyVersion": VALIDATION_POLICY,
        **changes,
    }
    return {
        "schema_version": ENVELOPE_VERSION,
        "kind": "SOURCE_REJECTION",
        "rejection": body,
    }


def log_records(
    payloads: list[dict | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build event log records with consecutive offsets in a single partition."""
    return [
        {
            "topic": TOPIC,
            "partition_id": 0,
            "offset_id": offset,
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
            "published_at": at(seconds=offset),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_requests(*requests: dict) -> list[dict]:
    """Build request rows in order. Each pair shares a timestamp, so `request_id` must break the tie."""
    return [
        {
            "request_id": request_id,
            "received_at": at(seconds=request_id // 2),
            **request,
        }
        for request_id, request in enumerate(requests)
    ]
