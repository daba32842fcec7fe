import json
import re
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from tests.samples import (
    at,
    make_sample_trips,
    log_records,
    rejection_envelope,
    source_row,
    trip_envelope,
)
from tests.support import records, collect_sorted_tuples
from tripledger.functions.times import duration_seconds
from tripledger.model import RAW_EVENTS, SOURCE_TRIPS
from tripledger.operators import envelope, normalize
from tripledger.sources import kafka
from tripledger.sources.tables import create_literal_table

TRIP = trip_envelope("e")
REJECTION = rejection_envelope("e")
TRIP_TEXT = json.dumps(TRIP).encode()
VALID_PAYLOADS = [TRIP_TEXT, json.dumps(REJECTION).encode()]
RFC3339 = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"

# Edge-case and corrupt payloads, with the expected status under strict and lenient decoding.
STATUS_CASES = [
    (b" \n" + TRIP_TEXT + b"\n", "OK", "OK"),
    (
        {**TRIP, "rejection": None, "trace": {"kind": 1}, "_seal": [1], "corrupt": "x"},
        "OK",
        "OK",
    ),
    (REJECTION, "OK", "OK"),
    (None, "MALFORMED", "MALFORMED"),
    (b"", "MALFORMED", "MALFORMED"),
    (b"null", "MALFORMED", "MALFORMED"),
    (TRIP_TEXT[:-1], "MALFORMED", "MALFORMED"),
    (TRIP_TEXT + b" tail", "MALFORMED", "MALFORMED"),
    (TRIP_TEXT + b"]}", "MALFORMED", "MALFORMED"),
    (TRIP_TEXT + b"," + TRIP_TEXT, "MALFORMED", "MALFORMED"),
    (b"[" + TRIP_TEXT + b"]", "MALFORMED", "MALFORMED"),
    (TRIP_TEXT.replace(b'"', b"'"), "MALFORMED", "MALFORMED"),
    (TRIP_TEXT.replace(b"d1", b"\xff1"), "MALFORMED", "MALFORMED"),
    (trip_envelope("e", FareCents="12"), "MALFORMED", "MALFORMED"),
    (trip_envelope("e", FareCents=12.0), "MALFORMED", "MALFORMED"),
    (trip_envelope("e", FareCents=2**63), "MALFORMED", "MALFORMED"),
    (trip_envelope("e", SourceRowNumber=-1), "MALFORMED", "MALFORMED"),
    (trip_envelope("e", RunID=5), "MALFORMED", "MALFORMED"),
    (
        TRIP_TEXT.replace(b'"RunID": "r1"', rb'"\u0052unID" : true'),
        "MALFORMED",
        "MALFORMED",
    ),
    (trip_envelope("e", RunID="5", DatasetID='é"\x01😀'), "OK", "OK"),
    (trip_envelope("e", PickupAt="2024-01-01T12:15:00"), "MALFORMED", "MALFORMED"),
    ({**TRIP, "trip": ""}, "MALFORMED", "MALFORMED"),
    ({**TRIP, "trip": []}, "MALFORMED", "MALFORMED"),
    ({**TRIP, "schema_version": 1}, "MALFORMED", "MALFORMED"),
    ({**TRIP, "rejection": {"Detail": {}}}, "MALFORMED", "OK"),
    (rejection_envelope("e", SourceRowNumber="seven"), "MALFORMED", "OK"),
    ({}, "UNSUPPORTED_VERSION", "UNSUPPORTED_VERSION"),
    (
        {**TRIP, "schema_version": "raw-event:v2"},
        "UNSUPPORTED_VERSION",
        "UNSUPPORTED_VERSION",
    ),
    ({**TRIP, "kind": "trip"}, "UNSUPPORTED_KIND", "UNSUPPORTED_KIND"),
    ({**TRIP, "kind": None}, "UNSUPPORTED_KIND", "UNSUPPORTED_KIND"),
    ({**TRIP, "rejection": {}}, "BRANCH_MISMATCH", "OK"),
    ({**TRIP, "trip": None}, "BRANCH_MISMATCH", "MISSING_TRIP"),
    ({**TRIP, "kind": "SOURCE_REJECTION"}, "BRANCH_MISMATCH", "OK"),
    ({**TRIP, "trip": {}}, "OK", "MISSING_TRIP"),
]
VALIDATION_CASES = [
    (
        trip_envelope("e", FareCents=-5, DropoffZoneID=None, DistanceMilliMiles=None),
        None,
    ),
    (trip_envelope("e", RunID="", SourceSHA256="x"), "BAD_ID"),
    (trip_envelope("e", EventID="AB" * 32), "BAD_ID"),
    (trip_envelope("e", SourceSHA256=None), "BAD_CHECKSUM"),
    (trip_envelope("e", DropoffAt="2024-01-01T12:14:59.999Z"), "BAD_TIME"),
    (trip_envelope("e", PickupAt=None), "BAD_TIME"),
    (trip_envelope("e", PickupZoneID=None), "BAD_MEASURE"),
    (trip_envelope("e", DropoffZoneID=0), "BAD_MEASURE"),
    (rejection_envelope("e", ReasonCode=" "), None),
    (rejection_envelope("e", ValidationPolicyVersion=None), "BAD_REJECTION"),
]


def make_records_df(spark, payloads):
    return create_literal_table(spark, RAW_EVENTS, log_records(payloads))


@pytest.mark.parametrize(
    ("read", "place"), [(envelope.decode, 1), (envelope.decode_trips, 2)]
)
def test_decode_returns_expected_statuses(spark, read, place):
    decoded = read(make_records_df(spark, [case[0] for case in STATUS_CASES]))
    assert collect_sorted_tuples(decoded, "offset_id", "status") == list(
        enumerate(case[place] for case in STATUS_CASES)
    )


def is_well_formed(payload):
    """Check whether a payload is well formed, using Python's JSON parser as a reference implementation."""

    def matches_field_type(value, field):
        if field.kind == "integer":
            min_value = 0 if field.column == "source_row_number" else -(2**63)
            return type(value) is int and min_value <= value < 2**63
        if field.kind == "time":
            return re.fullmatch(RFC3339, value) and datetime.fromisoformat(value)
        return isinstance(value, str)

    try:
        body = json.loads(payload.decode(), parse_constant=int)
        header = [body.get("schema_version"), body.get("kind")]
        return all(isinstance(value, str | None) for value in header) and all(
            matches_field_type(body[branch][key], field)
            for branch, fields in envelope.BRANCH_FIELDS.items()
            if body.get(branch) is not None
            for field in fields
            for key in (field.key, field.camel_key)
            if body[branch].get(key) is not None
        )
    except (ValueError, TypeError, AttributeError):
        return False


def test_malformed_status_matches_python_reference_for_fuzzed_payloads(spark):
    rng = Random(8)
    fragments = [
        b"",
        b"null",
        b"true",
        b"-",
        b"1e3",
        b"0.5",
        b"{}",
        b"[]",
        b"NaN",
        b'"7"',
        b"\\u0041",
        b"\xff",
    ]
    fragments += [bytes([char]) for char in b'{}[]",:\\ \n\t\x00/Z+']
    payloads = []
    for _ in range(4000):
        tokens = re.findall(
            rb'"[^"]*"|\d+|.' if rng.random() < 0.5 else rb".",
            rng.choice(VALID_PAYLOADS),
        )
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randrange(2)] = [rng.choice(fragments)]
        payloads.append(b"".join(tokens))

    statuses = records(
        envelope.decode(make_records_df(spark, payloads)).select("payload", "status")
    )
    assert 500 < sum(row["status"] == "MALFORMED" for row in statuses) < 3500
    assert [
        row
        for row in statuses
        if is_well_formed(row["payload"]) == (row["status"] == "MALFORMED")
    ] == []


def test_validate_reports_field_errors(spark):
    validated = envelope.validate(
        make_records_df(spark, [payload for payload, _ in VALIDATION_CASES])
    )
    assert collect_sorted_tuples(validated, "offset_id", "fault") == list(
        enumerate(fault for _, fault in VALIDATION_CASES)
    )


def test_decode_applies_field_alias_precedence_and_defaults(spark):
    mixed_case_payload = trip_envelope(
        "e",
        fareCents=1,
        datasetId="loses",
        RunID=None,
        runId="wins",
        PickupAt=None,
        pickupAt="2024-01-01T07:15:00-05:00",
        SourceRowNumber=None,
        SOURCEROWNUMBER=9,
    )
    trip, rejection = records(
        envelope.decode(make_records_df(spark, [mixed_case_payload, REJECTION])),
        "offset_id",
    )
    assert (trip["fare_cents"], trip["dataset_id"], trip["run_id"]) == (
        1234,
        "d1",
        "wins",
    )
    assert (trip["pickup_at"], trip["source_row_number"], trip["detail"]) == (
        at(minutes=15),
        0,
        None,
    )
    assert (rejection["detail"], rejection["pickup_zone_id"]) == ("", None)


@pytest.fixture
def events(spark, zones):
    row_overrides = [*make_sample_trips(), {"fare_amount": None, "dolocationid": None}]
    rows = [
        source_row(row_number, **overrides)
        for row_number, overrides in enumerate(row_overrides)
    ]
    normalized = normalize.normalize(
        create_literal_table(spark, SOURCE_TRIPS, rows), zones
    )
    return normalized.withColumns({"dataset_id": lit('d"\\\n車'), "run_id": lit("r1")})


def test_events_round_trip_through_kafka_messages(events):
    sent = kafka.to_kafka_messages(events, ["run_id"]).selectExpr(
        "binary(key) AS key",
        "value",
        "'t' AS topic",
        "0 AS partition",
        "0L AS offset",
        "now() timestamp",
    )
    received = envelope.validate(kafka.to_log_records(sent))
    assert received.filter("fault IS NOT NULL OR message_key <> event_id").isEmpty()
    # Only the trip branch has a field for the checksum.
    expected = events.withColumn(
        "source_sha256", expr("if(kind = 'TRIP', source_sha256, NULL)")
    )
    assert collect_sorted_tuples(
        received, *envelope.EVENT_COLUMNS
    ) == collect_sorted_tuples(expected, *envelope.EVENT_COLUMNS)


def test_encode_rejects_blank_id(events):
    with pytest.raises(Exception, match="blank id"):
        envelope.encode(events.withColumn("run_id", lit(""))).collect()
