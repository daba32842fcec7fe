"""Encode, decode and validate the JSON envelope for trip and rejection events in the log."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tripledger.functions.evaluation import evaluate_once
from tripledger.functions.identity import is_digest
from tripledger.functions.json_values import are_json_strings, with_json_object
from tripledger.functions.times import (
    submicrosecond_digits,
    format_rfc3339,
    parse_rfc3339,
)
from tripledger.model import ENVELOPE_VERSION


class Field(NamedTuple):
    """A column's name, JSON key, wire type, and the SQL default used when the field is missing."""

    column: str
    key: str
    kind: str
    default: str = "NULL"

    @property
    def camel_key(self) -> str:
        """The camelCase alias that some producers use instead of `key`."""
        first, *rest = self.column.split("_")
        return first + "".join(word.capitalize() for word in rest)


# The fields of the trip and rejection branches, in serialization order.
TRIP_FIELDS = (
    Field("dataset_id", "DatasetID", "text"),
    Field("run_id", "RunID", "text"),
    Field("event_id", "EventID", "text"),
    Field("source_sha256", "SourceSHA256", "text"),
    Field("source_row_number", "SourceRowNumber", "integer", "0"),
    Field("pickup_at", "PickupAt", "time"),
    Field("dropoff_at", "DropoffAt", "time"),
    Field("pickup_zone_id", "PickupZoneID", "integer", "0"),
    Field("dropoff_zone_id", "DropoffZoneID", "integer"),
    Field("distance_milli_miles", "DistanceMilliMiles", "integer", "0"),
    Field("fare_cents", "FareCents", "integer"),
)
REJECTION_FIELDS = (
    Field("dataset_id", "DatasetID", "text"),
    Field("run_id", "RunID", "text"),
    Field("event_id", "EventID", "text"),
    Field("source_row_number", "SourceRowNumber", "integer", "0"),
    Field("reason_code", "ReasonCode", "text"),
    Field("detail", "Detail", "text", "''"),
    Field("validation_policy_version", "ValidationPolicyVersion", "text"),
)
BRANCH_OF_KIND = {"TRIP": "trip", "SOURCE_REJECTION": "rejection"}
BRANCH_FIELDS = {"trip": TRIP_FIELDS, "rejection": REJECTION_FIELDS}
EVENT_COLUMNS = (
    "kind",
    *dict.fromkeys(f.column for f in (*TRIP_FIELDS, *REJECTION_FIELDS)),
)


def encode(events: DataFrame) -> DataFrame:
    """Add the `message_key` and binary `payload` columns used to publish each event.

    An event with a blank id fails the job, because no consumer could process it.
    """

    def build_envelope(kind: str) -> Column:
        branch = BRANCH_OF_KIND[kind]
        values = [
            (
                format_rfc3339(col(f.column)) if f.kind == "time" else col(f.column)
            ).alias(f.key)
            for f in BRANCH_FIELDS[branch]
        ]
        envelope = struct(
            lit(ENVELOPE_VERSION).alias("schema_version"),
            lit(kind).alias("kind"),
            struct(*values).alias(branch),
        )
        return to_json(envelope, {"ignoreNullFields": "false"})

    has_blank_id = expr(
        "(dataset_id <> '' AND run_id <> '' AND event_id <> '') IS NOT TRUE"
    )
    payload = (
        when(has_blank_id, raise_error("cannot publish an event with a blank id"))
        .when(expr("kind = 'TRIP'"), build_envelope("TRIP"))
        .otherwise(build_envelope("SOURCE_REJECTION"))
    )
    return events.withColumns(
        {"message_key": col("event_id"), "payload": payload.cast("binary")}
    )


def decode(records: DataFrame, version: str = ENVELOPE_VERSION) -> DataFrame:
    """Decode each `payload`, adding `status` and the typed `EVENT_COLUMNS` (null unless status is OK).

    The other statuses are MALFORMED, UNSUPPORTED_VERSION, UNSUPPORTED_KIND and BRANCH_MISMATCH
    (an envelope must contain exactly the branch for its kind). Trips also get `elapsed_micros`:
    dropoff minus pickup at the payload's full precision, rounded down to microseconds.
    """
    branch_mismatch = expr("has_trip <> (kind = 'TRIP') OR has_trip = has_rejection")
    status = (
        _header_status(version).when(branch_mismatch, "BRANCH_MISMATCH").otherwise("OK")
    )
    return _parse_envelopes(records, ["trip", "rejection"], status)


def decode_trips(records: DataFrame) -> DataFrame:
    """Decode payloads leniently for the alert consumer, ignoring the rejection branch.

    Instead of BRANCH_MISMATCH, reports MISSING_TRIP for a TRIP missing its event or dataset id.
    """
    is_missing_trip = expr(
        "kind = 'TRIP' AND (event_id <> '' AND dataset_id <> '') IS NOT TRUE"
    )
    status = (
        _header_status(ENVELOPE_VERSION)
        .when(is_missing_trip, "MISSING_TRIP")
        .otherwise("OK")
    )
    return _parse_envelopes(records, ["trip"], status)


def with_declared_version(records: DataFrame) -> DataFrame:
    """Add the `schema_version` declared by each well-formed payload, even if it is unsupported."""
    parsed = _parse_envelopes(
        records, ["trip", "rejection"], expr("if(well_formed, schema_version, NULL)")
    )
    return parsed.selectExpr(*records.columns, "status AS schema_version")


def field_validation_error() -> Column:
    """Return the first validation error that blocks writing a decoded event to a ledger, or null."""
    has_valid_ids = expr("(dataset_id <> '' AND run_id <> '') IS TRUE") & is_digest(
        col("event_id")
    )
    is_invalid_rejection = expr(
        "(reason_code <> '' AND validation_policy_version <> '') IS NOT TRUE"
    )
    is_out_of_range = expr(
        "pickup_zone_id < 1 OR dropoff_zone_id < 1 OR distance_milli_miles < 0"
    )
    return (
        when(~has_valid_ids, "BAD_ID")
        .when(
            expr("kind = 'SOURCE_REJECTION'"),
            when(is_invalid_rejection, "BAD_REJECTION"),
        )
        .when(~is_digest(col("source_sha256")), "BAD_CHECKSUM")
        .when(expr("(elapsed_micros >= 0) IS NOT TRUE"), "BAD_TIME")
        .when(is_out_of_range, "BAD_MEASURE")
    )


def validate(records: DataFrame, version: str = ENVELOPE_VERSION) -> DataFrame:
    """Decode records and add `fault`: the envelope or field error code, or null for a valid record."""
    error_code = when(expr("status = 'OK'"), field_validation_error()).otherwise(
        col("status")
    )
    return decode(records, version).withColumn("fault", evaluate_once(error_code))


def decode_valid_trips(records: DataFrame) -> DataFrame:
    """Decode log records and return only the valid TRIP events."""
    trips = validate(records).filter("fault IS NULL AND kind = 'TRIP'")
    return trips.select(*records.columns, *(f.column for f in TRIP_FIELDS))


def _header_status(version: str) -> Column:
    is_known_kind = coalesce(col("kind").isin(*BRANCH_OF_KIND), lit(False))
    return (
        when(~col("well_formed"), "MALFORMED")
        .when(~col("schema_version").eqNullSafe(version), "UNSUPPORTED_VERSION")
        .when(~is_known_kind, "UNSUPPORTED_KIND")
    )


def _parse_envelopes(
    records: DataFrame, branches: Sequence[str], status: Column
) -> DataFrame:
    """Add `status` and the parsed fields (null unless OK). `status` may use any column from `_with_fields`."""
    fields = dict.fromkeys(
        field for branch in branches for field in BRANCH_FIELDS[branch]
    )
    needs_borrow = submicrosecond_digits(col("dropoff_at")) < submicrosecond_digits(
        col("pickup_at")
    )
    parsed = _with_fields(records, branches).withColumn("borrows", needs_borrow)
    for name in (field.column for field in fields if field.kind == "time"):
        is_well_formed = expr(
            f"well_formed AND ({name} IS NULL OR instant IS NOT NULL)"
        )
        parsed = (
            parsed.withColumn("instant", evaluate_once(parse_rfc3339(col(name))))
            .withColumns({"well_formed": is_well_formed, name: col("instant")})
            .drop("instant")
        )
    output_columns = ["kind", *(field.column for field in fields)]
    return parsed.withColumn("status", evaluate_once(status)).selectExpr(
        *records.columns,
        "status",
        *(f"if(status = 'OK', {name}, NULL) AS {name}" for name in output_columns),
        "if(status = 'OK', unix_micros(dropoff_at) - unix_micros(pickup_at) - int(borrows), NULL) AS elapsed_micros",
    )


def _build_wire_schema(branches: Sequence[str]) -> str:
    def build_field_ddl(field: Field) -> str:
        data_type = "bigint" if field.kind == "integer" else "string"
        return f"{field.key} {data_type}, {field.camel_key} {data_type}"

    structs = (
        f"{branch} struct<{', '.join(map(build_field_ddl, BRANCH_FIELDS[branch]))}>"
        for branch in branches
    )
    return ", ".join(["schema_version string", "kind string", *structs])


def _with_fields(records: DataFrame, branches: Sequence[str]) -> DataFrame:
    """Add `well_formed`, the header, `has_<branch>` and a column per field, leaving timestamps as strings."""
    json_text = col("payload").cast("string")
    schema = _build_wire_schema(branches)
    parsed = with_json_object(records, "body", json_text, schema)
    coalesce_args: dict[str, list[str]] = defaultdict(list)
    string_columns = ["body.schema_version", "body.kind"]
    for branch in branches:
        # The two key variants differ only in case, so alias their columns by position.
        aliases = []
        for field in BRANCH_FIELDS[branch]:
            field_aliases = [
                f"{branch}_{field.column}",
                f"{branch}_{field.column}_camel",
            ]
            aliases += field_aliases
            string_columns += field_aliases if field.kind != "integer" else []
            coalesce_args[field.column] += [
                *field_aliases,
                f"nvl2(body.{branch}, {field.default}, NULL)",
            ]
        parsed = parsed.selectExpr(
            "*", f"inline(array(body.{branch})) AS ({', '.join(aliases)})"
        )

    row_numbers = ", ".join(coalesce_args["source_row_number"])
    is_valid = expr(f"body IS NOT NULL AND least(0, {row_numbers}) = 0")
    return parsed.withColumn(
        "well_formed", is_valid & are_json_strings(string_columns, json_text, schema)
    ).selectExpr(
        *records.columns,
        "well_formed",
        "body.schema_version",
        "body.kind",
        *(f"body.{branch} IS NOT NULL AS has_{branch}" for branch in branches),
        *(
            f"coalesce({', '.join(exprs)}) AS {column}"
            for column, exprs in coalesce_args.items()
        ),
    )
