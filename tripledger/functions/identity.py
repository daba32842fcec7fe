"""Deterministic, content-based identifiers that are stable across task retries and replays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from tripledger.model import IDENTITY_PREFIX


def _is_64_hex_digits(text: Column) -> Column:
    return octet_length(text).eqNullSafe(64) & unhex(text).isNotNull()


def is_digest(text: Column) -> Column:
    """Return whether `text` is a SHA-256 digest of 64 lowercase hex digits; false for null."""
    return _is_64_hex_digits(text) & (lower(text) == text)


def try_event_id(source_sha256: Column, row_number: Column) -> Column:
    """Return the event ID, or null if the checksum is not 64 hex digits or the row number is negative."""
    hash_input = concat_ws(":", lit(IDENTITY_PREFIX), lower(source_sha256), row_number)
    return when(
        _is_64_hex_digits(source_sha256) & (row_number >= 0), sha2(hash_input, 256)
    )


def event_id(source_sha256: Column, row_number: Column) -> Column:
    """Derive an event ID from only the file checksum and row number. Invalid input fails the job."""
    error = raise_error(
        "an event id needs a SHA-256 checksum and a row number of 0 or more"
    )
    return coalesce(try_event_id(source_sha256, row_number), error)


def alert_id(event_id_col: Column, rule_id: Column, rule_version: Column) -> Column:
    """Derive an alert ID from the event ID, rule ID and rule version."""
    return sha2(concat_ws("|", event_id_col, rule_id, rule_version), 256)


def derive_uuid(namespace: str, *parts: Column) -> Column:
    """Derive a name-based UUID (version 8) from `namespace` and `parts`."""
    digest = sha2(concat_ws("|", lit(namespace), *parts), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
