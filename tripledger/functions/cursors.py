"""Opaque pagination cursors: "<RFC 3339 timestamp>|<key>" encoded as unpadded base64url."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    concat,
    length,
    lit,
    struct,
    substr,
    substring_index,
    translate,
    unbase64,
    when,
)

from tripledger.functions.times import format_rfc3339, parse_rfc3339


def encode_cursor(timestamp: Column, key: Column) -> Column:
    payload = concat(format_rfc3339(timestamp), lit("|"), key)
    return translate(base64(payload.cast("binary")), "+/=\r\n", "-_")


def decode_cursor(cursor: Column) -> Column:
    """Decode `cursor` into a struct of `at` and `key`, or null if it is malformed."""
    is_base64url = cursor.rlike(r"\A[A-Za-z0-9_-]*\z") & (length(cursor) % 4 != 1)
    payload = when(is_base64url, unbase64(translate(cursor, "-_", "+/")).cast("string"))
    timestamp_str = substring_index(payload, "|", 1)
    timestamp = parse_rfc3339(timestamp_str)
    key = substr(payload, length(timestamp_str) + 2)
    return when(
        payload.contains("|") & timestamp.isNotNull(),
        struct(timestamp.alias("at"), key.alias("key")),
    )
