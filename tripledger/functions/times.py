"""Timestamp arithmetic, time zone conversion, and RFC 3339 parsing and formatting."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    replace,
    substring,
    timestamp_micros,
    to_utc_timestamp,
    try_to_timestamp,
    unix_micros,
    when,
)

from tripledger.errors import InvalidArgument
from tripledger.functions.amounts import floor_div

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_RFC3339 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


class LocalTime(NamedTuple):
    """A local time resolved to UTC, with flags for DST gaps (`skipped`) and overlaps (`repeated`).

    `instant` is valid only if neither flag is set.
    """

    instant: Column
    skipped: Column
    repeated: Column


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a literal column. Naive datetimes are rejected."""
    if dt.tzinfo is None:
        raise InvalidArgument(f"{dt.isoformat()} has no time zone")
    return lit(dt)


def utc_ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    # Passing a format makes Spark keep the NTZ value unchanged; a cast would apply the session time zone.
    return try_to_timestamp(timestamp_ntz, lit("yyyy"))


def timestamp_to_utc_ntz(instant: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return expr(_NTZ_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)


def localize(local_ts: Column, tz: str) -> LocalTime:
    """Convert a local time in `tz` (see `utc_ntz_to_timestamp`) to UTC, flagging DST gaps and overlaps.

    A local time is nonexistent if it does not round-trip through UTC, and ambiguous if it occurs
    again after the clocks go back. Both checks short-circuit in the common case where local time
    has advanced by exactly one hour an hour later.
    """
    instant = to_utc_timestamp(local_ts, tz)

    def get_local_delta(elapsed_micros: Column) -> Column:
        later_ts = timestamp_micros(unix_micros(instant) + elapsed_micros)
        return unix_micros(from_utc_timestamp(later_ts, tz)) - unix_micros(local_ts)

    backward_shift = HOUR - get_local_delta(lit(HOUR))
    is_nonexistent = (backward_shift < 0) & (get_local_delta(lit(0)) != 0)
    is_ambiguous = (backward_shift > 0) & (get_local_delta(backward_shift) == 0)
    return LocalTime(instant, is_nonexistent, is_ambiguous)


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(unix_micros(instant), HOUR)


def hour_start(instant: Column | str) -> Column:
    """Truncate `instant` to the start of its UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(HOUR)))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_micros(instant), DAY).cast("int"))


def local_date(instant: Column | str, tz: str) -> Column:
    return utc_date(from_utc_timestamp(instant, tz))


def local_hour(instant: Column | str, tz: str) -> Column:
    """Return the hour of day (0 to 23) in time zone `tz`."""
    return pmod(epoch_hour(from_utc_timestamp(instant, tz)), lit(24)).cast("int")


def duration_seconds(
    start: Column | str = "pickup_at", end: Column | str = "dropoff_at"
) -> Column:
    """Return `end` minus `start` in seconds, rounded down, so -0.5 seconds becomes -1."""
    return floor_div(unix_micros(end) - unix_micros(start), SECOND)


def format_rfc3339(instant: Column) -> Column:
    """UTC text such as 2024-01-08T13:00:00.25Z, without trailing fraction zeros."""
    utc_str = timestamp_to_utc_ntz(instant).cast("string")
    return concat(replace(utc_str, lit(" "), lit("T")), lit("Z"))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string into a timestamp rounded down to microseconds, or null if it is invalid."""
    # Spark's parser only supports UTC offsets up to 18 hours, so apply the offset manually.
    local_ts = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    minutes = 60 * substring(text, -5, 2).try_cast("bigint") + substring(
        text, -2, 2
    ).try_cast("bigint")
    offset_micros = (
        when(substring(text, -6, 1) == "-", -minutes).otherwise(minutes) * 60 * SECOND
    )
    utc_ts = timestamp_micros(unix_micros(local_ts) - offset_micros)
    return when(
        text.rlike(_RFC3339),
        when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(utc_ts),
    )


def submicrosecond_digits(text: Column) -> Column:
    """Extract the sub-microsecond digits of an RFC 3339 timestamp as a string that sorts by fractional value."""
    may_exceed_micros = octet_length(text) > len("2024-01-08T13:00:00.000001Z")
    return when(
        may_exceed_micros, regexp_extract(text, r"\.\d{6}(\d*[1-9])", 1)
    ).otherwise("")
