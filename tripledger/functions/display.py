"""Unit conversions and human-readable formatting for stored values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, format_string, lit, when

from tripledger.functions.times import timestamp_to_utc_ntz


def cents_to_dollars(cents: Column) -> Column:
    return cents / 100


def miles(milli_miles: Column) -> Column:
    return milli_miles / 1000


def format_utc_label(timestamp: Column) -> Column:
    """Format a timestamp as a UTC hour label for a chart axis, such as "Jan 08, 13"."""
    return date_format(timestamp_to_utc_ntz(timestamp), "MMM dd, HH")


def size_label(size_bytes: Column) -> Column:
    """Format a byte count as, for example, "1023 B", "1.50 KB" or "48.3 MB". The largest unit is GB."""

    def format_size(unit: str, unit_bytes: int) -> Column:
        amount = size_bytes / unit_bytes
        return when(amount >= 10, format_string(f"%.1f {unit}", amount)).otherwise(
            format_string(f"%.2f {unit}", amount)
        )

    return (
        when(size_bytes < 1024, concat(size_bytes.cast("string"), lit(" B")))
        .when(size_bytes < 1024**2, format_size("KB", 1024))
        .when(size_bytes < 1024**3, format_size("MB", 1024**2))
        .otherwise(format_size("GB", 1024**3))
    )
