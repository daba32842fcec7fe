"""Argument validation, pagination and request helpers shared by all API calls."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from tripledger.errors import Conflict, InvalidArgument, NotFound
from tripledger.functions.cursors import decode_cursor, encode_cursor
from tripledger.model import REQUESTS
from tripledger.operators.requests import PageLimit
from tripledger.sources.tables import create_literal_table

_UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_ERRORS_BY_CODE = {
    "INVALID": InvalidArgument,
    "INVALID_ARGUMENT": InvalidArgument,
    "UNSUPPORTED_DATASET": InvalidArgument,
    "NOT_FOUND": NotFound,
    "CONFLICT": Conflict,
    "STATE_CONFLICT": Conflict,
    "COUNT_CONFLICT": Conflict,
}


class Page(NamedTuple):
    items: list[Row]
    next_cursor: str | None


def validate_uuid(text: str) -> str:
    if not _UUID.fullmatch(text):
        raise InvalidArgument(f"{text!r} is not a UUID")
    return text.lower()


def validate_limit(limit: int | None, bounds: PageLimit) -> int:
    if limit is None:
        return bounds.default
    if not 1 <= limit <= bounds.maximum:
        raise InvalidArgument(f"limit must be between 1 and {bounds.maximum}")
    return limit


def apply_filters(df: DataFrame, **filters: str | int | None) -> DataFrame:
    """Apply equality filters by column name, ignoring None and blank values."""
    for column, value in filters.items():
        if value is not None and str(value).strip():
            df = df.filter(col(column) == value)
    return df


def found(df: DataFrame, description: str) -> Row:
    row = df.first()
    if row is None:
        raise NotFound(f"there is no {description}")
    return row


def get_latest_before_cursor(
    df: DataFrame, time_col: str, key: Column, cursor: str | None, page_size: int
) -> DataFrame:
    """Return up to `page_size` rows before the cursor, plus one lookahead row, by (`time_col`, `key`) descending."""
    df = df.withColumn("_place", struct(col(time_col).alias("at"), key.alias("key")))
    if cursor:
        cursor_position = decode_cursor(lit(cursor))
        if (
            df.sparkSession.range(1, numPartitions=1)
            .filter(cursor_position.isNotNull())
            .isEmpty()
        ):
            raise InvalidArgument(f"{cursor!r} is not a page cursor")
        # The first predicate is implied by the second, but only the first can be pushed down to the scan.
        df = df.filter(
            (col(time_col) <= cursor_position["at"]) & (col("_place") < cursor_position)
        )
    return df.orderBy(desc("_place")).limit(page_size + 1)


def collect_page(page_df: DataFrame, page_size: int) -> Page:
    """Collect a page from the result of `get_latest_before_cursor`, including any columns added since."""
    item = struct(*(name for name in page_df.columns if name != "_place"))
    cursor = encode_cursor(col("_place.at"), col("_place.key"))
    rows = page_df.orderBy(desc("_place")).select(item, cursor).take(page_size + 1)
    return Page(
        [row[0] for row in rows[:page_size]],
        rows[page_size - 1][1] if len(rows) > page_size else None,
    )


def create_request_df(
    spark: SparkSession, operation: str, **arguments: object
) -> DataFrame:
    """Create a single-row request DataFrame with `received_at` set to the current time."""
    row = {
        "request_id": 0,
        "received_at": datetime.now(UTC),
        "operation": operation,
        **arguments,
    }
    return create_literal_table(spark, REQUESTS, [row])


def collect_response(response_df: DataFrame, action: str) -> Row:
    """Return the response to a single request, raising the matching error if it was rejected."""
    row = response_df.first()
    if row.result in _ERRORS_BY_CODE:
        raise _ERRORS_BY_CODE[row.result](f"cannot {action}: {row.result}")
    return row
