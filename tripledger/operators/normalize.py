"""Normalize source rows into canonical trips or rejections with a reason code.

Column types vary between files from different years, so each field is parsed according to its
actual data type. Parsing yields a value and a separate validation error (fault).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    format_string,
    lit,
    replace,
    row_number,
    struct,
    when,
)

from tripledger.errors import UnusableSource
from tripledger.functions import amounts, times
from tripledger.functions.evaluation import evaluate_once
from tripledger.functions.identity import event_id
from tripledger.model import (
    SOURCE_KEY_COLUMNS,
    SOURCE_TIME_ZONE,
    SOURCE_VALUE_COLUMNS,
    TRIP_VALUE_COLUMNS,
    VALIDATION_POLICY,
)
from tripledger.operators.ordering import integer_blocks

# Detail messages stored with rejections.
TIME_REQUIRED = "timestamp is required"
TIME_INVALID = "timestamp is not a datetime"
TIME_NONEXISTENT = "nonexistent New York wall time: %s"
TIME_AMBIGUOUS = "ambiguous New York wall time: %s"
TIMES_REVERSED = "dropoff precedes pickup"
ZONE_NOT_INTEGER = "zone is not an integer"
ZONE_UNKNOWN = "zone %s is not in the approved lookup"
VALUE_REQUIRED = "value is required"
VALUE_NOT_FINITE = "value must be finite"
VALUE_NOT_NUMERIC = "value is not numeric"
VALUE_OUT_OF_DOMAIN = "value is outside the accepted domain"

MISSING_TIME_REASONS = ("MISSING_PICKUP_TIMESTAMP", "MISSING_DROPOFF_TIMESTAMP")
DST_REASONS = ("NONEXISTENT_LOCAL_TIMESTAMP", "AMBIGUOUS_LOCAL_TIMESTAMP")

# In priority order: the first non-null fault becomes the row's rejection reason.
FAULT_COLUMNS = (
    "pickup_time_fault",
    "dropoff_time_fault",
    "time_order_fault",
    "pickup_zone_fault",
    "dropoff_zone_fault",
    "distance_fault",
    "fare_fault",
)

_TRIP_ENDPOINTS = ("pickup", "dropoff")
_FLOAT_TYPES = ("float", "double")
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal", *_FLOAT_TYPES)


def missing_columns(columns: Iterable[str]) -> list[str]:
    """Return the sorted required source columns that are missing from `columns`, ignoring case."""
    return sorted(set(SOURCE_VALUE_COLUMNS) - {name.lower() for name in columns})


def require_columns(df: DataFrame) -> None:
    if missing := missing_columns(df.columns):
        raise UnusableSource(f"source lacks required columns: {', '.join(missing)}")


def deduplicate_source_rows(source: DataFrame) -> DataFrame:
    """Deduplicate source rows, keeping only the source key and the six columns a replay reads.

    Rows are shuffled in contiguous blocks of their file and come out in file order, so the long
    file identifiers repeat in runs that compress very well in later shuffles and writes.
    """
    require_columns(source)
    window = Window.partitionBy(
        "source_sha256", "_block", "source_row_number", *SOURCE_VALUE_COLUMNS
    ).orderBy("_block")
    return (
        source.select(
            *SOURCE_KEY_COLUMNS,
            *SOURCE_VALUE_COLUMNS,
            integer_blocks("source_row_number").alias("_block"),
        )
        .repartition("source_sha256", "_block")
        .withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_block", "_copy")
    )


def get_approved_zone_ids(zones: DataFrame) -> DataFrame:
    """Return the zone lookup's ids. Raise `UnusableSource` if it is empty, as every row would be rejected."""
    zone_ids = zones.select("location_id")
    if zone_ids.isEmpty():
        raise UnusableSource("the zone lookup is empty")
    return zone_ids


def with_faults(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the canonical values and the `FAULT_COLUMNS`, each a nullable struct of `code` and `detail`."""
    require_columns(df)
    dtypes = {name.lower(): dtype.partition("(")[0] for name, dtype in df.dtypes}

    def get_column_and_type(name: str) -> tuple[Column, str]:
        return col(name), dtypes[name]

    for endpoint, missing_code in zip(_TRIP_ENDPOINTS, MISSING_TIME_REASONS):
        df = _with_timestamp(
            df,
            endpoint,
            *get_column_and_type(f"tpep_{endpoint}_datetime"),
            missing_code,
        )
    df = df.withColumns(
        {
            "pickup_zone_id": _parse_zone_id(*get_column_and_type("pulocationid")),
            "dropoff_zone_id": _parse_zone_id(*get_column_and_type("dolocationid")),
            "distance_milli_miles": _parse_amount(
                *get_column_and_type("trip_distance"), digits=3
            ),
            "fare_cents": _parse_amount(*get_column_and_type("fare_amount"), digits=2),
        }
    )

    approved_zone_ids = get_approved_zone_ids(zones)
    for endpoint in _TRIP_ENDPOINTS:
        zone_lookup = approved_zone_ids.selectExpr(
            f"location_id AS {endpoint}_zone_id", f"true AS {endpoint}_approved"
        )
        df = df.join(zone_lookup, f"{endpoint}_zone_id", "left")

    distance = get_column_and_type("trip_distance")
    fare = get_column_and_type("fare_amount")
    faults = {
        "time_order_fault": when(
            expr("dropoff_at < pickup_at"),
            _make_fault("DROPOFF_BEFORE_PICKUP", TIMES_REVERSED),
        ),
        "pickup_zone_fault": when(
            expr("pickup_approved IS NULL"),
            _make_fault(
                "INVALID_PICKUP_ZONE", _zone_fault_detail(col("pickup_zone_id"))
            ),
        ),
        "dropoff_zone_fault": when(
            expr("dolocationid IS NOT NULL AND dropoff_approved IS NULL"),
            _make_fault(
                "INVALID_DROPOFF_ZONE", _zone_fault_detail(col("dropoff_zone_id"))
            ),
        ),
        "distance_fault": when(
            expr("distance_milli_miles IS NULL") | _is_negative(*distance),
            _make_fault("INVALID_DISTANCE", _amount_fault_detail(*distance)),
        ),
        "fare_fault": when(
            expr("fare_amount IS NOT NULL AND fare_cents IS NULL"),
            _make_fault("INVALID_FARE", _amount_fault_detail(*fare)),
        ),
    }
    return df.withColumns(faults).drop("pickup_approved", "dropoff_approved")


def normalize(df: DataFrame, zones: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return one event per source row: a TRIP with its values, or a SOURCE_REJECTION with its reason.

    `df` must have `source_sha256`, `source_row_number` and the six required columns, and may be a
    stream. Other columns are dropped unless listed in `keep`. `zones` must have one row per
    approved `location_id`.
    """
    validated = with_faults(df, zones).withColumns(
        {
            "fault": coalesce(*FAULT_COLUMNS),
            "event_id": event_id(col("source_sha256"), col("source_row_number")),
        }
    )
    return validated.selectExpr(
        *SOURCE_KEY_COLUMNS,
        *keep,
        "event_id",
        "if(fault IS NULL, 'TRIP', 'SOURCE_REJECTION') AS kind",
        *(f"if(fault IS NULL, {name}, NULL) AS {name}" for name in TRIP_VALUE_COLUMNS),
        "fault.code AS reason_code",
        "fault.detail AS detail",
        f"if(fault IS NULL, NULL, '{VALIDATION_POLICY}') AS validation_policy_version",
    )


def select_accepted_events(events: DataFrame) -> DataFrame:
    return events.filter("kind = 'TRIP'").drop(
        "kind", "reason_code", "detail", "validation_policy_version"
    )


def select_rejected_events(events: DataFrame) -> DataFrame:
    return events.filter("kind = 'SOURCE_REJECTION'").drop("kind", *TRIP_VALUE_COLUMNS)


def _make_fault(code: str, detail: Column | str) -> Column:
    return struct(lit(code).alias("code"), lit(detail).alias("detail"))


def _with_timestamp(
    df: DataFrame, endpoint: str, value: Column, dtype: str, missing_code: str
) -> DataFrame:
    """Add the pickup or dropoff timestamp and its fault. DST checks apply only to `timestamp_ntz` values."""
    fault = when(value.isNull(), _make_fault(missing_code, TIME_REQUIRED))
    if dtype == "timestamp":
        timestamp = value
    elif dtype == "timestamp_ntz":
        df = df.withColumn("reading", evaluate_once(times.utc_ntz_to_timestamp(value)))
        timestamp, is_nonexistent, is_ambiguous = times.localize(
            col("reading"), SOURCE_TIME_ZONE
        )
        formatted = replace(
            date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000")
        )
        nonexistent_code, ambiguous_code = DST_REASONS
        fault = fault.when(
            is_nonexistent,
            _make_fault(nonexistent_code, format_string(TIME_NONEXISTENT, formatted)),
        )
        fault = fault.when(
            is_ambiguous,
            _make_fault(ambiguous_code, format_string(TIME_AMBIGUOUS, formatted)),
        )
    else:
        timestamp = lit(None).cast("timestamp")
        fault = fault.otherwise(_make_fault("UNUSABLE_VALUE", TIME_INVALID))
    parsed = df.withColumn(f"{endpoint}_at", timestamp).withColumn(
        f"{endpoint}_time_fault", evaluate_once(fault)
    )
    return parsed.drop("reading")


def _parse_zone_id(value: Column, dtype: str) -> Column:
    """Parse a zone id, truncating fractional numbers toward zero."""
    return (value if dtype in _NUMERIC_TYPES else value.cast("string")).try_cast(
        "bigint"
    )


def _zone_fault_detail(zone_id: Column) -> Column:
    return when(zone_id.isNull(), ZONE_NOT_INTEGER).otherwise(
        format_string(ZONE_UNKNOWN, zone_id)
    )


def _parse_amount(value: Column, dtype: str, digits: int) -> Column:
    if dtype in _FLOAT_TYPES:
        return amounts.fixed_point_double(value, digits)
    if dtype in _NUMERIC_TYPES:
        return amounts.fixed_point(value, digits)
    return amounts.fixed_point_text(value.cast("string"), digits)


def _is_negative(value: Column, dtype: str) -> Column:
    """Check the sign before rounding, so that -0.0004 miles counts as negative."""
    return (
        value < 0
        if dtype in _NUMERIC_TYPES
        else value.cast("string").rlike(amounts.NEGATIVE_PATTERN)
    )


def _amount_fault_detail(value: Column, dtype: str) -> Column:
    """Return the detail message for an amount that failed validation."""
    detail = when(value.isNull(), VALUE_REQUIRED)
    if dtype in _FLOAT_TYPES:
        detail = detail.when(~amounts.is_finite(value), VALUE_NOT_FINITE)
    elif dtype not in _NUMERIC_TYPES:
        is_numeric = value.cast("string").rlike(
            f"{amounts.NUMBER_PATTERN}|{amounts.NON_FINITE_PATTERN}"
        )
        detail = detail.when(~is_numeric, VALUE_NOT_NUMERIC)
    return detail.otherwise(VALUE_OUT_OF_DOMAIN)
