"""Profile trip files before a replay: data quality, row counts and batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from tripledger.errors import InvalidArgument
from tripledger.execution import materialize
from tripledger.operators import normalize
from tripledger.operators.keys import lookup
from tripledger.operators.ordering import (
    integer_blocks,
    with_position,
    running,
    sum_before,
)

MAX_BATCH_SIZE = 500

_BITMAP_WORD_EXPR = "shiftright(source_row_number, 6)"


def build_inspection_report(events: DataFrame) -> DataFrame:
    """Return accepted and rejected row counts per file, with a sorted map of reason code to count."""
    return (
        events.groupBy("source_sha256", "reason_code")
        .count()
        .groupBy("source_sha256")
        .agg(
            expr("sum(count) AS total_rows"),
            expr("sum(if(reason_code IS NULL, count, 0)) AS accepted_rows"),
            expr("sum(if(reason_code IS NULL, 0, count)) AS rejected_rows"),
            # The collected list is bounded: at most one entry for each of the ten reason codes.
            expr("""map_from_entries(sort_array(
                       collect_list((reason_code, count)) FILTER (WHERE reason_code IS NOT NULL)
                   )) AS rejection_counts"""),
        )
    )


def build_quality_profile(source: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the rows failing each check per file, including failures masked by an earlier check."""

    def has_time_error(reason_codes: Sequence[str]) -> Column:
        pickup_code = col("pickup_time_fault.code")
        dropoff_code = col("dropoff_time_fault.code")
        return pickup_code.isin(*reason_codes) | dropoff_code.isin(*reason_codes)

    checks = {
        "missing_time": has_time_error(normalize.MISSING_TIME_REASONS),
        "clock_fault": has_time_error(normalize.DST_REASONS),
        "reversed_times": expr("tpep_dropoff_datetime < tpep_pickup_datetime"),
        "bad_pickup_zone": expr("pickup_zone_fault IS NOT NULL"),
        "bad_dropoff_zone": expr("dropoff_zone_fault IS NOT NULL"),
        "bad_distance": expr("distance_fault IS NOT NULL"),
        "bad_fare": expr("fare_fault IS NOT NULL"),
    }
    return (
        normalize.with_faults(source, zones)
        .withColumns(
            {
                name: when(condition, 1).otherwise(0)
                for name, condition in checks.items()
            }
        )
        .withColumn("faults", expr(" + ".join(checks)))
        .groupBy("source_sha256")
        .agg(
            expr("count(*) AS total_rows"),
            *(F.sum(name).alias(name) for name in checks),
            expr("count_if(faults >= 2) AS several_faults"),
            expr("count_if(faults = 0) AS clean_rows"),
        )
    )


def _count_rows_per_bitmap_word(source: DataFrame) -> DataFrame:
    """Count distinct rows per `word` of 64 row numbers, shuffling each word as a 64-bit bitmap."""
    bitmap_expr = "bit_or(shiftleft(1L, int(source_row_number & 63)))"
    return source.groupBy("source_sha256", expr(f"{_BITMAP_WORD_EXPR} AS word")).agg(
        expr(f"bit_count({bitmap_expr}) AS row_count")
    )


def count_rows_per_file(source: DataFrame) -> DataFrame:
    """Count the distinct rows in each file."""
    return (
        _count_rows_per_bitmap_word(source)
        .groupBy("source_sha256")
        .agg(expr("sum(row_count) AS row_count"))
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's `position` by row number and its file's `group_size`. Expects deduplicated rows."""
    blocks = integer_blocks("source_row_number")
    return with_position(df, ["source_sha256"], ["source_row_number"], blocks)


def build_positioned_events(source: DataFrame, zones: DataFrame) -> DataFrame:
    """Deduplicate and normalize source rows into events with their file `position` and `group_size`."""
    positioned_rows = with_file_position(normalize.deduplicate_source_rows(source))
    return normalize.normalize(positioned_rows, zones, keep=["position", "group_size"])


def build_delivery_batches(
    source: DataFrame, zones: DataFrame, batch_size: int = MAX_BATCH_SIZE
) -> DataFrame:
    """Split each file into batches of up to `batch_size` rows, counting both trips and rejections."""
    if not 1 <= batch_size <= MAX_BATCH_SIZE:
        raise InvalidArgument(f"batch size must be between 1 and {MAX_BATCH_SIZE}")
    return (
        build_positioned_events(source, zones)
        .groupBy("source_sha256", expr(f"position DIV {batch_size} AS batch_number"))
        .agg(
            expr("min(source_row_number) AS first_row_number"),
            expr("max(source_row_number) AS last_row_number"),
            expr("count_if(kind = 'TRIP') AS trip_rows"),
            expr("count_if(kind = 'SOURCE_REJECTION') AS rejection_rows"),
        )
    )


def take_first_rows_per_file(
    source: DataFrame, slice_sizes: Sequence[int]
) -> DataFrame:
    """Return the first `slice_size` rows of each file for every requested size, keeping all columns.

    The largest slice's cutoff is computed from row numbers alone, so later rows are never shuffled.
    """
    if not slice_sizes or min(slice_sizes) < 1:
        raise InvalidArgument("slice sizes must be positive")
    file_key = ["source_sha256"]
    prefix_sum = sum_before(col("row_count"))
    words = running(
        _count_rows_per_bitmap_word(source),
        file_key,
        ["word"],
        integer_blocks("word"),
        before=prefix_sum,
    )
    file_cutoffs = words.groupBy(*file_key).agg(
        expr(f"max(if(before < {max(slice_sizes)}, word, NULL)) AS last_word"),
        expr("sum(row_count) AS file_rows"),
    )
    leading_rows = lookup(source, materialize(file_cutoffs), file_key).filter(
        f"{_BITMAP_WORD_EXPR} <= last_word"
    )
    return (
        with_file_position(leading_rows.distinct())
        .withColumn("slice_size", explode(lit(sorted(set(slice_sizes)))))
        .filter("position < slice_size")
        .select(
            *source.columns, "slice_size", expr("file_rows <= slice_size AS whole_file")
        )
    )


def summarize_slices(slices: DataFrame) -> DataFrame:
    return slices.groupBy("source_sha256", "slice_size").agg(
        expr("count(*) AS slice_rows"),
        expr("max(source_row_number) AS last_row_number"),
        expr("bool_and(whole_file) AS whole_file"),
        expr("min(tpep_pickup_datetime) AS earliest_pickup"),
        expr("max(tpep_pickup_datetime) AS latest_pickup"),
    )
