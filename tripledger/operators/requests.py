"""Process a batch of read requests in one job.

A hot dataset has both the most requests and the most rows, so requests are never joined to all
rows of their dataset. Each request first finds its offset in the sorted rows, and then fetches
only the rows it returns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    least,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tripledger.execution import checkpoint
from tripledger.functions.cursors import decode_cursor, encode_cursor
from tripledger.functions.evaluation import evaluate_once
from tripledger.functions.times import DAY, HOUR, epoch_hour, hour_start
from tripledger.model import HOURLY_TOTALS, TOTALS_COLUMNS
from tripledger.operators.catalog import with_run_status
from tripledger.operators.keys import (
    flag_present,
    lookup,
    adaptive_lookup,
    union_all,
    with_metrics,
)
from tripledger.operators.ordering import (
    integer_blocks,
    running,
    compute_probe_positions,
    sum_before,
)
from tripledger.operators.totals import average_fare


class PageLimit(NamedTuple):
    default: int
    maximum: int


HOURLY_LIMIT = PageLimit(default=500, maximum=1000)
REJECTION_LIMIT = PageLimit(default=50, maximum=200)
MAX_RANGE_DAYS = 366

_RANGE_IS_VALID = f"(unix_micros(range_end) - unix_micros(range_start) BETWEEN 1 AND {MAX_RANGE_DAYS * DAY})"
# Unpivot a range into two probes, weighted so that their weighted sum is end minus start.
_RANGE_EDGES = "stack(2, -1, range_start, 1, range_end) AS (weight, pickup_hour_utc)"


def rejection_sort_key() -> Column:
    """Return the tie-breaker for a dataset's rejections that share a timestamp."""
    return concat_ws(":", "event_id", "validation_policy_version")


def _explode_item_numbers(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per `item_number` up to `items`, which the page limit bounds."""
    return pages.filter("items > 0").selectExpr(
        "*", "explode(sequence(1, int(items))) item_number"
    )


def filter_to_requested_ranges(
    df: DataFrame, requests: DataFrame, time_column: str
) -> DataFrame:
    """Keep the trips or totals whose `time_column` is within the span requested for their dataset.

    The overall time range of all requests is pushed down to the scan.
    """
    valid_requests = requests.filter(f"operation = 'ZONE_HOURLY' AND {_RANGE_IS_VALID}")
    bound_exprs = expr("min(range_start) AS since"), expr(
        "max(range_end) + INTERVAL 1 HOUR AS until"
    )
    dataset_ranges = checkpoint(valid_requests.groupBy("dataset_id").agg(*bound_exprs))
    in_overall_range = col(time_column).between(
        dataset_ranges.select(F.min("since")).scalar(),
        dataset_ranges.select(F.max("until")).scalar(),
    )
    candidates = adaptive_lookup(
        df.filter(in_overall_range), dataset_ranges, ["dataset_id"], "inner"
    )
    return candidates.filter(f"{time_column} BETWEEN since AND until").select(
        *df.columns
    )


def build_hourly_pages(
    requests: DataFrame, datasets: DataFrame, runs: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the first page of hourly totals per ZONE_HOURLY request, ordered by hour and zone.

    A request with no items gets one row with `item_number` 0, regardless of its `status`.
    """
    dataset_status = with_run_status(datasets.select("dataset_id"), runs)
    status_sql = f"""CASE WHEN {_RANGE_IS_VALID} IS NOT TRUE OR pickup_zone_id < 1
                           OR page_limit NOT BETWEEN 1 AND {HOURLY_LIMIT.maximum}
                      THEN 'INVALID_ARGUMENT'
                      WHEN has_completed_run IS NULL THEN 'NOT_FOUND' ELSE 'OK' END"""
    hourly_requests = lookup(
        requests.filter("operation = 'ZONE_HOURLY'"), dataset_status, ["dataset_id"]
    ).selectExpr(
        "request_id",
        f"{status_sql} AS status",
        "has_completed_run",
        "dataset_id",
        # Zone 0 is never valid in a request, so it is the sentinel for all zones.
        "coalesce(pickup_zone_id, 0) AS scope",
        "range_start",
        "range_end",
        f"coalesce(page_limit, {HOURLY_LIMIT.default}) AS page_limit",
    )
    valid_requests = hourly_requests.filter("status = 'OK'")
    listing_key = ["dataset_id", "scope"]

    scoped_totals = totals.withColumn(
        "scope", expr("explode(array_distinct(array(0, pickup_zone_id)))")
    )
    items, range_bounds = compute_probe_positions(
        lookup(
            scoped_totals,
            valid_requests.select(*listing_key).distinct(),
            listing_key,
            "left_semi",
        ),
        valid_requests.selectExpr(
            "request_id", *listing_key, "page_limit", _RANGE_EDGES
        ),
        listing_key,
        ["pickup_hour_utc", asc_nulls_first("pickup_zone_id")],
    )
    pages = range_bounds.groupBy("request_id", *listing_key, "page_limit").agg(
        expr("min(position) AS first_position"),
        expr("least(sum(weight * position), page_limit) AS items"),
    )
    item_positions = _explode_item_numbers(pages).selectExpr(
        "request_id",
        "item_number",
        *listing_key,
        "first_position + item_number - 1 AS position",
    )
    page_items = lookup(item_positions, items, [*listing_key, "position"], "inner")
    return hourly_requests.join(page_items, "request_id", "left").selectExpr(
        "request_id",
        "coalesce(item_number, 0) AS item_number",
        "status",
        "if(status = 'OK', has_completed_run, NULL) AS dataset_complete",
        "pickup_hour_utc",
        "pickup_zone_id",
        *TOTALS_COLUMNS,
    )


def compute_range_totals(
    requests: DataFrame, datasets: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute totals over the full range of each valid ZONE_HOURLY request, ignoring the page limit.

    A zone's total for a range is the difference between its prefix sums at the two bounds, so a
    request costs two probes per zone regardless of how many hours it spans.
    """
    valid_requests = requests.filter(f"operation = 'ZONE_HOURLY' AND {_RANGE_IS_VALID}")
    valid_requests = lookup(
        valid_requests, datasets.select("dataset_id"), ["dataset_id"], "left_semi"
    )
    series_key = ["dataset_id", "pickup_zone_id"]
    requested_totals = lookup(
        totals,
        valid_requests.select("dataset_id").distinct(),
        ["dataset_id"],
        "left_semi",
    )

    all_zone_requests = lookup(
        valid_requests.filter("pickup_zone_id IS NULL").drop("pickup_zone_id"),
        requested_totals.select(*series_key).distinct(),
        ["dataset_id"],
        "inner",
    )
    hour_ceiling = hour_start(
        timestamp_micros(unix_micros("pickup_hour_utc") + HOUR - 1)
    )
    range_bounds = (
        union_all(
            [valid_requests.filter("pickup_zone_id IS NOT NULL"), all_zone_requests]
        )
        .selectExpr("request_id", *series_key, _RANGE_EDGES)
        .withColumn("pickup_hour_utc", hour_ceiling)
    )
    range_totals = (
        lookup(
            range_bounds,
            _compute_prefix_sums(range_bounds, requested_totals),
            HOURLY_TOTALS.key,
        )
        .groupBy("request_id", "pickup_zone_id")
        .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in TOTALS_COLUMNS))
        .groupBy("request_id")
        .agg(
            *(expr(f"bigint(sum({name})) AS {name}") for name in TOTALS_COLUMNS),
            expr("count_if(trip_count > 0) AS pickup_zones"),
        )
    )
    return with_metrics(
        valid_requests.select("request_id"), ["request_id"], range_totals
    ).select("*", average_fare())


def _compute_prefix_sums(probes: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum the totals of all earlier hours for each dataset, zone and hour in either input."""
    *series_key, hour_column = HOURLY_TOTALS.key
    # A prefix sum can overflow 64 bits even when no range total does.
    decimal_sums = (
        expr(f"CAST(sum({name}) AS decimal(20, 0)) AS {name}")
        for name in TOTALS_COLUMNS
    )
    hourly_totals = (
        union_all([totals, probes]).groupBy(*series_key, hour_column).agg(*decimal_sums)
    )
    prefix_sums = {name: sum_before(col(name)) for name in TOTALS_COLUMNS}
    return running(
        hourly_totals,
        series_key,
        [hour_column],
        integer_blocks(epoch_hour(hour_column)),
        **prefix_sums,
    )


def build_rejection_pages(
    requests: DataFrame, datasets: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Return the latest rejections that precede the cursor of each LIST_REJECTIONS request.

    A request with no items gets one row with `item_number` 0, regardless of its `status`.
    """
    status_sql = f"""CASE WHEN page_limit NOT BETWEEN 1 AND {REJECTION_LIMIT.maximum}
                      THEN 'INVALID_ARGUMENT'
                      WHEN NOT is_known THEN 'NOT_FOUND'
                      WHEN page_cursor <> '' AND cursor IS NULL THEN 'INVALID_CURSOR'
                      ELSE 'OK' END"""
    list_requests = requests.filter("operation = 'LIST_REJECTIONS'")
    requests_with_status = (
        flag_present(list_requests, datasets, ["dataset_id"], "is_known")
        .withColumn("cursor", evaluate_once(decode_cursor(col("page_cursor"))))
        .withColumn("status", expr(status_sql))
    )
    items, cursor_positions = compute_probe_positions(
        rejections.select(
            "dataset_id",
            "rejected_at",
            rejection_sort_key().alias("item_key"),
            "source_row_number",
            "reason_code",
        ),
        requests_with_status.filter("status = 'OK'").selectExpr(
            "request_id",
            "dataset_id",
            f"coalesce(page_limit, {REJECTION_LIMIT.default}) AS page_limit",
            "cursor.at AS rejected_at",
            "cursor.key AS item_key",
        ),
        ["dataset_id"],
        # Sorted oldest first, so a page reads backwards from its cursor, or from the end if it has none.
        [asc_nulls_last("rejected_at"), "item_key"],
    )
    pages = cursor_positions.withColumn("items", least("position", "page_limit"))
    item_positions = _explode_item_numbers(pages).selectExpr(
        "request_id",
        "item_number",
        "items",
        "dataset_id",
        "position - item_number AS position",
    )
    page_items = lookup(item_positions, items, ["dataset_id", "position"], "inner")
    cursor = encode_cursor(col("rejected_at"), col("item_key"))
    return requests_with_status.join(page_items, "request_id", "left").select(
        "request_id",
        zeroifnull("item_number").alias("item_number"),
        "status",
        "item_key",
        "source_row_number",
        "reason_code",
        "rejected_at",
        when(expr("item_number = items AND position > 0"), cursor).alias("next_cursor"),
    )
