"""Batch pagination of the catalog, run and alert listings, for exports and cache warming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, explode, expr, lit, when

from tripledger.functions.cursors import encode_cursor
from tripledger.model import RULES, RUN_COUNTER_COLUMNS, RUN_ORDER
from tripledger.operators.catalog import with_run_status
from tripledger.operators.keys import top_per_key
from tripledger.operators.ordering import with_position
from tripledger.operators.runs import with_counters

PAGE_SIZE = 50

# Supported listing types, mapped to the columns they filter on.
RUN_LISTINGS = {
    "ALL": (),
    "DATASET": ("dataset_id",),
    "STATE": ("state",),
    "DATASET_STATE": ("dataset_id", "state"),
}
ALERT_LISTINGS = {
    "ALL": (),
    "DATASET": ("dataset_id",),
    "RULE": ("rule_id",),
    "DATASET_RULE": ("dataset_id", "rule_id"),
}


def _explode_listings(
    df: DataFrame, listings: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, list[str]]:
    """Return one copy of each row per `listing` type, and the key columns that identify a listing."""
    filters = {}
    for column in dict.fromkeys(
        column for filter_columns in listings.values() for column in filter_columns
    ):
        listing_names = [
            name
            for name, filter_columns in listings.items()
            if column in filter_columns
        ]
        filters[f"only_{column}"] = when(
            col("listing").isin(listing_names), col(column)
        )
    exploded = df.withColumn("listing", explode(lit(list(listings)))).withColumns(
        filters
    )
    return exploded, ["listing", *filters]


def paginate_datasets(
    datasets: DataFrame, runs: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the catalog newest first, with one-based page numbers.

    A page's last row holds the cursor for the next page, if there is one.
    """
    sort_order = [desc("created_at"), desc("dataset_id")]
    ranked = with_position(datasets.select("dataset_id", "created_at"), [], sort_order)
    is_page_boundary = expr(
        f"(position + 1) % {page_size} = 0 AND position + 1 < group_size"
    )
    cursor = encode_cursor(col("created_at"), col("dataset_id"))
    return with_run_status(ranked, runs).select(
        "dataset_id",
        expr(f"position DIV {page_size} + 1 AS page_number"),
        expr(f"int(position % {page_size} + 1) AS item_number"),
        "has_completed_run",
        "latest_run_state",
        when(is_page_boundary, cursor).alias("next_cursor"),
    )


def get_first_run_pages(
    runs: DataFrame, outcomes: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of every listing in `RUN_LISTINGS`, newest first, with run counters."""
    exploded, listing_key = _explode_listings(runs, RUN_LISTINGS)
    # Fetch one extra row to detect whether there is a next page.
    latest_runs = top_per_key(
        exploded, listing_key, [desc(name) for name in RUN_ORDER], page_size + 1
    )
    has_next_page = count("*").over(Window.partitionBy(*listing_key)) > page_size
    cursor = encode_cursor(col("created_at"), col("run_id"))
    pages = latest_runs.withColumn(
        "next_cursor", when(has_next_page & (col("item_number") == page_size), cursor)
    ).filter(col("item_number") <= page_size)
    return with_counters(pages, outcomes).select(
        "listing",
        "run_id",
        "dataset_id",
        "state",
        "item_number",
        *RUN_COUNTER_COLUMNS,
        "next_cursor",
    )


def alert_pages(alerts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate every listing in `ALERT_LISTINGS` newest first, with zero-based pages and a total count."""
    output_columns = ["alert_id", "dataset_id", *RULES.key]
    exploded, listing_key = _explode_listings(
        alerts.select(*output_columns, "created_at"), ALERT_LISTINGS
    )
    return with_position(
        exploded, listing_key, [desc("created_at"), "alert_id"]
    ).selectExpr(
        "listing",
        *output_columns,
        f"position DIV {page_size} AS page_number",
        f"int(position % {page_size} + 1) AS item_number",
        "group_size AS total_alerts",
    )
