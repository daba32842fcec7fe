from datetime import UTC, datetime

import pytest

from tests.samples import make_sample_trips, source_row
from tests.support import records, collect_sorted_tuples
from tripledger.errors import InvalidArgument, UnusableSource
from tripledger.model import SOURCE_TRIPS
from tripledger.operators import inspection, normalize
from tripledger.sources.tables import create_literal_table

SKIPPED = datetime(2024, 3, 10, 2, 30)
REPEATED = datetime(2024, 11, 3, 1, 30, 0, 250_000)
OUT_OF_DOMAIN = "value is outside the accepted domain"
REJECTED = [
    (
        {"tpep_pickup_datetime": None},
        "MISSING_PICKUP_TIMESTAMP",
        "timestamp is required",
    ),
    (
        {"tpep_dropoff_datetime": None},
        "MISSING_DROPOFF_TIMESTAMP",
        "timestamp is required",
    ),
    (
        {"tpep_pickup_datetime": SKIPPED, "tpep_dropoff_datetime": None},
        "NONEXISTENT_LOCAL_TIMESTAMP",
        "nonexistent New York wall time: 2024-03-10T02:30:00",
    ),
    (
        {"tpep_dropoff_datetime": REPEATED},
        "AMBIGUOUS_LOCAL_TIMESTAMP",
        "ambiguous New York wall time: 2024-11-03T01:30:00.250000",
    ),
    (
        {"tpep_dropoff_datetime": datetime(2024, 1, 15, 7), "pulocationid": 999},
        "DROPOFF_BEFORE_PICKUP",
        "dropoff precedes pickup",
    ),
    ({"pulocationid": None}, "INVALID_PICKUP_ZONE", "zone is not an integer"),
    (
        {"pulocationid": 999, "trip_distance": -1.0},
        "INVALID_PICKUP_ZONE",
        "zone 999 is not in the approved lookup",
    ),
    (
        {"dolocationid": 0},
        "INVALID_DROPOFF_ZONE",
        "zone 0 is not in the approved lookup",
    ),
    ({"trip_distance": None}, "INVALID_DISTANCE", "value is required"),
    ({"trip_distance": float("nan")}, "INVALID_DISTANCE", "value must be finite"),
    ({"trip_distance": -float("inf")}, "INVALID_DISTANCE", "value must be finite"),
    (
        {"trip_distance": -0.0004, "fare_amount": "abc"},
        "INVALID_DISTANCE",
        OUT_OF_DOMAIN,
    ),
    ({"trip_distance": 1e30}, "INVALID_DISTANCE", OUT_OF_DOMAIN),
    ({"fare_amount": "-iNf"}, "INVALID_FARE", OUT_OF_DOMAIN),
    ({"fare_amount": "1e30"}, "INVALID_FARE", OUT_OF_DOMAIN),
    ({"fare_amount": "12,50"}, "INVALID_FARE", "value is not numeric"),
]


def make_source_df(spark, row_overrides):
    rows = [
        source_row(row_number, **overrides)
        for row_number, overrides in enumerate(row_overrides)
    ]
    return create_literal_table(spark, SOURCE_TRIPS, rows)


def test_accepted_rows_have_utc_timestamps_and_fixed_point_amounts(spark, zones):
    row_overrides = [
        {},
        {"fare_amount": "-1.005"},
        {"fare_amount": None, "dolocationid": None},
    ]
    trips_df = normalize.select_accepted_events(
        normalize.normalize(make_source_df(spark, row_overrides), zones)
    )
    pickup_at = datetime(2024, 1, 15, 13, tzinfo=UTC)
    columns = [
        "source_row_number",
        "pickup_at",
        "dropoff_zone_id",
        "distance_milli_miles",
        "fare_cents",
    ]
    assert collect_sorted_tuples(trips_df, *columns) == [
        (0, pickup_at, 2, 1235, 1235),
        (1, pickup_at, 2, 1235, -101),
        (2, pickup_at, None, 1235, None),
    ]


def test_rejection_reports_first_validation_error(spark, zones):
    events_df = normalize.normalize(
        make_source_df(spark, [overrides for overrides, _, _ in REJECTED]), zones
    )
    assert normalize.select_accepted_events(events_df).isEmpty()
    assert collect_sorted_tuples(
        normalize.select_rejected_events(events_df),
        "source_row_number",
        "reason_code",
        "detail",
    ) == [
        (row_number, code, detail)
        for row_number, (_, code, detail) in enumerate(REJECTED)
    ]


def test_fails_fast_on_missing_columns_or_empty_zone_lookup(spark, zones):
    source_df = make_source_df(spark, [{}])
    with pytest.raises(UnusableSource, match="dolocationid, fare_amount$"):
        normalize.normalize(source_df.drop("fare_amount", "dolocationid"), zones)
    with pytest.raises(UnusableSource, match="lookup is empty"):
        normalize.normalize(source_df, zones.limit(0))


def test_inspection_counts_duplicate_rows_once(spark, zones):
    source_df = make_source_df(spark, make_sample_trips())
    events_df = normalize.normalize(
        normalize.deduplicate_source_rows(source_df.union(source_df)), zones
    )
    [report] = records(inspection.build_inspection_report(events_df))
    assert (report["total_rows"], report["accepted_rows"], report["rejected_rows"]) == (
        100,
        90,
        10,
    )
    assert report["rejection_counts"] == [
        ("INVALID_DISTANCE", 5),
        ("INVALID_PICKUP_ZONE", 5),
    ]


def test_row_number_gaps_do_not_reduce_batch_or_slice_size(spark, zones):
    row_numbers = [0, 63, 64, 20_000, 20_001, 2**40, 2**63 - 1]
    source_df = create_literal_table(
        spark, SOURCE_TRIPS, [source_row(row_number) for row_number in row_numbers * 2]
    )
    batches_df = inspection.build_delivery_batches(source_df, zones, 3)
    assert collect_sorted_tuples(
        batches_df, "batch_number", "first_row_number", "last_row_number", "trip_rows"
    ) == [
        (0, 0, 64, 3),
        (1, 20_000, 2**40, 3),
        (2, 2**63 - 1, 2**63 - 1, 1),
    ]
    slices_df = inspection.summarize_slices(
        inspection.take_first_rows_per_file(source_df, [4, 7])
    )
    assert collect_sorted_tuples(
        slices_df, "slice_rows", "last_row_number", "whole_file"
    ) == [
        (4, 20_000, False),
        (7, 2**63 - 1, True),
    ]
    assert collect_sorted_tuples(
        inspection.count_rows_per_file(source_df), "row_count"
    ) == [(7,)]
    for batch_size in (0, 501):
        with pytest.raises(InvalidArgument):
            inspection.build_delivery_batches(source_df, zones, batch_size)
