import hashlib
import json
import os
from datetime import UTC, datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.samples import digest, make_sample_trips, source_values, write_trip_file
from tests.support import records, settings, collect_sorted_tuples
from tripledger.errors import UnusableSource
from tripledger.jobs import intake, replay
from tripledger.model import TRIPS
from tripledger.sources.event_log import EventLog
from tripledger.sources.trip_files import TripFiles
from tripledger.sources.zone_lookup import load_zone_lookup

AMBIGUOUS_DST_TIME = datetime(2024, 11, 3, 1, 30)
ZONE_CSV = (
    '\ufeff"Zone",LocationID,note,Borough,service_zone\r\n'
    '"Pier ""A"",\r\nÉast \\",2,x,Harbor,\r\n'
    ",1,,,Green\r\n"
)


def test_row_numbers_are_stable_across_file_splits(spark, zones, tmp_path):
    path = tmp_path / "in" / "odd name [1] 100%.parquet"
    rows = [
        {**source_values(trip_distance=float(index)), "extra": "ignored"}
        for index in range(300)
    ]
    checksum = write_trip_file(path, rows, row_group_size=7)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        events_df = TripFiles.scan(spark, str(path.parent)).events(zones)
        assert collect_sorted_tuples(
            events_df, "source_row_number", "distance_milli_miles", "event_id"
        ) == [
            (index, 1000 * index, digest(f"nyc-yellow:v1:{checksum}:{index}"))
            for index in range(300)
        ]


def test_each_file_is_read_with_its_own_schema(spark, zones, tmp_path):
    utc_time = AMBIGUOUS_DST_TIME.replace(tzinfo=UTC)
    utc_timestamps = {
        "tpep_pickup_datetime": utc_time,
        "tpep_dropoff_datetime": utc_time,
    }
    uppercase_row = {name.upper(): value for name, value in source_values().items()}
    rows_by_file = {
        "capitals": uppercase_row,
        "decimals": source_values(trip_distance=Decimal("1.2345"), fare_amount=12.345),
        "instants": source_values(**utc_timestamps, pulocationid=1.9),
        "nulls": source_values(dolocationid=None, fare_amount=None),
        "text_numbers": source_values(pulocationid="1", trip_distance="1.2345"),
        "text_time": source_values(tpep_pickup_datetime="2024-01-15 08:00:00"),
        "too_few": {"pulocationid": 1, "trip_distance": 1.0, **utc_timestamps},
        "wall": source_values(tpep_dropoff_datetime=AMBIGUOUS_DST_TIME),
    }
    for name, row in rows_by_file.items():
        write_trip_file(tmp_path / f"{name}.parquet", [row])
    legacy_options = {"use_deprecated_int96_timestamps": True, "store_schema": False}
    write_trip_file(
        tmp_path / "legacy.parquet", [source_values(**utc_timestamps)], **legacy_options
    )
    pd.DataFrame([source_values()]).to_parquet(tmp_path / "nanoseconds.parquet")

    files = TripFiles.scan(spark, str(tmp_path))
    report = records(intake.inspect(files, zones))
    assert {
        row["file_name"].removesuffix(".parquet"): row["missing_columns"]
        or row["rejection_counts"]
        for row in report
        if row["accepted_rows"] != 1
    } == {
        "text_time": [("UNUSABLE_VALUE", 1)],
        "too_few": "dolocationid, fare_amount",
        "wall": [("AMBIGUOUS_LOCAL_TIMESTAMP", 1)],
    }
    trips_df = files.events(zones).where("kind = 'TRIP'")
    assert set(
        collect_sorted_tuples(
            trips_df, "pickup_at", "pickup_zone_id", "distance_milli_miles"
        )
    ) == {
        (datetime(2024, 1, 15, 13, tzinfo=UTC), 1, 1235),
        (utc_time, 1, 1235),
    }


def test_inspect_returns_a_report_when_all_files_are_invalid(spark, zones, tmp_path):
    write_trip_file(tmp_path / "other.parquet", [{"trip_distance": 1.0}])
    (tmp_path / "text.parquet").write_text("not Parquet, on purpose")
    report = records(
        intake.inspect(TripFiles.scan(spark, str(tmp_path)), zones), "file_name"
    )
    assert [
        (row["total_rows"], len(row["missing_columns"].split(", "))) for row in report
    ] == [
        (None, 5),
        (None, 6),
    ]


def test_landing_writes_rows_and_a_manifest(spark, tmp_path):
    path = tmp_path / "in" / "january.parquet"
    checksum = write_trip_file(path, make_sample_trips())
    landed_df = intake.land_files(
        TripFiles.scan(spark, str(path)), str(tmp_path / "data")
    )
    assert collect_sorted_tuples(landed_df, "source_sha256", "source_row_number") == [
        (checksum, n) for n in range(100)
    ]
    entry = json.loads(
        "".join(part.read_text() for part in tmp_path.glob("data/manifest/*.json"))
    )
    assert (entry["file_name"], entry["file_sha256"]) == ("january.parquet", checksum)
    assert (entry["file_size_bytes"], entry["row_count"]) == (path.stat().st_size, 100)


def test_file_replaced_after_checksum_is_not_committed(spark, store, zones, tmp_path):
    path = tmp_path / "in" / "january.parquet"
    write_trip_file(path, make_sample_trips())
    files = TripFiles.scan(spark, str(path.parent))
    write_trip_file(path, make_sample_trips()[::-1])
    with pytest.raises(UnusableSource, match="changed after its checksum"):
        files.verify_unchanged()
    with pytest.raises(Exception, match="changed after its checksum"):
        replay.replay_files(store, files, zones)
    assert store.latest().read(TRIPS).isEmpty()


def test_rewrite_with_same_size_and_mtime_is_not_read_committed_or_published(
    spark, store, zones, tmp_path
):
    path = tmp_path / "in" / "january.parquet"
    write_trip_file(path, [source_values(fare_amount="10.00")])
    files = TripFiles.scan(spark, str(path.parent))
    original_stat = path.stat()
    write_trip_file(path, [source_values(fare_amount="99.00")])
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert path.stat().st_size == original_stat.st_size

    assert collect_sorted_tuples(files.events(zones), "fare_cents") == [(1000,)]
    with pytest.raises(UnusableSource, match="changed after its checksum"):
        replay.replay_files(store, files, zones)
    log = EventLog(spark, str(tmp_path / "log"))
    file_runs = replay.start_runs(store, files.for_catalog())
    with pytest.raises(UnusableSource, match="changed after its checksum"):
        log.publish(
            replay.join_file_runs(files.events(zones), file_runs),
            check=files.verify_unchanged,
        )
    assert store.latest().read(TRIPS).isEmpty() and log.read().isEmpty()


def test_reads_unsigned_columns_and_rejects_invalid_files_individually(
    spark, zones, tmp_path
):
    def write_parquet(name, **overrides):
        defaults = {column: [value] for column, value in source_values().items()}
        pq.write_table(pa.table({**defaults, **overrides}), tmp_path / name)

    write_parquet(
        "unsigned.parquet",
        pulocationid=pa.array([1], pa.uint16()),
        dolocationid=pa.array([2], pa.uint64()),
    )
    write_parquet("duration.parquet", trip_distance=pa.array([1], pa.duration("s")))
    (tmp_path / "empty.parquet").touch()
    # Corrupt the first page but leave the footer intact.
    valid_bytes = (tmp_path / "unsigned.parquet").read_bytes()
    (tmp_path / "torn.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:]
    )
    report = records(
        intake.inspect(TripFiles.scan(spark, str(tmp_path)), zones), "file_name"
    )
    assert [
        (row["accepted_rows"], len((row["missing_columns"] or "").split()))
        for row in report
    ] == [
        (None, 1),
        (None, 6),
        (None, 6),
        (1, 0),
    ]


def load(spark, tmp_path, text, pinned_text=None):
    path = tmp_path / "zones.csv"
    path.write_bytes(text.encode())
    pinned_checksum = hashlib.sha256((pinned_text or text).encode()).hexdigest()
    return load_zone_lookup(spark, str(path), [pinned_checksum])


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_zone_lookup_handles_quotes_line_breaks_and_header_order(
    spark, tmp_path, line_end
):
    first, second = collect_sorted_tuples(
        load(spark, tmp_path, ZONE_CSV.replace("\r\n", line_end)).zones()
    )
    assert first == (1, None, None, "Green")
    assert second[:2] == (2, "Harbor") and second[2].split() == [
        "Pier",
        '"A",',
        "Éast",
        "\\",
    ]


@pytest.mark.parametrize(
    ("text", "pinned_text", "status"),
    [
        (ZONE_CSV.replace("Green", "Greek"), ZONE_CSV, "CHECKSUM_MISMATCH"),
        (ZONE_CSV.replace("Borough", "borough"), None, "MISSING_COLUMNS"),
        (ZONE_CSV + ",1,,,\r\n", None, "INVALID_ID"),
        (ZONE_CSV + ",0,,,\r\n", None, "INVALID_ID"),
        (ZONE_CSV + ",3.5,,,\r\n", None, "INVALID_ID"),
        (ZONE_CSV.splitlines()[0], None, "EMPTY"),
    ],
)
def test_invalid_zone_lookup_raises_on_access(
    spark, tmp_path, text, pinned_text, status
):
    lookup = load(spark, tmp_path, text, pinned_text)
    assert lookup.status == status
    with pytest.raises(UnusableSource, match=status):
        lookup.zones()
