import pyarrow.parquet as pq

from tests.support import collect_sorted_tuples
from tests.volumes import measure_shuffle_bytes, source_rows
from tripledger.jobs import landing
from tripledger.model import OUTCOMES, REJECTIONS, RUNS, TRIPS


def test_sweep_shuffles_rows_of_duplicate_files_once(spark, store, zones, tmp_path):
    landing_dir = tmp_path / "landing"
    rows = source_rows(spark, 6000, files=1).toArrow()
    landing_dir.mkdir()
    for name in ("a.parquet", "b.parquet"):
        pq.write_table(rows, landing_dir / name)
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: landing.sweep(store, str(landing_dir), zones)
        )
        < 70 * 12_000
    )
    report = collect_sorted_tuples(
        landing.sweep_report(store.latest()),
        "filename",
        "accepted_count",
        "duplicate_count",
    )
    assert report == [("a.parquet", 6000, 0), ("b.parquet", 0, 6000)]


def test_sweep_does_not_shuffle_rows_of_new_file(spark, store, zones, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        source_rows(spark, 40_000, files=1).toArrow(), landing_dir / "a.parquet"
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: landing.sweep(store, str(landing_dir), zones)
        )
        < 3 * 40_000
    )
    assert collect_sorted_tuples(
        landing.sweep_report(store.latest()), "accepted_count", "trip_count"
    ) == [(40_000, 40_000)]


def test_sweep_deduplicates_redelivered_rows_without_shuffling_new_file(
    spark, store, zones, tmp_path
):
    landing_dir = tmp_path / "landing"
    rows = source_rows(spark, 35, files=1).toArrow()
    landing_dir.mkdir()
    pq.write_table(rows, landing_dir / "a.parquet")
    landing.sweep(store, str(landing_dir), zones.filter("location_id <> 7"))
    pq.write_table(rows, landing_dir / "again.parquet")
    pq.write_table(
        source_rows(spark, 40_000, files=1).toArrow(), landing_dir / "new.parquet"
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: landing.sweep(store, str(landing_dir), zones)
        )
        < 3 * 40_000
    )
    snapshot = store.latest()
    count_columns = [
        "accepted_count",
        "duplicate_count",
        "rejected_count",
        "trip_count",
    ]
    assert collect_sorted_tuples(
        landing.sweep_report(snapshot), "filename", *count_columns
    ) == [
        ("a.parquet", 30, 0, 5, 35),
        ("again.parquet", 5, 30, 0, 35),
        ("new.parquet", 40_000, 0, 0, 40_000),
    ]
    assert [
        snapshot.read(table).count() for table in (TRIPS, REJECTIONS, OUTCOMES)
    ] == [40_035, 5, 40_070]
    assert collect_sorted_tuples(snapshot.read(RUNS), "state") == [("COMPLETED",)] * 3
