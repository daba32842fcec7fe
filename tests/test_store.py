import pytest

from tests.samples import at, run, trip
from tests.support import collect_sorted_tuples
from tripledger.errors import Conflict, NotFound
from tripledger.jobs import totals
from tripledger.model import HOURLY_TOTALS, RUNS, TOTALS_COLUMNS, TRIPS
from tripledger.sources import store as store_module
from tripledger.sources.store import Store
from tripledger.sources.tables import create_literal_table, read_table


def test_failed_commit_exposes_no_partial_writes(spark, store):
    trips_df = create_literal_table(spark, TRIPS, [trip("e")])
    failing_df = create_literal_table(spark, RUNS, [run()]).filter(
        "raise_error('disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        store.latest().commit({TRIPS: trips_df, RUNS: failing_df})
    assert store.latest().version == 0
    assert store.latest().read(TRIPS).isEmpty()


def test_commit_upserts_rows_and_keeps_older_versions_readable(spark, store):
    first_snapshot = store.latest().commit(
        {RUNS: create_literal_table(spark, RUNS, [run("r1"), run("r2")])}
    )
    first_snapshot.commit(
        {RUNS: create_literal_table(spark, RUNS, [run("r1", "FAILED")])}
    )
    reopened_store = Store(spark, store.folder.root)
    assert collect_sorted_tuples(
        reopened_store.latest().read(RUNS), "run_id", "state"
    ) == [("r1", "FAILED"), ("r2", "RUNNING")]
    assert collect_sorted_tuples(
        reopened_store.latest().read(RUNS, since=first_snapshot), "run_id"
    ) == [("r1",)]
    assert (
        collect_sorted_tuples(reopened_store.at(1).read(RUNS), "state")
        == [("RUNNING",)] * 2
    )
    with pytest.raises(NotFound):
        reopened_store.at(3)


def test_commit_on_stale_snapshot_raises_conflict(spark, store):
    base_snapshot = store.latest()
    changes = {TRIPS: create_literal_table(spark, TRIPS, [trip("e")])}
    base_snapshot.commit(changes)
    with pytest.raises(Conflict):
        base_snapshot.commit(changes)
    assert store.latest().read(TRIPS).count() == 1


def test_append_to_adopted_table_leaves_source_export_unchanged(spark, store, data_dir):
    exported_count = read_table(spark, data_dir, TRIPS).count()
    snapshot = store.adopt(data_dir, TRIPS).commit(
        {TRIPS: create_literal_table(spark, TRIPS, [trip("e")])}
    )
    assert snapshot.read(TRIPS).count() == exported_count + 1
    assert read_table(spark, data_dir, TRIPS).count() == exported_count
    with pytest.raises(Conflict):
        store.adopt(data_dir, TRIPS)


def test_compaction_merges_small_folders_and_skips_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    snapshot = store.latest().commit(
        {TRIPS: create_literal_table(spark, TRIPS, list(map(trip, range(5000))))}
    )
    [large_folder] = snapshot.folders[TRIPS.name]
    for step in range(6):
        previous_snapshot = snapshot
        snapshot = previous_snapshot.commit(
            {
                TRIPS: create_literal_table(spark, TRIPS, [trip(f"late {step}")]),
                RUNS: create_literal_table(
                    spark, RUNS, [run(f"r{step % 2}", finished_at=at(hours=step))]
                ),
            }
        )
        assert max(map(len, snapshot.folders.values())) <= 3
        assert snapshot.read(TRIPS, since=previous_snapshot).count() == 1
    assert large_folder in snapshot.folders[TRIPS.name]
    assert snapshot.read(TRIPS).count() == 5006
    assert collect_sorted_tuples(snapshot.read(RUNS), "finished_at") == [
        (at(hours=4),),
        (at(hours=5),),
    ]


def test_incremental_merge_is_idempotent_and_rejects_sequence_gaps(spark, store):
    trips_df = create_literal_table(
        spark, TRIPS, [trip("a"), trip("b", fare_cents=None)]
    )
    for sequence_number in (1, 1, 2, 1):
        totals.merge_increment(store, sequence_number, trips_df)
    assert collect_sorted_tuples(
        store.latest().read(HOURLY_TOTALS), *TOTALS_COLUMNS
    ) == [(4, 10_000, 2468, 2)]
    with pytest.raises(Conflict):
        totals.merge_increment(store, 4, trips_df)


def test_counter_overflow_fails_merge_and_leaves_totals_unchanged(spark, store):
    max_distance_df = create_literal_table(
        spark, TRIPS, [trip("a", distance_milli_miles=2**63 - 1)]
    )
    totals.merge_increment(store, 1, max_distance_df)
    increment_df = create_literal_table(
        spark, TRIPS, [trip("b"), trip("c", pickup_zone_id=11)]
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        totals.merge_increment(store, 2, increment_df)
    assert collect_sorted_tuples(
        store.latest().read(HOURLY_TOTALS), *TOTALS_COLUMNS
    ) == [(1, 2**63 - 1, 1234, 1)]


def test_rebuild_overwrites_incorrect_totals(spark, store):
    totals.merge_increment(
        store, 1, create_literal_table(spark, TRIPS, [trip("stray", pickup_zone_id=99)])
    )
    store.latest().commit(
        {TRIPS: create_literal_table(spark, TRIPS, [trip("a", fare_cents=-5)])}
    )
    rebuilt_df = totals.rebuild_totals(store).read(HOURLY_TOTALS)
    assert collect_sorted_tuples(rebuilt_df) == [("d1", 10, at(), 1, 2500, -5, 1)]
