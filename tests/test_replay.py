import pytest
from pyspark import TaskContext

from tests.samples import at, dataset, make_sample_trips, run, source_row
from tests.support import assert_matches_sql, collect_sorted_tuples
from tripledger.errors import Conflict, InvalidArgument
from tripledger.jobs import replay, totals
from tripledger.model import (
    DATASETS,
    OUTCOMES,
    RUN_COUNTER_COLUMNS,
    RUNS,
    SOURCE_TRIPS,
    TOTALS_COLUMNS,
    TRIPS,
)
from tripledger.operators import normalize
from tripledger.plans import replays, replays_sql
from tripledger.sources.event_log import EventLog
from tripledger.sources.tables import create_literal_table

EXPECTED_TOTALS = (90, 225_000, 137_250, 90)


@pytest.fixture
def source(spark):
    rows = [
        source_row(row_number, **overrides)
        for row_number, overrides in enumerate(make_sample_trips())
    ]
    return create_literal_table(spark, SOURCE_TRIPS, rows)


def test_interrupted_run_stays_open_and_completes_on_next_replay(store, source, zones):
    file_runs = replay.start_runs(store, replay.describe_source_files(source))
    partial_events_df = normalize.normalize(
        source.filter("source_row_number < 30"), zones
    )
    replay.commit_events(store, partial_events_df, file_runs)
    assert collect_sorted_tuples(
        replay.complete_runs(store, file_runs).read(RUNS), "state"
    ) == [("RUNNING",)]

    report_df = replay.run_report(replay.replay_rows(store, source, zones))
    assert collect_sorted_tuples(
        report_df, "state", *RUN_COUNTER_COLUMNS, *TOTALS_COLUMNS
    ) == [("COMPLETED", 100, 90, 0, 10, *EXPECTED_TOTALS)]


def test_commit_skips_events_for_cancelled_run(store, source, zones):
    file_runs = replay.start_runs(store, replay.describe_source_files(source))
    replay.cancel_runs(store, file_runs)
    assert (
        replay.commit_events(store, normalize.normalize(source, zones), file_runs)
        .read(OUTCOMES)
        .isEmpty()
    )


def test_failed_task_attempts_commit_no_rows(spark, store, source, zones):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, on purpose")

    file_runs = replay.start_runs(store, replay.describe_source_files(source))
    events_df = normalize.normalize(source, zones)
    replay.commit_events(
        store,
        events_df.mapInArrow(fail_on_first_attempt, events_df.schema),
        file_runs,
        order=(),
    )
    report_df = replay.run_report(replay.complete_runs(store, file_runs))
    assert collect_sorted_tuples(
        report_df, "state", *RUN_COUNTER_COLUMNS, *TOTALS_COLUMNS
    ) == [("COMPLETED", 100, 90, 0, 10, *EXPECTED_TOTALS)]


def test_replay_by_run_id_processes_only_that_run_and_rejects_closed_runs(
    spark, store, source, zones
):
    runs = [run("early"), run("late", created_at=at(hours=1)), run("over", "CANCELLED")]
    store.latest().commit(
        {
            DATASETS: create_literal_table(spark, DATASETS, [dataset()]),
            RUNS: create_literal_table(spark, RUNS, runs),
        }
    )
    events_df = normalize.normalize(source, zones)
    expected_late_run = ("late", "d1", 100, 90, 0, 10)
    assert collect_sorted_tuples(
        replay.replay_open_runs(store, events_df, "d1", "late")
    ) == [expected_late_run]
    assert collect_sorted_tuples(replay.replay_open_runs(store, events_df)) == [
        ("early", "d1", 100, 0, 90, 10),
        expected_late_run,
    ]
    with pytest.raises(Conflict):
        replay.replay_open_runs(store, events_df, "d1", "over")


def test_report_fails_when_totals_do_not_match_outcomes(store, source, zones):
    snapshot = replay.replay_rows(store, source, zones)
    double_counted_snapshot = totals.merge_increment(store, 1, snapshot.read(TRIPS))
    with pytest.raises(Exception, match="hourly trips differ"):
        replay.run_report(double_counted_snapshot).collect()


def test_event_log_rejects_blank_topic(spark, tmp_path):
    with pytest.raises(InvalidArgument):
        EventLog(spark, str(tmp_path), topic=" ")


def test_published_envelopes_match_sql(spark, data_dir, duck):
    published_table = replays.replay_publish_to_log(spark, data_dir).toArrow()
    position_columns = ["partition_id", "offset_id"]
    assert_matches_sql(
        published_table.drop_columns(position_columns),
        duck,
        replays_sql.PUBLISHED_ENVELOPES_SQL,
    )
    assert (
        published_table.group_by(position_columns).aggregate([]).num_rows
        == published_table.num_rows
    )
