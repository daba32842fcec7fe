"""Tests for the files that plans write to `output` in addition to the DataFrames they return."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_tuples
from tripledger.model import (
    POSITION_COLUMNS,
    RAW_EVENTS,
    RULES,
    RUN_COUNTER_COLUMNS,
    RUNS,
)
from tripledger.plans import alerting, consumers, deliveries, intake, operations
from tripledger.sources.event_log import EventLog
from tripledger.sources.store import Store
from tripledger.sources.tables import read_source_rows, read_table


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_reports_are_json_with_sorted_keys(spark, data_dir, output):
    file_count = intake.inspect_source_files(spark, data_dir, str(output)).count()
    reports = [
        json.loads(line)
        for part_file in output.glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert len(reports) == file_count
    for json_object in (*reports, *(report["rejection_counts"] for report in reports)):
        assert list(json_object) == sorted(json_object)


def test_trips_and_rejections_are_written_to_separate_partitions(
    spark, data_dir, output
):
    events_df = intake.normalize_trips(spark, data_dir, str(output))
    for kind, condition in (
        ("TRIP", "reason_code IS NULL"),
        ("SOURCE_REJECTION", "reason_code IS NOT NULL"),
    ):
        written_df = spark.read.parquet(f"{output}/kind={kind}")
        assert collect_sorted_tuples(written_df, "event_id") == collect_sorted_tuples(
            events_df.filter(condition), "event_id"
        )


def test_partition_lag_is_written_in_partition_order(spark, data_dir, output):
    operations.consumer_lag(spark, data_dir, str(output))
    written_table = pq.read_table(
        output, columns=["consumer_group", "observed_at", "partition_id"]
    )
    assert written_table.num_rows > 0
    assert written_table == written_table.sort_by(
        [(name, "ascending") for name in written_table.column_names]
    )


def test_slices_keep_all_source_columns_and_are_nested_subsets(spark, data_dir, output):
    intake.write_source_samples(spark, data_dir, (3, 10), str(output))
    source_df = read_source_rows(spark, data_dir)
    small_slice_df, large_slice_df = (
        spark.read.parquet(f"{output}/slice_size={size}").select(*source_df.columns)
        for size in (3, 10)
    )
    assert (
        small_slice_df.count()
        == 3 * source_df.select("source_sha256").distinct().count()
    )
    assert (
        small_slice_df.exceptAll(large_slice_df).isEmpty()
        and large_slice_df.exceptAll(source_df).isEmpty()
    )


def test_invalid_records_are_written_separately_with_payloads(spark, data_dir, output):
    invalid_df = deliveries.validate_events(spark, data_dir, str(output)).filter(
        "fault IS NOT NULL"
    )
    expected_df = (
        read_table(spark, data_dir, RAW_EVENTS)
        .join(invalid_df, list(POSITION_COLUMNS))
        .distinct()
    )
    written_df = spark.read.parquet(f"{output}/verdict=faulty")
    assert (
        collect_sorted_tuples(written_df, *POSITION_COLUMNS, "payload")
        == collect_sorted_tuples(expected_df, *POSITION_COLUMNS, "payload")
        != []
    )


def test_retention_preserves_offsets_of_retained_records(spark, data_dir, output):
    report_df = operations.log_retention_expiry(spark, data_dir, output=str(output))
    retained_df = EventLog(spark, str(output)).read()
    assert retained_df.exceptAll(read_table(spark, data_dir, RAW_EVENTS)).isEmpty()
    partition_stats_df = retained_df.groupBy("partition_id").agg(
        {"offset_id": "min", "topic": "count"}
    )
    assert set(
        collect_sorted_tuples(
            partition_stats_df, "partition_id", "min(offset_id)", "count(topic)"
        )
    ) == set(
        collect_sorted_tuples(
            report_df, "partition_id", "first_kept_offset", "kept_records"
        )
    )


def test_rule_status_updates_persist_only_final_enabled_flags(
    spark, data_dir, duck, output
):
    updates_df = alerting.rule_set_status(spark, data_dir, str(output)).filter(
        "result = 'UPDATED'"
    )
    updates_by_request = {row.request_id: row for row in updates_df.collect()}
    before_df = read_table(spark, data_dir, RULES)
    after_df = Store(spark, str(output)).latest().read(RULES)
    expected_flags = {
        (row.rule_id, row.rule_version): row.enabled for row in before_df.collect()
    }
    for (request_id,) in duck.sql(
        "SELECT request_id FROM api_requests ORDER BY received_at, 1"
    ).fetchall():
        if update := updates_by_request.get(request_id):
            expected_flags[update.rule_id, update.rule_version] = update.enabled_after
    assert {
        (row.rule_id, row.rule_version): row.enabled for row in after_df.collect()
    } == expected_flags
    assert collect_sorted_tuples(after_df.drop("enabled")) == collect_sorted_tuples(
        before_df.drop("enabled")
    )


def test_drain_finalizes_counters_only_for_completed_runs(spark, data_dir, output):
    completed_df = consumers.stream_drain_and_complete_runs(
        spark, data_dir, str(output)
    ).filter("state = 'COMPLETED'")
    finalized_df = (
        Store(spark, str(output)).latest().read(RUNS).filter("input_count IS NOT NULL")
    )
    assert (
        collect_sorted_tuples(finalized_df, "run_id", *RUN_COUNTER_COLUMNS)
        == collect_sorted_tuples(completed_df, "run_id", *RUN_COUNTER_COLUMNS)
        != []
    )
    assert finalized_df.filter("finished_at IS NULL").isEmpty()
