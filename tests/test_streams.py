"""Tests that streaming consumers produce the same tables regardless of batching, redelivery or restarts."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tests.samples import at, log_records, source_row, trip_envelope
from tests.support import assert_matches_sql, settings, collect_sorted_tuples
from tripledger.model import (
    OFFSET_SAMPLES,
    PARTITION_COLUMNS,
    QUARANTINE,
    RAW_EVENTS,
    SOURCE_TRIPS,
    TOPIC,
    TRIPS,
    ZONES,
)
from tripledger.operators import lag, log_admin
from tripledger.operators.normalize import normalize
from tripledger.plans import (
    consumers,
    consumers_sql,
    intake_sql,
    live_views_sql,
    operations_sql,
)
from tripledger.sources.event_log import EventLog, SegmentFolder
from tripledger.sources.tables import create_literal_table, read_table, read_tables
from tripledger.streaming import dedup, live_totals
from tripledger.streaming.drills import Playback, crash_consumer
from tripledger.streaming.lag_alarm import LAG_ALARMS, LagAlarmConsumer
from tripledger.streaming.resume import (
    READ_PROGRESS,
    ConsumerGroupReader,
    filter_from_offsets,
)


@pytest.fixture
def read_roughly(spark, data_dir):
    """Return a function that streams a table in three batches, redelivering the second after a crash."""

    def consume_with_crash(consumer, table, arrival_expr):
        input_df = read_table(spark, data_dir, table).withColumn(
            "arrival", expr(arrival_expr)
        )
        playback = Playback(input_df, table, "arrival", segments=3)
        consumer.drain(playback.advance())
        crash_consumer(consumer, playback.advance(), "after_commit")
        return consumer.drain(playback.finish())

    return consume_with_crash


def test_first_trips_and_provisional_totals_match_sql(store, duck, read_roughly):
    snapshot = read_roughly(
        live_totals.ProvisionalTotalsConsumer(store), RAW_EVENTS, "offset_id"
    )
    trips_df = snapshot.read(dedup.FIRST_TRIPS)
    totals_df = snapshot.read(live_totals.PROVISIONAL_TOTALS)
    assert_matches_sql(trips_df.toArrow(), duck, live_views_sql.FIRST_LOGGED_TRIPS_SQL)
    assert_matches_sql(totals_df.toArrow(), duck, live_views_sql.PROVISIONAL_TOTALS_SQL)


def test_sliding_totals_handle_out_of_order_trips(store, duck, read_roughly):
    snapshot = read_roughly(
        live_totals.SlidingTotalsConsumer(store), TRIPS, "hash(event_id)"
    )
    totals_df = snapshot.read(live_totals.SLIDING_TOTALS)
    assert_matches_sql(totals_df.toArrow(), duck, live_views_sql.SLIDING_TOTALS_SQL)


def test_source_rows_are_deduplicated_across_batches(
    spark, store, data_dir, duck, read_roughly
):
    consumer = live_totals.SourceArrivalConsumer(
        store, read_table(spark, data_dir, ZONES)
    )
    snapshot = read_roughly(consumer, SOURCE_TRIPS, "hash(_metadata.row_index)")
    totals_df = snapshot.read(live_totals.ARRIVAL_TOTALS)
    assert_matches_sql(totals_df.toArrow(), duck, intake_sql.ARRIVAL_TOTALS_SQL)
    assert_matches_sql(
        snapshot.read(QUARANTINE).toArrow(), duck, intake_sql.REJECTED_ROWS_SQL
    )


@pytest.mark.parametrize(
    "arrival",
    ["unix_seconds(observed_at) + 600 * partition_id", "hash(_metadata.row_index)"],
    ids=["slightly_late", "shuffled"],
)
def test_lag_alarms_are_independent_of_sample_arrival_order(
    store, duck, read_roughly, arrival
):
    snapshot = read_roughly(LagAlarmConsumer(store), OFFSET_SAMPLES, arrival)
    assert_matches_sql(
        snapshot.read(LAG_ALARMS).toArrow(), duck, operations_sql.LAG_ALARMS_SQL
    )


def sample(elapsed_seconds, lag_records, partition_id=0, **overrides):
    offsets = {
        "partition_id": partition_id,
        "committed_offset": 7,
        "end_offset": 7 + lag_records,
    }
    return {
        "consumer_group": "g",
        "observed_at": at(seconds=elapsed_seconds),
        "topic": TOPIC,
        **offsets,
        **overrides,
    }


def test_lag_episode_survives_restart_and_late_sample_retracts_alarm(
    spark, store, tmp_path
):
    segment_dir = SegmentFolder(spark, str(tmp_path / "samples"), OFFSET_SAMPLES)

    def ingest_and_collect_alarms(*samples):
        segment_dir.append(create_literal_table(spark, OFFSET_SAMPLES, samples))
        return collect_sorted_tuples(
            LagAlarmConsumer(store).drain(segment_dir.stream()).read(LAG_ALARMS)
        )

    assert (
        ingest_and_collect_alarms(
            sample(-30, 5000), sample(0, 5001), sample(90, 6000), sample(180, 6000)
        )
        == []
    )
    fired_at = at(seconds=181)
    assert ingest_and_collect_alarms(sample(181, 50_001)) == [
        ("g", at(), fired_at, fired_at, 4, 50_001, True, True)
    ]
    assert (
        ingest_and_collect_alarms(sample(90, 0, partition_id=1, end_offset=None)) == []
    )


def test_failed_poll_reports_null_lag_instead_of_zero(spark):
    samples = [
        *(
            sample(0, 3),
            sample(0, 3),
            sample(0, 0, partition_id=1),
            sample(0, 8, topic="other"),
        ),
        sample(1, 8, topic="other"),
        *(sample(2, 3), sample(2, -1, partition_id=1)),
    ]
    polls_df = lag.compute_poll_lag(
        create_literal_table(spark, OFFSET_SAMPLES, samples)
    )
    assert collect_sorted_tuples(
        polls_df, "status", "partition_count", "total_lag"
    ) == [
        ("BAD_OFFSETS", 2, None),
        ("NO_OFFSETS", 0, None),
        ("OK", 2, 3),
    ]


def test_lag_decreases_with_each_batch_for_both_consumers(spark, data_dir, duck):
    polls = collect_sorted_tuples(
        consumers.stream_consumer_lag(spark, data_dir),
        "consumer_group",
        "batches_read",
        "total_lag",
    )
    offset_spans_sql = "SELECT max(offset_id) - min(offset_id) + 1 FROM raw_events GROUP BY partition_id"
    for group in ("alerts-v1", "analytics-v1"):
        initial_lag, batch1_lag, batch2_lag, final_lag = (
            lag_records for name, _, lag_records in polls if name == group
        )
        assert (
            sum(span for (span,) in duck.sql(offset_spans_sql).fetchall())
            == initial_lag
            > batch1_lag
            > batch2_lag
            > final_lag
            == 0
        )


def test_backlog_split_into_batches_matches_sql(spark, data_dir, duck, tmp_path):
    max_batch_bytes = Path(data_dir, "raw_events.parquet").stat().st_size * 2 // 5
    for query, sql in (
        (
            consumers.stream_analytics_consumer,
            consumers_sql.LEDGER_TOTALS_AFTER_LOG_SQL,
        ),
        (consumers.stream_alert_consumer, consumers_sql.ALERTS_FROM_LOG_SQL),
    ):
        output_dir = tmp_path / query.__name__
        assert_matches_sql(
            query(
                spark, data_dir, output=str(output_dir), max_batch_bytes=max_batch_bytes
            ).toArrow(),
            duck,
            sql,
        )
        assert len(list(output_dir.glob("_positions/*/commits/[0-9]"))) == 3


def test_batch_limit_loses_no_records_and_consumed_segments_are_not_reread(
    spark, store, zones, tmp_path
):
    source_df = create_literal_table(
        spark, SOURCE_TRIPS, [source_row(row_number) for row_number in range(300)]
    )
    events_df = normalize(source_df, zones).selectExpr(
        "*", "'d1' AS dataset_id", "'r1' AS run_id"
    )
    log = EventLog(spark, str(tmp_path / "log"), segment_records=150)
    reader = ConsumerGroupReader(store)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        log.publish(events_df)
    reader.assign(
        log.bounds().selectExpr(
            "'g' AS consumer_group", *PARTITION_COLUMNS, "first_offset AS start_offset"
        )
    )
    cumulative_counts = [
        snapshot.read(READ_PROGRESS).groupBy().sum("records_read").first()[0]
        for snapshot in reader.batches(log, 1)
    ]
    assert (len(cumulative_counts), cumulative_counts[0], cumulative_counts[-1]) == (
        3,
        150,
        300,
    )

    # Corrupt the consumed segments so that any attempt to reread them fails.
    for segment_file in tmp_path.glob("log/segments/*/*.parquet"):
        segment_file.write_bytes(b"torn")
    log.publish(events_df.limit(6))
    assert log.bounds().groupBy().sum("end_offset").first()[0] == 306
    assert (
        reader.drain(log.stream())
        .read(READ_PROGRESS)
        .groupBy()
        .sum("records_read")
        .first()[0]
        == 306
    )


def test_second_resume_from_stored_offsets_consumes_no_records(
    spark, store, data_dir, duck, read_roughly
):
    records_df, samples_df = read_tables(spark, data_dir, RAW_EVENTS, OFFSET_SAMPLES)
    ConsumerGroupReader(store).assign(
        log_admin.get_resume_offsets(records_df, samples_df)
    )
    for reader_name in ("first", "second"):
        snapshot = read_roughly(
            ConsumerGroupReader(store, reader_name), RAW_EVENTS, "offset_id"
        )
        assert_matches_sql(
            snapshot.read(READ_PROGRESS).toArrow(),
            duck,
            operations_sql.RESUMED_READS_SQL,
        )


def test_consumer_starts_from_offsets_reset_to_timestamp(spark, store, tmp_path):
    log = EventLog(spark, str(tmp_path / "log"))
    log.append(
        create_literal_table(
            spark, RAW_EVENTS, log_records([trip_envelope(n) for n in range(4)])
        )
    )
    reset_offsets_df = log_admin.find_offsets_for_time(log.read(), lit(at(seconds=2)))
    snapshot = dedup.ExactDeduplicator(store).drain(
        filter_from_offsets(log.stream(), reset_offsets_df, "reset_offset")
    )
    assert collect_sorted_tuples(snapshot.read(dedup.FIRST_TRIPS), "offset_id") == [
        (2,),
        (3,),
    ]


def test_bounded_dedup_drops_only_duplicates_and_keeps_late_records(
    spark, store, tmp_path
):
    log = EventLog(spark, str(tmp_path / "log"))

    def ingest_and_collect_offsets(records):
        log.append(create_literal_table(spark, RAW_EVENTS, records))
        snapshot = dedup.BoundedDeduplicator(store, "1 hour").drain(log.stream())
        return [
            offset
            for (offset,) in collect_sorted_tuples(
                snapshot.read(dedup.FILTERED_TRIPS), "offset_id"
            )
        ]

    assert ingest_and_collect_offsets(log_records([trip_envelope("e")])) == [0]
    second_batch = log_records(
        [trip_envelope("e"), trip_envelope("e", RunID="r2"), trip_envelope("f")], 1
    )
    second_batch[-1]["published_at"] = at(days=-400)
    assert ingest_and_collect_offsets(second_batch) == [0, 2, 3]


def test_bounded_dedup_evicts_expired_state(spark, store, tmp_path):
    log = EventLog(spark, str(tmp_path / "log"))
    for offset, event in enumerate(["e", "moves the clock on", "e"]):
        log.append(
            create_literal_table(
                spark, RAW_EVENTS, log_records([trip_envelope(event)], offset)
            )
        )
        snapshot = dedup.BoundedDeduplicator(store, "10 milliseconds").drain(
            log.stream()
        )
        time.sleep(0.05)
    assert snapshot.read(dedup.FILTERED_TRIPS).count() == 3
