"""DuckDB reference queries for the `operations` plans."""

_POLLS_CTES = """samples AS (
    SELECT DISTINCT *, end_offset - committed_offset AS lag FROM offset_samples
),
on_topic AS (
    SELECT consumer_group, observed_at, count(*) AS n, bool_and((lag >= 0) IS TRUE) AS available,
           sum(lag)::BIGINT AS total, max(lag) AS largest,
           first(partition_id ORDER BY lag DESC, partition_id) AS worst
    FROM samples WHERE topic = 'raw-events.v1' GROUP BY ALL
),
polls AS (
    SELECT consumer_group, observed_at,
           CASE WHEN available THEN 'OK' WHEN n > 0 THEN 'BAD_OFFSETS' ELSE 'NO_OFFSETS' END AS status,
           coalesce(n, 0) AS partition_count, if(available, total, NULL) AS total_lag,
           if(available, largest, NULL) AS max_lag, if(available, worst, NULL) AS worst_partition_id
    FROM (SELECT DISTINCT consumer_group, observed_at FROM samples) NATURAL LEFT JOIN on_topic
)"""

_RECORDS_CTE = """records AS (
    SELECT DISTINCT topic, partition_id, offset_id, published_at,
           coalesce(octet_length(payload), 0) AS size
    FROM raw_events
)"""

_GROUP_RECORDS_CTES = f"""{_RECORDS_CTE},
commits AS (
    SELECT consumer_group, topic, partition_id,
           arg_max(committed_offset, observed_at) AS committed_offset
    FROM offset_samples WHERE committed_offset IS NOT NULL GROUP BY ALL
),
group_records AS (
    SELECT * FROM (SELECT * FROM records, (SELECT DISTINCT consumer_group FROM offset_samples))
    NATURAL LEFT JOIN commits
)"""

POLL_LAG_SQL = f"WITH {_POLLS_CTES} SELECT * FROM polls"

PARTITION_LAG_SQL = f"""
WITH {_POLLS_CTES}
SELECT consumer_group, observed_at, topic, partition_id, committed_offset, end_offset, lag
FROM samples NATURAL JOIN polls WHERE status = 'OK' AND topic = 'raw-events.v1'
"""

DRAIN_RATES_SQL = f"""
WITH {_POLLS_CTES}
SELECT consumer_group, observed_at, total_lag,
       (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER earlier)) / 1e6 AS elapsed_seconds,
       (lag(total_lag) OVER earlier - total_lag) / elapsed_seconds AS drain_per_second,
       CASE WHEN total_lag = 0 THEN 0
            WHEN drain_per_second > 0 THEN total_lag / drain_per_second END AS seconds_to_drain
FROM polls WHERE status = 'OK'
WINDOW earlier AS (PARTITION BY consumer_group ORDER BY observed_at)
QUALIFY elapsed_seconds IS NOT NULL
"""

LAG_ALARMS_SQL = f"""
WITH {_POLLS_CTES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY consumer_group ORDER BY observed_at DESC) AS age
    FROM polls
),
islands AS (
    SELECT *, age + row_number() OVER (PARTITION BY consumer_group ORDER BY observed_at) AS island
    FROM placed WHERE total_lag > 5000
)
SELECT consumer_group, first_poll_at, max(observed_at) AS last_poll_at,
       min(observed_at) FILTER (observed_at > first_poll_at + INTERVAL 180 SECOND) AS fired_at,
       count(*) AS polls, max(total_lag) AS peak_lag, peak_lag > 50000 AS is_critical,
       min(age) = 1 AS is_open
FROM (SELECT *, min(observed_at) OVER (PARTITION BY consumer_group, island) AS first_poll_at
      FROM islands)
GROUP BY consumer_group, first_poll_at HAVING fired_at IS NOT NULL
"""

RESUMED_READS_SQL = f"""
WITH {_GROUP_RECORDS_CTES},
started AS (
    SELECT *, coalesce(committed_offset, min(offset_id) OVER (PARTITION BY topic, partition_id))
              AS start_offset
    FROM group_records
)
SELECT consumer_group, topic, partition_id, start_offset,
       count(*) FILTER (offset_id >= start_offset) AS records_read,
       sum(if(offset_id >= start_offset, size, 0))::BIGINT AS payload_bytes,
       greatest(max(offset_id) + 1, start_offset) AS next_offset
FROM started GROUP BY consumer_group, topic, partition_id, start_offset
"""

RESET_OFFSETS_SQL = f"""
WITH {_RECORDS_CTE},
placed AS (
    SELECT *, published_at >= '2025-03-06 00:00:00Z' AS is_recent,
           bool_or(is_recent) OVER (PARTITION BY topic, partition_id ORDER BY offset_id) AS is_read
    FROM records
)
SELECT topic, partition_id,
       coalesce(min(offset_id) FILTER (is_read), max(offset_id) + 1) AS reset_offset,
       count(*) FILTER (is_read) AS records_to_read, count(*) FILTER (NOT is_read) AS records_skipped,
       count(*) FILTER (is_read AND NOT is_recent) AS earlier_stamped
FROM placed GROUP BY ALL
"""

RETENTION_LOSSES_SQL = f"""
WITH {_GROUP_RECORDS_CTES},
placed AS (
    SELECT *, bool_or(published_at >= (SELECT max(published_at) - INTERVAL 168 HOUR FROM records))
              OVER (PARTITION BY topic, partition_id ORDER BY offset_id) AS is_kept
    FROM group_records
)
SELECT consumer_group, topic, partition_id,
       coalesce(min(offset_id) FILTER (is_kept), max(offset_id) + 1) AS first_kept_offset,
       count(*) FILTER (NOT is_kept) AS expired_records, count(*) FILTER (is_kept) AS kept_records,
       committed_offset,
       count(*) FILTER (NOT is_kept AND coalesce(offset_id >= committed_offset, true)) AS lost_records
FROM placed GROUP BY ALL
"""

REDELIVERY_PROFILE_SQL = """
WITH placed AS (
    SELECT *, max(epoch_us(published_at)) OVER (PARTITION BY topic, partition_id ORDER BY offset_id)
                  - epoch_us(published_at) AS lateness,
           row_number() OVER (PARTITION BY topic, partition_id, payload ORDER BY offset_id) AS nth
    FROM (SELECT *, count(*) AS times FROM raw_events GROUP BY ALL)
)
SELECT topic, partition_id, sum(times)::BIGINT AS deliveries, count(*) AS records,
       count(payload) FILTER (nth > 1) AS republished,
       count(*) FILTER (lateness > 0) AS late_records, max(lateness) AS max_lateness_micros,
       max(offset_id) - min(offset_id) + 1 - count(*) AS missing_offsets
FROM placed GROUP BY ALL
"""

# The exact counts that `approx_distinct_events` estimates.
EXACT_DISTINCT_KEYS_SQL = """
WITH dated AS (
    SELECT timezone('UTC', published_at)::DATE AS published_date, message_key FROM raw_events
)
SELECT published_date, count(*) AS deliveries, count(DISTINCT message_key) AS distinct_events,
       (SELECT count(DISTINCT message_key) FROM dated WHERE published_date <= d.published_date)
           AS cumulative_distinct_events
FROM dated d GROUP BY published_date
"""

LATENCY_SUMMARY_SQL = """
WITH timed AS (
    SELECT operation,
           list(duration_seconds * 1000 ORDER BY duration_seconds)
               FILTER (isfinite(duration_seconds)) AS ms
    FROM api_requests GROUP BY operation
)
SELECT operation, coalesce(len(ms), 0) AS timed_calls,
       coalesce(round_even(ms[len(ms) * 50 // 100 + 1], 2), 0) AS p50_ms,
       coalesce(round_even(ms[len(ms) * 95 // 100 + 1], 2), 0) AS p95_ms,
       coalesce(round_even(ms[len(ms) * 99 // 100 + 1], 2), 0) AS p99_ms,
       coalesce(round_even(ms[1], 2), 0) AS min_ms, coalesce(round_even(ms[-1], 2), 0) AS max_ms,
       coalesce(round_even(list_avg(ms), 2), 0) AS avg_ms
FROM timed
"""

RELEASE_GATE_SQL = """
WITH timed AS (SELECT * FROM api_requests WHERE isfinite(duration_seconds)),
batches AS (
    SELECT *, epoch_us(received_at) - min(epoch_us(received_at)) OVER (PARTITION BY run_id) AS sent
    FROM timed WHERE operation = 'INGEST_BATCH' AND run_id IS NOT NULL
),
runs AS (
    SELECT run_id, min(dataset_id) AS dataset_id, coalesce(sum(record_count), 0)::BIGINT AS records,
           max(sent / 1e6 + duration_seconds) AS elapsed_seconds,
           list_sort(list(duration_seconds))[count(*) * 95 // 100 + 1] * 1000 AS ack_p95_ms
    FROM batches GROUP BY run_id
),
reads AS (
    SELECT dataset_id, list_sort(list(duration_seconds))[count(*) * 95 // 100 + 1] * 1000 AS p95
    FROM timed WHERE operation = 'ZONE_HOURLY' GROUP BY dataset_id
)
SELECT run_id, records, elapsed_seconds,
       if(elapsed_seconds > 0, records / elapsed_seconds, 0) AS events_per_second,
       ack_p95_ms, coalesce(p95, 0) AS query_p95_ms,
       events_per_second >= 1000 AND ack_p95_ms < 250 AND query_p95_ms < 300 AS passed
FROM runs LEFT JOIN reads USING (dataset_id)
"""
