"""DuckDB reference queries for the `reading` plans."""

from tripledger.plans.shared_sql import (
    HOURLY_TOTALS_CTE,
    OUTCOME_COUNTS,
    RFC3339_PATTERN,
    cursor,
)

_DATASET_IS_COMPLETE = (
    "dataset_id IN (SELECT dataset_id FROM replay_runs WHERE state = 'COMPLETED')"
)
_VALID_RANGE = (
    "epoch_us(range_end) - epoch_us(range_start) BETWEEN 1 AND 366 * 86400000000"
)
_REQUEST_JOIN_CONDITION = """h.dataset_id = r.dataset_id AND pickup_hour_utc >= range_start
    AND pickup_hour_utc < range_end AND coalesce(h.pickup_zone_id = r.pickup_zone_id, true)"""

DATASET_SUMMARIES_SQL = f"""
WITH driven AS (
    SELECT d.dataset_id, source_size_bytes AS bytes, count(event_id) AS trips,
           count(DISTINCT pickup_zone_id) AS pickup_zones,
           coalesce(sum(distance_milli_miles), 0) / 1000 AS miles,
           coalesce(sum(fare_cents), 0) / 100 AS fare_dollars, count(fare_cents) AS trips_with_fare,
           1 + (bytes >= 1048576)::INT + (bytes >= 1073741824)::INT AS steps,
           1::HUGEINT << (10 * steps) AS unit
    FROM datasets d
    LEFT JOIN trip_events t ON t.dataset_id = d.dataset_id
         AND pickup_at >= '2024-01-01 00:00:00Z' AND pickup_at < '2024-02-01 00:00:00Z'
    GROUP BY d.dataset_id, source_size_bytes
)
SELECT * EXCLUDE (bytes, steps, unit),
       (SELECT count(*) FROM alerts a WHERE a.dataset_id = d.dataset_id) AS alert_count,
       {_DATASET_IS_COMPLETE} AS dataset_complete,
       CASE WHEN bytes < 1024 THEN bytes || ' B'
            WHEN bytes < 10 * unit
            THEN (200::HUGEINT * bytes + unit) // (2 * unit) * 0.01 || [' KB', ' MB', ' GB'][steps]
            ELSE (20::HUGEINT * bytes + unit) // (2 * unit) * 0.1 || [' KB', ' MB', ' GB'][steps]
       END AS size_label
FROM driven d
"""

HOURLY_TREND_SQL = f"""
WITH {HOURLY_TOTALS_CTE},
points AS (
    SELECT dataset_id, pickup_hour_utc, sum(trip_count)::BIGINT AS trip_count FROM hourly GROUP BY ALL
)
SELECT dataset_id, pickup_hour_utc,
       row_number() OVER (PARTITION BY dataset_id ORDER BY pickup_hour_utc) AS point_number,
       trip_count, max(trip_count) OVER (PARTITION BY dataset_id) AS peak_trip_count
FROM points
"""

HOURLY_PAGES_SQL = f"""
WITH {HOURLY_TOTALS_CTE},
asked AS (
    SELECT *, {_DATASET_IS_COMPLETE} AS is_complete,
           CASE WHEN ({_VALID_RANGE}) IS NOT TRUE OR pickup_zone_id < 1
                     OR page_limit NOT BETWEEN 1 AND 1000 THEN 'INVALID_ARGUMENT'
                WHEN dataset_id IN (SELECT dataset_id FROM datasets) THEN 'OK'
                ELSE 'NOT_FOUND' END AS status
    FROM api_requests WHERE operation = 'ZONE_HOURLY'
),
items AS (
    SELECT request_id, h.*,
           row_number() OVER (PARTITION BY request_id ORDER BY pickup_hour_utc, h.pickup_zone_id) AS n
    FROM asked r JOIN hourly h ON {_REQUEST_JOIN_CONDITION} WHERE status = 'OK'
    QUALIFY n <= coalesce(page_limit, 500)
)
SELECT request_id, coalesce(n, 0)::INTEGER AS item_number, status,
       if(status = 'OK', is_complete, NULL) AS dataset_complete, pickup_hour_utc, i.pickup_zone_id,
       trip_count, total_distance_milli_miles, total_fare_cents, fare_observed_count
FROM asked LEFT JOIN items i USING (request_id)
"""

RANGE_TOTALS_SQL = f"""
WITH {HOURLY_TOTALS_CTE},
asked AS (
    SELECT * FROM api_requests SEMI JOIN datasets USING (dataset_id)
    WHERE operation = 'ZONE_HOURLY' AND {_VALID_RANGE}
),
covered AS (SELECT request_id, h.* FROM asked r JOIN hourly h ON {_REQUEST_JOIN_CONDITION})
SELECT request_id, coalesce(sum(trip_count), 0)::BIGINT AS trip_count,
       coalesce(sum(total_distance_milli_miles), 0)::BIGINT AS total_distance_milli_miles,
       coalesce(sum(total_fare_cents), 0)::BIGINT AS total_fare_cents,
       coalesce(sum(fare_observed_count), 0)::BIGINT AS fare_observed_count,
       count(DISTINCT c.pickup_zone_id) AS pickup_zones,
       sum(total_fare_cents) / nullif(sum(fare_observed_count), 0) AS avg_fare_cents
FROM asked LEFT JOIN covered c USING (request_id) GROUP BY request_id
"""

REJECTION_PAGES_SQL = f"""
WITH opened AS (
    SELECT request_id, dataset_id, page_cursor, coalesce(page_limit, 50) AS page_size,
           if(regexp_full_match(page_cursor, '[A-Za-z0-9_-]+'),
              try(decode(from_base64(translate(page_cursor, '-_', '+/')
                                     || repeat('=', (4 - length(page_cursor) % 4) % 4)))),
              NULL) AS plain,
           split_part(plain, '|', 1) AS stamp,
           if(contains(plain, '|') AND regexp_full_match(stamp, {RFC3339_PATTERN}),
              try(stamp::TIMESTAMPTZ), NULL) AS cursor_at,
           substr(plain, length(stamp) + 2) AS cursor_key
    FROM api_requests WHERE operation = 'LIST_REJECTIONS'
),
asked AS (
    SELECT *,
           CASE WHEN page_size NOT BETWEEN 1 AND 200 THEN 'INVALID_ARGUMENT'
                WHEN (dataset_id IN (SELECT dataset_id FROM datasets)) IS NOT TRUE THEN 'NOT_FOUND'
                WHEN page_cursor <> '' AND cursor_at IS NULL THEN 'INVALID_CURSOR'
                ELSE 'OK' END AS status
    FROM opened
),
items AS (
    SELECT request_id, item_key, source_row_number, reason_code, rejected_at,
           row_number() OVER (PARTITION BY request_id ORDER BY rejected_at DESC, item_key DESC) AS n,
           if(n = page_size AND count(*) OVER (PARTITION BY request_id) > page_size,
              {cursor("rejected_at", "item_key")}, NULL) AS next_cursor
    FROM asked
    JOIN (SELECT *, event_id || ':' || validation_policy_version AS item_key FROM rejected_events)
         USING (dataset_id)
    WHERE status = 'OK' AND (cursor_at IS NULL OR (rejected_at, item_key) < (cursor_at, cursor_key))
    QUALIFY n <= page_size
)
SELECT request_id, coalesce(n, 0)::INTEGER AS item_number, status, item_key, source_row_number,
       reason_code, rejected_at, next_cursor
FROM asked LEFT JOIN items USING (request_id)
"""

RUN_COUNTERS_SQL = f"""
SELECT run_id, dataset_id, state, {OUTCOME_COUNTS}
FROM replay_runs LEFT JOIN run_event_outcomes USING (run_id) GROUP BY ALL
"""

CATALOG_PAGES_SQL = f"""
SELECT dataset_id, (n - 1) // 50 + 1 AS page_number, ((n - 1) % 50 + 1)::INTEGER AS item_number,
       {_DATASET_IS_COMPLETE} AS has_completed_run,
       (SELECT state FROM replay_runs r WHERE r.dataset_id = d.dataset_id
        ORDER BY r.created_at DESC, run_id DESC LIMIT 1) AS latest_run_state,
       if(n % 50 = 0 AND n < total, {cursor("created_at", "dataset_id")}, NULL) AS next_cursor
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, dataset_id DESC) AS n,
             count(*) OVER () AS total FROM datasets) d
"""

FIRST_RUN_PAGES_SQL = f"""
WITH listed AS (
    SELECT *, unnest(['ALL', 'DATASET', 'STATE', 'DATASET_STATE']) AS listing,
           unnest([[], [dataset_id], [state], [dataset_id, state]]) AS scope
    FROM replay_runs NATURAL JOIN ({RUN_COUNTERS_SQL})
)
SELECT listing, run_id, dataset_id, state,
       row_number() OVER (PARTITION BY listing, scope ORDER BY created_at DESC, run_id DESC)::INTEGER
           AS item_number,
       input_count, accepted_count, duplicate_count, rejected_count,
       if(item_number = 50 AND count(*) OVER (PARTITION BY listing, scope) > 50,
          {cursor("created_at", "run_id")}, NULL) AS next_cursor
FROM listed QUALIFY item_number <= 50
"""

ALERT_PAGES_SQL = """
WITH listed AS (
    SELECT *, unnest(['ALL', 'DATASET', 'RULE', 'DATASET_RULE']) AS listing,
           unnest([[], [dataset_id], [rule_id], [dataset_id, rule_id]]) AS scope
    FROM alerts
)
SELECT listing, alert_id, dataset_id, rule_id, rule_version,
       (row_number() OVER newest - 1) // 50 AS page_number,
       ((row_number() OVER newest - 1) % 50 + 1)::INTEGER AS item_number,
       count(*) OVER (PARTITION BY listing, scope) AS total_alerts
FROM listed WINDOW newest AS (PARTITION BY listing, scope ORDER BY created_at DESC, alert_id)
"""

EVENT_LINEAGE_SQL = """
WITH visits AS (
    SELECT dataset_id, event_id, count(*) AS run_count, first(run_id ORDER BY recorded_at, run_id) AS first_run_id,
           last(run_id ORDER BY recorded_at, run_id) AS last_run_id,
           last(outcome ORDER BY recorded_at, run_id) AS last_outcome
    FROM run_event_outcomes JOIN replay_runs USING (run_id) GROUP BY ALL
),
refusals AS (
    SELECT dataset_id, event_id, min(source_row_number) AS first_row,
           last(reason_code ORDER BY rejected_at, validation_policy_version) AS reason_code
    FROM rejected_events GROUP BY ALL
),
raised AS (SELECT dataset_id, event_id, count(*) AS alert_count FROM alerts GROUP BY ALL)
SELECT dataset_id, event_id, filename, coalesce(source_row_number, first_row) AS source_row_number,
       pickup_at IS NOT NULL AS has_trip, coalesce(run_count, 0) AS run_count, first_run_id, last_run_id,
       last_outcome, reason_code, coalesce(alert_count, 0) AS alert_count
FROM trip_events FULL JOIN visits USING (dataset_id, event_id) FULL JOIN refusals USING (dataset_id, event_id)
FULL JOIN raised USING (dataset_id, event_id) LEFT JOIN datasets USING (dataset_id)
"""
