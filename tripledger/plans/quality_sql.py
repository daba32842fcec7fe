"""DuckDB reference queries for the `quality` plans."""

from tripledger.plans.deliveries_sql import DECODED_LOG_CTES
from tripledger.plans.shared_sql import SHA256_PATTERN, HOURLY_TOTALS_CTE

_RIDE_COLUMNS = "pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id, distance_milli_miles, fare_cents"
_BAD_EVENT_ID = f"NOT regexp_full_match(event_id, {SHA256_PATTERN})"

_CONSTRAINT_CHECKS = (
    ("datasets", "digest", f"NOT regexp_full_match(source_sha256, {SHA256_PATTERN})"),
    ("datasets", "domain", "status NOT IN ('REGISTERED', 'UNSUPPORTED')"),
    ("datasets", "range", "source_size_bytes < 0"),
    ("replay_runs", "domain", "state !~ 'CREATED|RUNNING|COMPLETED|FAILED|CANCELLED'"),
    ("replay_runs", "time_order", "finished_at < coalesce(started_at, 'infinity')"),
    ("trip_events", "digest", _BAD_EVENT_ID),
    (
        "trip_events",
        "range",
        """least(source_row_number, distance_milli_miles) < 0
           OR least(pickup_zone_id, dropoff_zone_id) < 1""",
    ),
    ("trip_events", "time_order", "dropoff_at < pickup_at"),
    ("rejected_events", "digest", _BAD_EVENT_ID),
    ("rejected_events", "range", "source_row_number < 0"),
    ("run_event_outcomes", "digest", _BAD_EVENT_ID),
    (
        "run_event_outcomes",
        "domain",
        "outcome NOT IN ('ACCEPTED', 'DUPLICATE', 'REJECTED')",
    ),
    (
        "run_event_outcomes",
        "reason",
        "reason_code IS NOT NULL AND outcome <> 'REJECTED'",
    ),
    (
        "hourly_zone_stats",
        "range",
        "pickup_zone_id < 1 OR total_distance_milli_miles < 0",
    ),
)
CONSTRAINT_VIOLATIONS_SQL = (
    f"WITH {HOURLY_TOTALS_CTE}, hourly_zone_stats AS (FROM hourly)"
    + " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS checked_rows,
               count(*) FILTER ({condition}) AS violations FROM {table}"""
        for table, check, condition in _CONSTRAINT_CHECKS
    )
)

_UNIQUE_KEYS = (
    ("source_trips", "source_sha256,source_row_number"),
    ("raw_events", "topic,partition_id,offset_id"),
    ("datasets", "dataset_id"),
    ("datasets", "source_type,source_sha256"),
    ("replay_runs", "run_id"),
    ("trip_events", "dataset_id,event_id"),
    ("trip_events", "dataset_id,source_row_number"),
    ("rejected_events", "dataset_id,event_id,validation_policy_version"),
    ("run_event_outcomes", "run_id,event_id"),
    ("alert_rules", "rule_id,rule_version"),
    ("alerts", "alert_id"),
)
DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS total_rows,
               count(*) FILTER (n = 1) AS distinct_keys, count(*) FILTER (n = 2) AS repeated_keys,
               coalesce(max(n), 0) AS max_rows_per_key
        FROM (SELECT row_number() OVER (PARTITION BY {key}) AS n FROM {table})"""
    for table, key in _UNIQUE_KEYS
)

_FOREIGN_KEYS = (
    ("replay_runs", "datasets", "dataset_id"),
    ("trip_events", "datasets", "dataset_id"),
    ("rejected_events", "datasets", "dataset_id"),
    ("run_event_outcomes", "replay_runs", "run_id"),
    ("alerts", "alert_rules", "rule_id, rule_version"),
    ("alerts", "trip_events", "dataset_id, event_id"),
)
ORPHAN_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table,
               (SELECT count(*) FROM {child}) AS child_rows, count(*) AS orphan_rows,
               count(DISTINCT ({key})) AS missing_keys
        FROM {child} ANTI JOIN {parent} USING ({key})"""
    for child, parent, key in _FOREIGN_KEYS
)

ID_MISMATCHES_SQL = """
WITH derived AS (
    SELECT table_name, dataset_id, event_id AS stored_id, policy,
           if(regexp_full_match(source_sha256, '[0-9a-fA-F]{64}') AND source_row_number >= 0,
              sha256('nyc-yellow:v1:' || lower(source_sha256) || ':' || source_row_number),
              NULL) AS expected_id
    FROM (SELECT 'trip_events' AS table_name, '' AS policy, * FROM trip_events
          UNION ALL BY NAME
          SELECT 'rejected_events' AS table_name, validation_policy_version AS policy, *
          FROM rejected_events)
    LEFT JOIN datasets USING (dataset_id)
    UNION ALL
    SELECT 'alerts', dataset_id, alert_id, '', sha256(event_id || '|' || rule_id || '|' || rule_version)
    FROM alerts
)
SELECT *, if(expected_id IS NULL, 'UNDERIVABLE', 'MISMATCH') AS problem
FROM derived WHERE expected_id IS DISTINCT FROM stored_id
"""

LEDGER_CONSISTENCY_SQL = """
WITH outcomes AS (
    SELECT dataset_id, event_id, outcome FROM run_event_outcomes JOIN replay_runs USING (run_id)
),
counted AS (
    SELECT dataset_id,
           (SELECT count(*) FROM trip_events WHERE dataset_id = d.dataset_id) AS trips,
           (SELECT count(*) FROM outcomes
            WHERE dataset_id = d.dataset_id AND outcome = 'ACCEPTED') AS accepted_outcomes,
           (SELECT count(*) FROM trip_events
            ANTI JOIN (FROM outcomes WHERE outcome = 'ACCEPTED') USING (dataset_id, event_id)
            WHERE dataset_id = d.dataset_id) AS trips_without_outcome,
           (SELECT count(*) FROM outcomes ANTI JOIN trip_events USING (dataset_id, event_id)
            WHERE dataset_id = d.dataset_id AND outcome IN ('ACCEPTED', 'DUPLICATE')
           ) AS outcomes_without_trip,
           (SELECT count(*) FROM rejected_events
            ANTI JOIN (FROM outcomes WHERE outcome = 'REJECTED') USING (dataset_id, event_id)
            WHERE dataset_id = d.dataset_id) AS rejections_without_outcome,
           (SELECT count(*) FROM outcomes ANTI JOIN rejected_events USING (dataset_id, event_id)
            WHERE dataset_id = d.dataset_id AND outcome = 'REJECTED') AS outcomes_without_rejection
    FROM datasets d
)
SELECT *, trips = accepted_outcomes
          AND greatest(trips_without_outcome, outcomes_without_trip, rejections_without_outcome,
                       outcomes_without_rejection) = 0 AS passed
FROM counted
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(l.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in f"source_row_number, {_RIDE_COLUMNS}".split(", ")
)
TRIP_DIFFERENCES_SQL = f"""
WITH {DECODED_LOG_CTES}
SELECT dataset_id, event_id,
       CASE WHEN t.pickup_at IS NULL THEN 'ONLY_LOG'
            WHEN l.pickup_at IS NULL THEN 'ONLY_LEDGER' ELSE 'CHANGED' END AS difference,
       if(difference = 'CHANGED', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM first_trips l
FULL JOIN (FROM trip_events SEMI JOIN first_trips USING (dataset_id)) t USING (dataset_id, event_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

MISSING_RANGES_SQL = """
SELECT dataset_id, lag(n, 1, -1) OVER (PARTITION BY dataset_id ORDER BY n) + 1 AS first_missing_row,
       n - 1 AS last_missing_row, n - first_missing_row AS missing_rows
FROM (SELECT dataset_id, source_row_number AS n FROM trip_events
      UNION SELECT dataset_id, source_row_number FROM rejected_events)
WHERE n >= 0 QUALIFY missing_rows > 0
"""

OUTCOME_CHANGES_SQL = """
WITH pairs AS (
    SELECT run_id, dataset_id,
           lag(run_id) OVER (PARTITION BY dataset_id ORDER BY created_at, run_id) AS previous_run_id
    FROM replay_runs SEMI JOIN run_event_outcomes USING (run_id) QUALIFY previous_run_id IS NOT NULL
),
events AS (
    SELECT p.*, event_id FROM pairs p JOIN run_event_outcomes o ON o.run_id = p.run_id
    UNION SELECT p.*, event_id FROM pairs p JOIN run_event_outcomes o ON o.run_id = previous_run_id
)
SELECT e.run_id, coalesce(a.outcome, 'ABSENT') AS previous_outcome,
       coalesce(b.outcome, 'ABSENT') AS outcome, dataset_id, previous_run_id, count(*) AS event_count
FROM events e
LEFT JOIN run_event_outcomes a ON a.run_id = previous_run_id AND a.event_id = e.event_id
LEFT JOIN run_event_outcomes b ON b.run_id = e.run_id AND b.event_id = e.event_id
GROUP BY ALL
"""

REJECTION_REASONS_SQL = """
WITH events AS (
    SELECT dataset_id, count(*) AS n
    FROM (SELECT dataset_id, event_id FROM trip_events
          UNION SELECT dataset_id, event_id FROM rejected_events) GROUP BY ALL
)
SELECT dataset_id, validation_policy_version, reason_code, count(*) AS rejections,
       min(r.source_row_number) AS first_row_number, count(pickup_at) AS also_accepted,
       count(*) / max(n) AS share_of_events
FROM rejected_events r LEFT JOIN trip_events USING (dataset_id, event_id) JOIN events USING (dataset_id)
GROUP BY ALL
"""

DUPLICATE_RIDES_SQL = f"""
SELECT dataset_id, event_id, first_value(dataset_id) OVER oldest AS original_dataset_id,
       first_value(event_id) OVER oldest AS original_event_id,
       count(DISTINCT dataset_id) OVER (PARTITION BY {_RIDE_COLUMNS}) AS dataset_count
FROM trip_events
WINDOW oldest AS (PARTITION BY {_RIDE_COLUMNS} ORDER BY ingested_at, dataset_id, event_id)
QUALIFY dataset_id <> original_dataset_id
"""

DATASET_GROUPS_SQL = f"""
WITH RECURSIVE rides AS (
    SELECT dataset_id, dense_rank() OVER (ORDER BY {_RIDE_COLUMNS}) AS ride FROM trip_events
),
links AS MATERIALIZED (
    SELECT DISTINCT a.dataset_id AS here, b.dataset_id AS there FROM rides a JOIN rides b USING (ride)
),
reach(dataset_id, other) AS (
    SELECT here, there FROM links
    UNION SELECT dataset_id, there FROM reach JOIN links ON here = other
),
members AS (SELECT dataset_id, min(other) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT dataset_id) AS group_datasets, count(*) AS group_trips,
           count(DISTINCT ride) AS group_rides
    FROM members JOIN rides USING (dataset_id) GROUP BY ALL
)
SELECT dataset_id, sizes.* FROM members JOIN sizes USING (group_id)
"""
