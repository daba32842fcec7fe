"""DuckDB reference queries for the `recovery` plans."""

from tripledger.plans.deliveries_sql import RESOLVED_LOG_CTES
from tripledger.plans.shared_sql import (
    ALERT_COLUMNS,
    RULE_MATCH_CONDITION,
    HOURLY_TOTALS_CTE,
    LOG_ORDER,
    PICKUP_HOUR,
    RULE_VERSIONS_CTE,
    TRIP_TOTALS,
)

HOURLY_TOTALS_SQL = f"WITH {HOURLY_TOTALS_CTE} SELECT * FROM hourly"

MERGED_INCREMENTS_SQL = f"""
WITH increments AS (
    SELECT CASE WHEN event_id < '5' THEN 1 WHEN event_id < 'a' THEN 2 ELSE 3 END AS increment_number,
           dataset_id, pickup_zone_id, {PICKUP_HOUR} AS pickup_hour_utc, {TRIP_TOTALS}
    FROM trip_events GROUP BY ALL
)
SELECT increment_number, dataset_id, pickup_zone_id, pickup_hour_utc,
       if(row_number() OVER so_far = 1, 'INSERT', 'UPDATE') AS merge_action,
       (sum(trip_count) OVER so_far)::BIGINT AS trip_count,
       (sum(total_distance_milli_miles) OVER so_far)::BIGINT AS total_distance_milli_miles,
       (sum(total_fare_cents) OVER so_far)::BIGINT AS total_fare_cents,
       (sum(fare_observed_count) OVER so_far)::BIGINT AS fare_observed_count
FROM increments
WINDOW so_far AS (PARTITION BY dataset_id, pickup_zone_id, pickup_hour_utc ORDER BY increment_number)
"""

_RESTORE_POINT = "TIMESTAMPTZ '2025-02-15 00:00:00Z'"

RESTORED_DATASETS_SQL = f"""
WITH runs AS (SELECT * FROM replay_runs WHERE created_at <= {_RESTORE_POINT}),
kept AS (SELECT * FROM trip_events WHERE ingested_at <= {_RESTORE_POINT})
SELECT dataset_id,
       (SELECT count(*) FROM runs WHERE dataset_id = d.dataset_id) AS runs,
       (SELECT count(*) FROM kept WHERE dataset_id = d.dataset_id) AS trips,
       (SELECT count(*) FROM rejected_events
        WHERE dataset_id = d.dataset_id AND rejected_at <= {_RESTORE_POINT}) AS rejections,
       (SELECT count(*) FROM runs JOIN run_event_outcomes USING (run_id)
        WHERE dataset_id = d.dataset_id AND recorded_at <= {_RESTORE_POINT}) AS outcomes,
       (SELECT count(*) FROM alerts
        WHERE dataset_id = d.dataset_id AND created_at <= {_RESTORE_POINT}) AS alert_count,
       (SELECT count(DISTINCT (pickup_zone_id, {PICKUP_HOUR})) FROM kept
        WHERE dataset_id = d.dataset_id) AS hourly_rows,
       (SELECT coalesce(sum(fare_cents), 0)::BIGINT FROM kept
        WHERE dataset_id = d.dataset_id) AS total_fare_cents,
       (SELECT count(*) FROM trip_events
        WHERE dataset_id = d.dataset_id AND ingested_at > {_RESTORE_POINT}) AS trips_to_replay
FROM datasets d WHERE created_at <= {_RESTORE_POINT}
"""

# Per-table row counts and control totals after both consumers process `raw_events`, which may be a subset of `whole_log`.
_CONSUMED_TABLES = f"""
WITH {RESOLVED_LOG_CTES}, {RULE_VERSIONS_CTE},
trips AS (FROM trip_events UNION ALL BY NAME FROM claims WHERE outcome = 'ACCEPTED'),
raised AS (SELECT {ALERT_COLUMNS} FROM evaluated JOIN versions v ON enabled AND {RULE_MATCH_CONDITION}),
lags AS (
    SELECT (SELECT max(offset_id) FROM whole_log w WHERE w.topic = r.topic AND w.partition_id = r.partition_id)
           - max(offset_id) AS lag
    FROM raw_events r GROUP BY topic, partition_id
)
SELECT 'datasets' AS table_name, count(*) AS row_count, NULL::BIGINT AS control_total FROM datasets
UNION ALL SELECT 'replay_runs', count(*), NULL FROM replay_runs
UNION ALL SELECT 'alert_rules', count(*), NULL FROM alert_rules
UNION ALL SELECT 'trip_events', count(*), sum(fare_cents)::BIGINT FROM trips
UNION ALL SELECT 'hourly_zone_stats', count(DISTINCT (dataset_id, pickup_zone_id, {PICKUP_HOUR})), count(*) FROM trips
UNION ALL SELECT 'rejected_events', count(*) + (SELECT count(*) FROM added_rejections), NULL FROM rejected_events
UNION ALL SELECT 'run_event_outcomes', count(*) + (SELECT count(*) FROM claims), NULL FROM run_event_outcomes
UNION ALL SELECT 'alerts', count(*), NULL FROM (SELECT alert_id FROM alerts UNION SELECT alert_id FROM raised)
UNION ALL SELECT 'alert_outcomes', count(*), NULL FROM evaluated
UNION ALL SELECT 'analytics_dead_letters', count(*), NULL FROM resolved WHERE result NOT IN ('APPLIED', 'RETRY')
UNION ALL SELECT 'alert_dead_letters', count(reason), NULL FROM loosely_read
UNION ALL SELECT 'consumer_offsets', 2 * count(*), 2 * sum(lag)::BIGINT FROM lags
"""

RECOVERY_STAGES_SQL = f"""
WITH whole_log AS (SELECT DISTINCT * FROM raw_events),
first_half AS (FROM whole_log QUALIFY row_number() OVER (ORDER BY {LOG_ORDER}) <= count(*) OVER () // 2)
SELECT unnest(['BACKED_UP', 'RESTORED']) AS stage, *
FROM (WITH raw_events AS (FROM first_half) FROM ({_CONSUMED_TABLES}))
UNION ALL SELECT 'RESUMED', * FROM ({_CONSUMED_TABLES})
"""
