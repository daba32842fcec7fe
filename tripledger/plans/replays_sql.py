"""DuckDB reference queries for the `replays` plans."""

from tripledger.plans.intake_sql import VALIDATED_ROWS_CTES
from tripledger.plans.shared_sql import (
    RULE_MATCH_CONDITION,
    PICKUP_HOUR,
    RULE_VERSIONS_CTE,
    TRIP_TOTALS,
    format_rfc3339_sql,
)

_OPEN_RUNS_CTE = """open_runs AS (
    SELECT run_id, dataset_id, source_sha256,
           row_number() OVER (PARTITION BY dataset_id ORDER BY r.created_at, run_id) AS turn
    FROM replay_runs r JOIN datasets USING (dataset_id)
    WHERE state = 'RUNNING' AND source_type = 'nyc-yellow'
)"""

FILE_HOURLY_TOTALS_SQL = f"""
WITH {VALIDATED_ROWS_CTES}
SELECT source_sha256, pickup_zone_id, {PICKUP_HOUR} AS pickup_hour_utc, {TRIP_TOTALS}
FROM normalized WHERE reason_code IS NULL GROUP BY ALL
"""

OPEN_RUN_OUTCOMES_SQL = f"""
WITH {VALIDATED_ROWS_CTES}, {_OPEN_RUNS_CTE}
SELECT run_id, dataset_id, count(*) AS total_rows,
       count(*) FILTER (reason_code IS NULL AND turn = 1) AS accepted_outcomes,
       count(*) FILTER (reason_code IS NULL AND turn > 1) AS duplicate_outcomes,
       count(reason_code) AS rejected_outcomes
FROM open_runs JOIN normalized USING (source_sha256) GROUP BY ALL
"""

RESUMED_RUN_OUTCOMES_SQL = f"""
WITH {VALIDATED_ROWS_CTES},
placed AS (
    SELECT source_sha256, reason_code,
           row_number() OVER (PARTITION BY source_sha256 ORDER BY source_row_number)
               <= 2 * count(*) OVER (PARTITION BY source_sha256) // 3 AS in_first_run
    FROM normalized
)
SELECT source_sha256, 1 AS run_number, 'CANCELLED' AS state,
       count(*) FILTER (in_first_run) AS input_count,
       count(*) FILTER (in_first_run AND reason_code IS NULL) AS accepted_count,
       0::BIGINT AS duplicate_count,
       count(reason_code) FILTER (in_first_run) AS rejected_count
FROM placed GROUP BY source_sha256
UNION ALL
SELECT source_sha256, 2, 'COMPLETED', count(*),
       count(*) FILTER (NOT in_first_run AND reason_code IS NULL),
       count(*) FILTER (in_first_run AND reason_code IS NULL), count(reason_code)
FROM placed GROUP BY source_sha256
"""

# Partitions and offsets are omitted because the publisher assigns them.
PUBLISHED_ENVELOPES_SQL = f"""
WITH {VALIDATED_ROWS_CTES}, {_OPEN_RUNS_CTE}
SELECT run_id, event_id AS message_key, 'TRIP' AS kind,
       json_object('schema_version', 'raw-event:v1', 'kind', 'TRIP', 'trip', json_object(
           'DatasetID', dataset_id, 'RunID', run_id, 'EventID', event_id,
           'SourceSHA256', source_sha256, 'SourceRowNumber', source_row_number,
           'PickupAt', {format_rfc3339_sql("pickup_at")}, 'DropoffAt', {format_rfc3339_sql("dropoff_at")},
           'PickupZoneID', pickup_zone_id, 'DropoffZoneID', dropoff_zone_id,
           'DistanceMilliMiles', distance_milli_miles, 'FareCents', fare_cents))::VARCHAR AS payload
FROM open_runs JOIN normalized USING (source_sha256) WHERE reason_code IS NULL
UNION ALL
SELECT run_id, event_id, 'SOURCE_REJECTION',
       json_object('schema_version', 'raw-event:v1', 'kind', 'SOURCE_REJECTION', 'rejection',
           json_object('DatasetID', dataset_id, 'RunID', run_id, 'EventID', event_id,
                       'SourceRowNumber', source_row_number, 'ReasonCode', reason_code,
                       'Detail', detail, 'ValidationPolicyVersion', validation_policy_version)
       )::VARCHAR
FROM open_runs JOIN explained USING (source_sha256)
"""

STREAMED_FILE_REPORT_SQL = f"""
WITH {VALIDATED_ROWS_CTES}, {RULE_VERSIONS_CTE},
alerted AS (
    SELECT source_sha256, count(*) AS n FROM normalized JOIN versions v ON enabled AND {RULE_MATCH_CONDITION}
    GROUP BY ALL
)
SELECT source_sha256, 'COMPLETED' AS state, count(*) AS input_count,
       count(*) - count(reason_code) AS accepted_count, count(reason_code) AS rejected_count,
       coalesce(sum(fare_cents), 0)::BIGINT AS total_fare_cents, coalesce(max(n), 0) AS alert_count
FROM normalized LEFT JOIN alerted USING (source_sha256) GROUP BY source_sha256
"""

RECONCILED_METRICS_SQL = f"""
WITH {VALIDATED_ROWS_CTES}, {_OPEN_RUNS_CTE},
baseline AS (
    SELECT source_sha256, count(*) AS input_rows, count(*) - count(reason_code) AS valid_rows,
           count(reason_code) AS rejected_rows,
           coalesce(sum(distance_milli_miles), 0)::BIGINT AS distance_milli_miles,
           coalesce(sum(fare_cents), 0)::BIGINT AS fare_cents
    FROM normalized GROUP BY source_sha256
)
SELECT source_sha256, metric, baseline_value, if(replayed, baseline_value, NULL) AS measured_value,
       if(replayed, 'PASS', 'FAIL') AS status
FROM (UNPIVOT baseline ON COLUMNS(* EXCLUDE source_sha256) INTO NAME metric VALUE baseline_value)
LEFT JOIN (SELECT DISTINCT source_sha256, true AS replayed FROM open_runs) USING (source_sha256)
"""
