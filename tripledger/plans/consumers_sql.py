"""DuckDB reference queries for `consumers`."""

from tripledger.plans.deliveries_sql import DECODED_LOG_CTES, RESOLVED_LOG_CTES
from tripledger.plans.shared_sql import (
    ALERT_COLUMNS,
    RULE_MATCH_CONDITION,
    OUTCOME_COUNTS,
    PICKUP_HOUR,
    RULE_VERSIONS_CTE,
    TRIP_TOTALS,
)

LEDGER_TOTALS_AFTER_LOG_SQL = f"""
WITH {RESOLVED_LOG_CTES}
SELECT dataset_id, pickup_zone_id, {PICKUP_HOUR} AS pickup_hour_utc, {TRIP_TOTALS}
FROM (FROM trip_events UNION ALL BY NAME FROM claims WHERE outcome = 'ACCEPTED') GROUP BY ALL
"""

ANALYTICS_DEAD_LETTERS_SQL = f"""
WITH {RESOLVED_LOG_CTES}
SELECT topic, partition_id, offset_id, 'analytics-v1' AS consumer_group,
       coalesce(message_key, '') AS message_key,
       sha256(coalesce(payload, ''::BLOB)) AS payload_sha256, result AS reason
FROM resolved WHERE result NOT IN ('APPLIED', 'RETRY')
"""

INSERTED_OUTCOMES_SQL = f"WITH {RESOLVED_LOG_CTES} SELECT run_id, event_id, outcome, reason_code FROM claims"

DRAINED_RUNS_SQL = f"""
WITH {RESOLVED_LOG_CTES},
counted AS (
    SELECT run_id, {OUTCOME_COUNTS}
    FROM replay_runs LEFT JOIN (SELECT run_id, outcome FROM run_event_outcomes
                                UNION ALL SELECT run_id, outcome FROM claims) USING (run_id)
    WHERE state = 'RUNNING' GROUP BY run_id
),
expected AS (
    SELECT run_id, coalesce(expected_input_count, 0) AS expected_input_count
    FROM api_requests WHERE operation = 'COMPLETE_RUN'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT run_id, if(expected_input_count = input_count, 'COMPLETED', 'RUNNING') AS state,
       expected_input_count, input_count, accepted_count, duplicate_count, rejected_count
FROM counted LEFT JOIN expected USING (run_id)
"""

LEDGER_SIZES_PER_PASS_SQL = f"""
WITH {RESOLVED_LOG_CTES},
entries AS (
    SELECT dataset_id, 0 AS since, 'trip' AS ledger, fare_cents FROM trip_events
    UNION ALL SELECT dataset_id, 0, 'rejection', 0 FROM rejected_events
    UNION ALL SELECT dataset_id, 0, 'outcome', 0 FROM run_event_outcomes JOIN replay_runs USING (run_id)
    UNION ALL SELECT dataset_id, 1, 'trip', fare_cents FROM claims WHERE outcome = 'ACCEPTED'
    UNION ALL SELECT dataset_id, 1, 'rejection', 0 FROM added_rejections
    UNION ALL SELECT dataset_id, 1, 'outcome', 0 FROM claims
)
SELECT pass_number, d.dataset_id, count(*) FILTER (ledger = 'trip') AS trips,
       count(*) FILTER (ledger = 'rejection') AS rejections,
       count(*) FILTER (ledger = 'outcome') AS outcomes,
       coalesce(sum(fare_cents), 0)::BIGINT AS total_fare_cents
FROM (SELECT dataset_id, unnest([0, 1, 2]) AS pass_number FROM datasets) d
LEFT JOIN entries e ON e.dataset_id = d.dataset_id AND since <= pass_number
GROUP BY ALL
"""

ALERTS_FROM_LOG_SQL = f"""
WITH {DECODED_LOG_CTES}, {RULE_VERSIONS_CTE},
raised AS (
    SELECT {ALERT_COLUMNS} FROM evaluated JOIN versions v ON enabled AND {RULE_MATCH_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY alert_id
                               ORDER BY offset_id DESC, partition_id DESC, topic DESC) = 1
)
SELECT * FROM raised ANTI JOIN alerts USING (alert_id)
"""

ALERT_DEAD_LETTERS_SQL = f"""
WITH {DECODED_LOG_CTES}
SELECT topic, partition_id, offset_id, 'alerts-v1' AS consumer_group, message_key,
       sha256(payload) AS payload_sha256, reason
FROM loosely_read WHERE reason IS NOT NULL
"""

ALERT_OUTCOMES_SQL = f"""
WITH {DECODED_LOG_CTES}, {RULE_VERSIONS_CTE}
SELECT topic, partition_id, offset_id, 'alerts-v1' AS consumer_group,
       if(count(rule_id) > 0, 'ALERT_GENERATED', 'NO_ALERT') AS outcome
FROM evaluated LEFT JOIN versions v ON enabled AND {RULE_MATCH_CONDITION}
GROUP BY topic, partition_id, offset_id
"""

RULE_EXPOSURE_SQL = f"""
WITH {DECODED_LOG_CTES}, {RULE_VERSIONS_CTE},
seen AS (
    SELECT rule_id, rule_version, event_id, published_at, {RULE_MATCH_CONDITION} AS caught
    FROM versions v LEFT JOIN evaluated ON published_at >= created_at WHERE enabled
)
SELECT rule_id, rule_version, count(event_id) AS seen_records,
       count(*) FILTER (caught) AS matched_records,
       count(DISTINCT event_id) FILTER (caught) AS alert_count,
       min(published_at) FILTER (caught) AS first_alert_at
FROM seen GROUP BY ALL
"""

CONSUMER_PROGRESS_SQL = f"""
WITH {RESOLVED_LOG_CTES},
fates AS (
    SELECT 'analytics-v1' AS consumer_group, topic, partition_id, offset_id,
           CASE result WHEN 'APPLIED' THEN 'outcome' WHEN 'RETRY' THEN 'skip' ELSE 'dead' END AS fate
    FROM resolved
    UNION ALL
    SELECT 'alerts-v1', topic, partition_id, offset_id,
           CASE WHEN reason IS NOT NULL THEN 'dead' WHEN kind = 'TRIP' THEN 'outcome' ELSE 'skip' END
    FROM loosely_read
)
SELECT consumer_group, topic, partition_id, count(*) AS records,
       count(*) FILTER (fate = 'outcome') AS outcomes, count(*) FILTER (fate = 'dead') AS dead_letters,
       count(*) FILTER (fate = 'skip') AS skipped, max(offset_id) + 1 AS next_offset
FROM fates GROUP BY ALL
"""

DEAD_LETTER_IMPACT_SQL = f"""
WITH {RESOLVED_LOG_CTES},
letters AS (
    SELECT 'analytics-v1' AS consumer_group, topic, partition_id, offset_id, result AS reason
    FROM resolved WHERE result NOT IN ('APPLIED', 'RETRY')
    UNION ALL SELECT 'alerts-v1', topic, partition_id, offset_id, reason FROM loosely_read WHERE reason IS NOT NULL
),
ledgers AS (
    SELECT event_id FROM trip_events UNION SELECT event_id FROM rejected_events UNION SELECT event_id FROM claims
)
SELECT letters.*, count(*) OVER (PARTITION BY topic, partition_id, offset_id) = 2 AS failed_in_both,
       octet_length(payload) AS payload_bytes,
       if(has_header AND t.well_typed AND r.well_typed, version, NULL) AS schema_version,
       coalesce(message_key <> '' AND message_key IN (FROM ledgers), false) AS event_stored
FROM letters JOIN opened USING (topic, partition_id, offset_id)
"""
