"""DuckDB reference queries for `alerting`."""

from tripledger.plans.shared_sql import (
    ALERT_COLUMNS,
    RULE_MATCH_CONDITION,
    DURATION,
    RULE_VERSIONS_CTE,
)

SEEDED_RULES_SQL = """
SELECT rule_id, rule_version, kind, parameters, enabled, false AS is_new FROM alert_rules
UNION ALL
SELECT *, true, true
FROM (VALUES ('high_fare', 1, 'HIGH_FARE', '{"threshold_cents": 10000}'),
             ('long_distance', 1, 'LONG_DISTANCE', '{"threshold_milli_miles": 50000}'),
             ('unusual_duration', 1, 'UNUSUAL_DURATION', '{"max_duration_seconds": 10800}')
     ) seeds(rule_id, rule_version, kind, parameters)
ANTI JOIN alert_rules USING (rule_id, rule_version)
"""

# The recursive CTE processes each rule's requests in order, accumulating the versions in use.
RULE_CREATION_RESPONSES_SQL = r"""
WITH RECURSIVE asked AS (
    SELECT request_id, received_at, rule_change.rule_id, rule_change.rule_version AS asked_version,
           upper(rule_change.kind) AS kind, coalesce(rule_change.parameters, '{}') AS parameters,
           coalesce(rule_change.enabled, true) AS enabled
    FROM api_requests WHERE operation = 'CREATE_RULE'
),
acceptable AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY received_at, request_id) AS turn
    FROM asked
    JOIN (VALUES ('HIGH_FARE', '$.threshold_cents'), ('LONG_DISTANCE', '$.threshold_milli_miles'),
                 ('UNUSUAL_DURATION', '$.max_duration_seconds')) kinds(kind, path) USING (kind)
    WHERE regexp_matches(rule_id, '\S') AND try(json_type(parameters)) = 'OBJECT'
      AND coalesce(try(json_type(parameters, path)), 'DOUBLE') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
walk(rule_id, turn, request_id, version, is_new, taken) AS (
    SELECT rule_id, 0::BIGINT, NULL::BIGINT, NULL::INTEGER, false, list(rule_version)
    FROM (SELECT DISTINCT rule_id FROM acceptable) LEFT JOIN alert_rules USING (rule_id)
    GROUP BY rule_id
    UNION ALL
    SELECT a.rule_id, a.turn, a.request_id, coalesce(asked_version, list_max(taken) + 1, 1) AS wanted,
           NOT list_contains(taken, wanted), list_append(taken, wanted)
    FROM walk w JOIN acceptable a ON a.rule_id = w.rule_id AND a.turn = w.turn + 1
)
SELECT request_id, 'CREATED' AS result, a.rule_id, version AS rule_version, kind, parameters, enabled
FROM asked a JOIN walk USING (request_id) WHERE is_new
UNION ALL BY NAME
SELECT request_id, if(is_new IS NULL, 'INVALID', 'CONFLICT') AS result
FROM asked LEFT JOIN walk USING (request_id) WHERE is_new IS NOT TRUE
"""

RULE_STATUS_RESPONSES_SQL = """
WITH asked AS (
    SELECT request_id, received_at, unnest(rule_change)
    FROM api_requests WHERE operation = 'SET_RULE_STATUS'
),
targets AS (SELECT *, max(rule_version) OVER (PARTITION BY rule_id) AS highest FROM alert_rules)
SELECT request_id,
       CASE WHEN a.enabled IS NULL THEN 'INVALID'
            WHEN t.rule_id IS NULL THEN 'NOT_FOUND' ELSE 'UPDATED' END AS result,
       t.rule_id, t.rule_version,
       if(result = 'UPDATED',
          lag(a.enabled, 1, t.enabled)
              OVER (PARTITION BY t.rule_id, t.rule_version ORDER BY received_at, request_id),
          NULL) AS enabled_before,
       if(result = 'UPDATED', a.enabled, NULL) AS enabled_after
FROM asked a
LEFT JOIN targets t ON a.enabled IS NOT NULL AND t.rule_id = a.rule_id
                   AND t.rule_version = coalesce(a.rule_version, highest)
"""

RULE_CATALOG_SQL = f"""
WITH {RULE_VERSIONS_CTE},
raised AS (
    SELECT rule_id, rule_version, count(*) AS n, max(created_at) AS last_alert_at
    FROM alerts GROUP BY ALL
)
SELECT rule_id, rule_version,
       row_number() OVER (ORDER BY rule_id, rule_version DESC)::INTEGER AS item_number, kind, enabled,
       rule_version = max(rule_version) OVER (PARTITION BY rule_id) AS is_latest,
       threshold, uses_default, coalesce(n, 0) AS alert_count, last_alert_at
FROM versions LEFT JOIN raised USING (rule_id, rule_version)
"""

RULE_BACKTEST_SQL = f"""
WITH {RULE_VERSIONS_CTE},
verdicts AS (
    SELECT rule_id, rule_version, dataset_id, {RULE_MATCH_CONDITION} AS caught,
           lag(caught) OVER earlier AS caught_before, lag(rule_version) OVER earlier AS previous
    FROM versions v LEFT JOIN trip_events ON true
    WINDOW earlier AS (PARTITION BY rule_id, dataset_id, event_id ORDER BY rule_version)
)
SELECT rule_id, rule_version, count(*) FILTER (caught) AS matched_trips,
       count(DISTINCT dataset_id) FILTER (caught) AS matched_datasets,
       matched_trips / count(*) AS match_rate, previous AS previous_version,
       if(previous IS NULL, NULL, count(*) FILTER (caught AND NOT caught_before)) AS gained_trips,
       if(previous IS NULL, NULL, count(*) FILTER (caught_before AND NOT caught)) AS lost_trips
FROM verdicts GROUP BY rule_id, rule_version, previous
"""

MISSING_ALERTS_SQL = f"""
WITH {RULE_VERSIONS_CTE},
raised AS (
    SELECT {ALERT_COLUMNS} FROM trip_events JOIN versions v ON enabled AND {RULE_MATCH_CONDITION}
    QUALIFY dataset_id = max(dataset_id) OVER (PARTITION BY alert_id)
)
SELECT * FROM raised ANTI JOIN alerts USING (alert_id)
"""

ZONE_ALERT_RATES_SQL = """
WITH pairs AS (
    SELECT pickup_zone_id, (dataset_id, event_id) AS trip, rule_id,
           count(rule_id) OVER (PARTITION BY pickup_zone_id, rule_id) AS of_rule
    FROM trip_events LEFT JOIN alerts USING (dataset_id, event_id)
)
SELECT pickup_zone_id, zone_name, borough, count(DISTINCT trip) AS trips,
       count(DISTINCT trip) FILTER (rule_id IS NOT NULL) AS alerted_trips,
       count(rule_id) AS alert_count, alerted_trips / trips AS alert_rate,
       first(rule_id ORDER BY of_rule DESC, rule_id) AS top_rule_id
FROM pairs LEFT JOIN taxi_zones ON location_id = pickup_zone_id
GROUP BY pickup_zone_id, zone_name, borough
"""

ALERT_EVIDENCE_SQL = f"""
WITH {RULE_VERSIONS_CTE}
SELECT alert_id, dataset_id, event_id, rule_id, rule_version, kind, threshold,
       CASE kind WHEN 'HIGH_FARE' THEN fare_cents WHEN 'LONG_DISTANCE' THEN distance_milli_miles
                 WHEN 'UNUSUAL_DURATION' THEN {DURATION} END AS measured_value,
       pickup_at, pickup_zone_id,
       CASE WHEN kind IS NULL THEN 'NO_RULE' WHEN pickup_at IS NULL THEN 'NO_TRIP'
            WHEN {RULE_MATCH_CONDITION} THEN 'CONFIRMED' ELSE 'NOT_MATCHED' END AS status
FROM alerts LEFT JOIN versions v USING (rule_id, rule_version) LEFT JOIN trip_events USING (dataset_id, event_id)
"""
