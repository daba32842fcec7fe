"""DuckDB SQL fragments shared by the reference queries."""

TRIP_TOTALS = """
       count(*) AS trip_count,
       sum(distance_milli_miles)::BIGINT AS total_distance_milli_miles,
       coalesce(sum(fare_cents), 0)::BIGINT AS total_fare_cents,
       count(fare_cents) AS fare_observed_count"""

OUTCOME_COUNTS = """
       count(outcome) AS input_count,
       count(*) FILTER (outcome = 'ACCEPTED') AS accepted_count,
       count(*) FILTER (outcome = 'DUPLICATE') AS duplicate_count,
       count(*) FILTER (outcome = 'REJECTED') AS rejected_count"""

PICKUP_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', pickup_at)))"
DURATION = "floor((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1e6)::BIGINT"
SHA256_PATTERN = "'[0-9a-f]{64}'"
RFC3339_PATTERN = r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'"
LOG_ORDER = "offset_id, partition_id, topic"

HOURLY_TOTALS_CTE = f"""hourly AS (
    SELECT dataset_id, pickup_zone_id, {PICKUP_HOUR} AS pickup_hour_utc, {TRIP_TOTALS}
    FROM trip_events GROUP BY ALL
)"""

RULE_VERSIONS_CTE = """versions AS (
    SELECT r.*,
           if(k.kind IS NULL, NULL,
              coalesce(try(json_type(parameters, k.path)), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           ) AS uses_default,
           if(uses_default, k.fallback, try(trunc((parameters ->> k.path)::DOUBLE)::BIGINT)
           ) AS threshold
    FROM alert_rules r
    LEFT JOIN (VALUES ('HIGH_FARE', '$.threshold_cents', 10000),
                      ('LONG_DISTANCE', '$.threshold_milli_miles', 50000),
                      ('UNUSUAL_DURATION', '$.max_duration_seconds', 10800)
              ) k(kind, path, fallback) ON r.kind = k.kind
)"""

# True when rule version `v` matches the trip. The trip's columns must be in scope.
RULE_MATCH_CONDITION = f"""coalesce(CASE v.kind
        WHEN 'HIGH_FARE' THEN fare_cents > v.threshold
        WHEN 'LONG_DISTANCE' THEN distance_milli_miles > v.threshold
        WHEN 'UNUSUAL_DURATION' THEN {DURATION} NOT BETWEEN 0 AND v.threshold END, false)"""

ALERT_COLUMNS = """sha256(event_id || '|' || rule_id || '|' || rule_version) AS alert_id,
       event_id, rule_id, rule_version, dataset_id,
       '{"reason":"' || v.kind || ' threshold exceeded"}' AS payload"""


def format_rfc3339_sql(timestamp_expr: str) -> str:
    formatted_expr = (
        f"strftime(timezone('UTC', {timestamp_expr}), '%Y-%m-%dT%H:%M:%S.%f')"
    )
    return f"(rtrim(rtrim({formatted_expr}, '0'), '.') || 'Z')"


def cursor(timestamp_expr: str, key_expr: str) -> str:
    return f"translate(to_base64(encode({format_rfc3339_sql(timestamp_expr)} || '|' || {key_expr})), '+/=', '-_')"
