"""DuckDB reference queries for the `intake` plans."""

from tripledger.plans.shared_sql import PICKUP_HOUR, TRIP_TOTALS

_NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def _build_utc_candidates_sql(local_ts: str) -> str:
    """Build SQL listing the UTC instants that match New York local time `local_ts` under EDT or EST."""
    return f"""list_filter([timezone('UTC', {local_ts} + INTERVAL 4 HOUR),
                            timezone('UTC', {local_ts} + INTERVAL 5 HOUR)],
                           lambda t: timezone('America/New_York', t) = {local_ts})"""


VALIDATED_ROWS_CTES = f"""parsed AS (
    SELECT *,
           {_build_utc_candidates_sql("tpep_pickup_datetime")} AS pickups,
           {_build_utc_candidates_sql("tpep_dropoff_datetime")} AS dropoffs,
           try(round(trip_distance::VARCHAR::DECIMAL(30, 3) * 1000)::BIGINT) AS milli_miles,
           if(regexp_full_match(fare_amount, {_NUMBER_PATTERN}),
              try(round(trim(fare_amount)::DECIMAL(30, 2) * 100)::BIGINT), NULL) AS cents
    FROM (SELECT DISTINCT * FROM source_trips)
),
assessed AS (
    SELECT *,
           sha256('nyc-yellow:v1:' || lower(source_sha256) || ':' || source_row_number) AS event_id,
           (pulocationid IN (SELECT location_id FROM taxi_zones)) IS NOT TRUE AS bad_pickup_zone,
           (dolocationid NOT IN (SELECT location_id FROM taxi_zones)) IS TRUE AS bad_dropoff_zone,
           milli_miles IS NULL OR trip_distance < 0 AS bad_distance,
           fare_amount IS NOT NULL AND cents IS NULL AS bad_fare,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'MISSING_PICKUP_TIMESTAMP'
                WHEN len(pickups) = 0 THEN 'NONEXISTENT_LOCAL_TIMESTAMP'
                WHEN len(pickups) = 2 THEN 'AMBIGUOUS_LOCAL_TIMESTAMP'
                WHEN tpep_dropoff_datetime IS NULL THEN 'MISSING_DROPOFF_TIMESTAMP'
                WHEN len(dropoffs) = 0 THEN 'NONEXISTENT_LOCAL_TIMESTAMP'
                WHEN len(dropoffs) = 2 THEN 'AMBIGUOUS_LOCAL_TIMESTAMP'
                WHEN dropoffs[1] < pickups[1] THEN 'DROPOFF_BEFORE_PICKUP'
                WHEN pu.location_id IS NULL THEN 'INVALID_PICKUP_ZONE'
                WHEN dolocationid IS NOT NULL AND dz.location_id IS NULL THEN 'INVALID_DROPOFF_ZONE'
                WHEN bad_distance THEN 'INVALID_DISTANCE'
                WHEN bad_fare THEN 'INVALID_FARE' END AS reason_code
    FROM parsed
    LEFT JOIN (SELECT location_id FROM taxi_zones) pu ON pu.location_id = pulocationid
    LEFT JOIN (SELECT location_id FROM taxi_zones) dz ON dz.location_id = dolocationid
),
normalized AS (
    SELECT source_sha256, event_id, reason_code, source_row_number,
           if(reason_code IS NULL, pickups[1], NULL) AS pickup_at,
           if(reason_code IS NULL, dropoffs[1], NULL) AS dropoff_at,
           if(reason_code IS NULL, pulocationid, NULL) AS pickup_zone_id,
           if(reason_code IS NULL, dolocationid, NULL) AS dropoff_zone_id,
           if(reason_code IS NULL, milli_miles, NULL) AS distance_milli_miles,
           if(reason_code IS NULL, cents, NULL) AS fare_cents
    FROM assessed
),
explained AS (
    SELECT source_sha256, source_row_number, event_id, reason_code,
           CASE WHEN reason_code LIKE 'MISSING%' THEN 'timestamp is required'
                WHEN reason_code LIKE '%LOCAL_TIMESTAMP'
                THEN lower(split_part(reason_code, '_', 1)) || ' New York wall time: ' || replace(
                     strftime(if(len(pickups) = 1, tpep_dropoff_datetime, tpep_pickup_datetime),
                              '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
                WHEN reason_code = 'DROPOFF_BEFORE_PICKUP' THEN 'dropoff precedes pickup'
                WHEN pulocationid IS NULL THEN 'zone is not an integer'
                WHEN reason_code LIKE '%ZONE'
                THEN 'zone ' || if(bad_pickup_zone, pulocationid, dolocationid)
                     || ' is not in the approved lookup'
                WHEN trip_distance IS NULL THEN 'value is required'
                WHEN NOT isfinite(trip_distance) THEN 'value must be finite'
                WHEN bad_distance OR regexp_full_match(fare_amount, {_NUMBER_PATTERN})
                     OR regexp_full_match(lower(trim(fare_amount)), '[+-]?(nan|inf|infinity)')
                THEN 'value is outside the accepted domain'
                ELSE 'value is not numeric' END AS detail,
           'nyc-yellow-validation:v1' AS validation_policy_version
    FROM assessed WHERE reason_code IS NOT NULL
)"""

NORMALIZED_ROWS_SQL = f"WITH {VALIDATED_ROWS_CTES} SELECT * FROM normalized"

REJECTED_ROWS_SQL = f"WITH {VALIDATED_ROWS_CTES} SELECT * FROM explained"

FILE_INSPECTION_SQL = f"""
WITH {VALIDATED_ROWS_CTES},
reasons AS (SELECT source_sha256, reason_code, count(*) AS n FROM normalized GROUP BY ALL)
SELECT source_sha256,
       sum(n)::BIGINT AS total_rows,
       sum(if(reason_code IS NULL, n, 0))::BIGINT AS accepted_rows,
       total_rows - accepted_rows AS rejected_rows,
       concat('{{', string_agg('"' || reason_code || '":' || n, ',' ORDER BY reason_code), '}}')
           AS rejection_counts
FROM reasons GROUP BY source_sha256
"""

ERROR_PROFILE_SQL = f"""
WITH {VALIDATED_ROWS_CTES},
flags AS (
    SELECT source_sha256,
           (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL)::INT AS missing_time,
           (tpep_pickup_datetime IS NOT NULL AND len(pickups) <> 1
            OR tpep_dropoff_datetime IS NOT NULL AND len(dropoffs) <> 1)::INT AS clock_fault,
           ((tpep_dropoff_datetime < tpep_pickup_datetime) IS TRUE)::INT AS reversed_times,
           bad_pickup_zone::INT AS pickup_zone, bad_dropoff_zone::INT AS dropoff_zone,
           bad_distance::INT AS distance, bad_fare::INT AS fare, reason_code
    FROM assessed
)
SELECT source_sha256, count(*) AS total_rows,
       sum(missing_time)::BIGINT AS missing_time, sum(clock_fault)::BIGINT AS clock_fault,
       sum(reversed_times)::BIGINT AS reversed_times, sum(pickup_zone)::BIGINT AS bad_pickup_zone,
       sum(dropoff_zone)::BIGINT AS bad_dropoff_zone, sum(distance)::BIGINT AS bad_distance,
       sum(fare)::BIGINT AS bad_fare,
       count(*) FILTER (missing_time + clock_fault + reversed_times + pickup_zone + dropoff_zone
                        + distance + fare >= 2) AS several_faults,
       count(*) FILTER (reason_code IS NULL) AS clean_rows
FROM flags GROUP BY source_sha256
"""

DELIVERY_BATCHES_SQL = f"""
WITH {VALIDATED_ROWS_CTES}
SELECT source_sha256, place // 500 AS batch_number,
       min(source_row_number) AS first_row_number, max(source_row_number) AS last_row_number,
       count(*) - count(reason_code) AS trip_rows, count(reason_code) AS rejection_rows
FROM (SELECT *, row_number() OVER (PARTITION BY source_sha256 ORDER BY source_row_number) - 1 AS place
      FROM normalized)
GROUP BY ALL
"""

FILE_SAMPLES_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY source_sha256 ORDER BY source_row_number) AS place,
           count(*) OVER (PARTITION BY source_sha256) AS file_rows
    FROM (SELECT DISTINCT * FROM source_trips)
)
SELECT source_sha256, slice_size, count(*) AS slice_rows, max(source_row_number) AS last_row_number,
       count(*) = max(file_rows) AS whole_file,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM placed JOIN (VALUES (1000), (10000)) sizes(slice_size) ON place <= slice_size
GROUP BY source_sha256, slice_size
"""

ARRIVAL_TOTALS_SQL = f"""
WITH {VALIDATED_ROWS_CTES}
SELECT pickup_zone_id, {PICKUP_HOUR} AS pickup_hour_utc, {TRIP_TOTALS}
FROM normalized WHERE reason_code IS NULL GROUP BY ALL
"""
