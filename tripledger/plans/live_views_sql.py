"""DuckDB reference queries for the `live_views` plans."""

from tripledger.plans.deliveries_sql import DECODED_LOG_CTES
from tripledger.plans.shared_sql import PICKUP_HOUR, TRIP_TOTALS

FIRST_LOGGED_TRIPS_SQL = f"""
WITH {DECODED_LOG_CTES}
SELECT dataset_id, event_id, topic, partition_id, offset_id, run_id, source_row_number, pickup_at,
       dropoff_at, pickup_zone_id, dropoff_zone_id, distance_milli_miles, fare_cents
FROM first_trips
"""

# Only valid if the entire log arrives within the deduplication window.
DISTINCT_LOGGED_TRIPS_SQL = f"""
WITH {DECODED_LOG_CTES}
SELECT DISTINCT dataset_id, event_id, run_id, source_row_number, pickup_at, dropoff_at,
       pickup_zone_id, dropoff_zone_id, distance_milli_miles, fare_cents, source_sha256
FROM decoded WHERE status = 'OK' AND fault IS NULL AND kind = 'TRIP'
"""

PROVISIONAL_TOTALS_SQL = f"""
WITH {DECODED_LOG_CTES}
SELECT dataset_id, pickup_zone_id, {PICKUP_HOUR} AS pickup_hour_utc, {TRIP_TOTALS}
FROM first_trips GROUP BY ALL
"""

SLIDING_TOTALS_SQL = f"""
WITH windows AS (
    SELECT *, timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', pickup_at))
                              - to_minutes(unnest([0, 15, 30, 45]))) AS window_start
    FROM trip_events
)
SELECT pickup_zone_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end, {TRIP_TOTALS}
FROM windows GROUP BY ALL
"""
