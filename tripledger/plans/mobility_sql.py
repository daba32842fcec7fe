"""DuckDB reference queries for the `mobility` plans."""

from tripledger.plans.shared_sql import DURATION, TRIP_TOTALS

BOROUGH_DAYS_SQL = f"""
WITH placed AS (
    SELECT t.*, coalesce(borough, 'Unknown') AS borough,
           timezone('America/New_York', pickup_at)::DATE AS pickup_date,
           count(*) OVER (PARTITION BY pickup_zone_id, pickup_date) AS zone_trips
    FROM trip_events t LEFT JOIN taxi_zones ON location_id = pickup_zone_id
)
SELECT borough, pickup_date, {TRIP_TOTALS}, avg(fare_cents) AS avg_fare_cents,
       first(pickup_zone_id ORDER BY zone_trips DESC, pickup_zone_id) AS busiest_zone_id
FROM placed GROUP BY ALL
"""

ZONE_FLOWS_SQL = f"""
SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone_id) AS origin_share,
       list_sort(list({DURATION}))[count(*) // 2 + 1] AS median_duration_seconds,
       avg(fare_cents) AS avg_fare_cents
FROM trip_events WHERE dropoff_zone_id IS NOT NULL GROUP BY pickup_zone_id, dropoff_zone_id
"""

CLIPPED_FARES_SQL = """
WITH RECURSIVE steps(pickup_zone_id, step, fares) AS (
    SELECT pickup_zone_id, 0, list(fare_cents::HUGEINT)
    FROM trip_events WHERE fare_cents IS NOT NULL GROUP BY pickup_zone_id
    UNION ALL
    SELECT pickup_zone_id, step + 1,
           list_filter(fares, lambda x: (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)) AS kept
    FROM (SELECT *, len(fares) AS n, list_sum(fares) AS s,
                 list_sum(list_transform(fares, lambda x: x * x)) AS q FROM steps)
    WHERE len(kept) < n
)
SELECT pickup_zone_id, max(len(fares)) AS fare_count, min(len(fares)) AS kept_count,
       max(step) AS rounds, list_avg(arg_max(fares, step)) AS mean_cents,
       list_stddev_pop(arg_max(fares, step)) AS stddev_cents,
       mean_cents + 3 * stddev_cents AS threshold_cents
FROM steps GROUP BY pickup_zone_id
"""

# Solves the regression with Cramer's rule, so distance and duration must not be collinear.
FARE_RESIDUALS_SQL = f"""
WITH scored AS (
    SELECT dataset_id, event_id, fare_cents, distance_milli_miles AS x, {DURATION} AS t
    FROM trip_events
    WHERE fare_cents IS NOT NULL AND x BETWEEN 1 AND 50000 AND t BETWEEN 1 AND 10800
),
model AS (
    SELECT avg(fare_cents) AS mean_fare, avg(x) AS mean_x, avg(t) AS mean_t,
           var_pop(x) AS xx, var_pop(t) AS tt, covar_pop(x, t) AS xt,
           covar_pop(x, fare_cents) AS xf, covar_pop(t, fare_cents) AS tf,
           (xf * tt - tf * xt) / (xx * tt - xt * xt) AS per_x,
           (tf * xx - xf * xt) / (xx * tt - xt * xt) AS per_t
    FROM scored WHERE fare_cents BETWEEN 1 AND 10000 HAVING count(*) > 0
)
SELECT dataset_id, event_id, fare_cents,
       mean_fare + per_x * (x - mean_x) + per_t * (t - mean_t) AS expected_fare_cents,
       fare_cents > 2 * expected_fare_cents AS overcharged
FROM scored, model
"""
