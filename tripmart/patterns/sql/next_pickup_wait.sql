WITH staged AS (${staged_trips}),
pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, min(trip_id) AS next_trip_id
    FROM staged GROUP BY ALL
)
SELECT trip_id, dolocationid, tpep_dropoff_datetime, next_trip_id,
    date_diff('microsecond', tpep_dropoff_datetime, pickup) / 1e6 AS wait_seconds
FROM staged s
ASOF LEFT JOIN pickups p ON p.pulocationid = s.dolocationid AND s.tpep_dropoff_datetime <= p.pickup
