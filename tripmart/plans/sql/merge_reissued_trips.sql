SELECT trip_id, year, month, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, total_amount, revenue, delivered_at,
    count(*) OVER (PARTITION BY trip_id) AS versions
FROM (${staged_versions})
QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY trip_id)
