SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    passenger_count, rate_code_name, payment_type_name, trip_distance, fare_amount, tip_amount,
    total_amount, trip_duration_minutes, revenue, year, month
FROM (${staged_trips})
