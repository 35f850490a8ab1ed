SELECT trip_id,
    dayofyear(tpep_pickup_datetime)::INTEGER AS pickup_date_id,
    pickup_hour * 100 + pickup_dayofweek * 10 AS pickup_time_id,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    payment_type AS payment_type_id, vendorid AS vendor_id,
    passenger_count, trip_distance, ratecodeid, revenue, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, total_amount, tip_rate, fare_per_mile, fare_per_minute, trip_duration_minutes,
    avg_speed_mph, year, month
FROM (${staged_trips})
