SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_hour, pickup_dayofweek,
    pickup_weekend, passenger_count, trip_distance, pulocationid, dolocationid, ratecodeid,
    rate_code_name, payment_type, payment_type_name, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, total_amount, tip_rate, fare_per_mile, fare_per_minute, trip_duration,
    avg_speed_mph, year, month
FROM (${compact_trips})
