WITH numbered AS (
    SELECT row_number() OVER (ORDER BY tpep_pickup_datetime, pulocationid, dolocationid,
            payment_type NULLS FIRST, vendorid NULLS FIRST, passenger_count, trip_distance,
            ratecodeid NULLS FIRST, fare_amount, extra NULLS FIRST, mta_tax NULLS FIRST,
            tip_amount NULLS FIRST, tolls_amount NULLS FIRST, total_amount, trip_duration,
            tip_rate, fare_per_mile, fare_per_minute, avg_speed_mph) AS trip_id,
        dayofyear(tpep_pickup_datetime)::INTEGER AS pickup_date_id,
        (pickup_hour * 100 + pickup_dayofweek * 10)::INTEGER AS pickup_time_id,
        pulocationid::INTEGER AS pickup_location_id, dolocationid::INTEGER AS dropoff_location_id,
        payment_type::INTEGER AS payment_type_id, vendorid::INTEGER AS vendor_id,
        passenger_count, trip_distance, ratecodeid,
        fare_amount::DOUBLE + extra + tip_amount AS revenue,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount, tip_rate,
        fare_per_mile, fare_per_minute, trip_duration, avg_speed_mph, year, month
    FROM (${compact_trips})
)
SELECT trip_id, pickup_date_id, pickup_time_id, pickup_location_id, dropoff_location_id,
    payment_type_id, vendor_id, passenger_count, trip_distance, ratecodeid, revenue, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, total_amount, tip_rate, fare_per_mile,
    fare_per_minute, trip_duration, avg_speed_mph, year, month
FROM (SELECT ${narrowed_columns} FROM numbered)
