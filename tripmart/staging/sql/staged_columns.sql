-- The staged columns of a checked record, before the measures are narrowed.
trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
hour(pickup)::INTEGER AS pickup_hour,
(dayofweek(pickup) + 1)::INTEGER AS pickup_dayofweek,
(isodow(pickup) >= 6)::INTEGER AS pickup_weekend,
passenger_count, trip_distance, pulocationid, dolocationid,
ratecodeid, coalesce(${rate_labels}[ratecodeid], 'Unknown') AS rate_code_name,
payment_type, coalesce(${payment_labels}[payment_type], 'Unknown') AS payment_type_name,
fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
tip_amount / fare_amount AS tip_rate,
fare_amount / trip_distance AS fare_per_mile,
fare_amount / (seconds / 60) AS fare_per_minute,
seconds / 60 AS trip_duration_minutes,
trip_distance / (seconds / 60 / 60) AS avg_speed_mph,
fare_amount + extra + tip_amount AS revenue,
year(pickup)::INTEGER AS year,
month(pickup)::INTEGER AS month
