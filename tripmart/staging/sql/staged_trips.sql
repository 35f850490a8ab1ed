-- The best valid record of each trip, enriched.
WITH survivors AS (
    SELECT * FROM (${checked_records}) WHERE broken = []
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ${survivor_order}) = 1
)
SELECT trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_hour,
    pickup_dayofweek, pickup_weekend, passenger_count, trip_distance, pulocationid, dolocationid,
    ratecodeid, rate_code_name, payment_type, payment_type_name, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, total_amount, tip_rate, fare_per_mile, fare_per_minute,
    trip_duration_minutes, avg_speed_mph, revenue, year, month
FROM (SELECT ${narrowed_columns} FROM (SELECT ${staged_columns} FROM survivors))
