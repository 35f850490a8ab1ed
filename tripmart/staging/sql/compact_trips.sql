-- Every valid record in the compact form.
WITH records AS (
    SELECT *, date_diff('microsecond', pickup, dropoff) / 1e6 / 60 AS minutes
    FROM (${checked_records})
    WHERE broken IN ([], ['duration']) AND minutes BETWEEN 1 AND 120
)
SELECT ${narrowed_columns} FROM (
    SELECT TRY_CAST(vendorid AS SMALLINT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        hour(pickup)::SMALLINT AS pickup_hour,
        (isodow(pickup) - 1)::SMALLINT AS pickup_dayofweek,
        (isodow(pickup) >= 6)::SMALLINT AS pickup_weekend,
        passenger_count::SMALLINT AS passenger_count, trip_distance,
        pulocationid::SMALLINT AS pulocationid, dolocationid::SMALLINT AS dolocationid,
        TRY_CAST(ratecodeid AS SMALLINT) AS ratecodeid,
        ${rate_labels}[ratecodeid] AS rate_code_name,
        TRY_CAST(payment_type AS SMALLINT) AS payment_type,
        ${payment_labels}[payment_type] AS payment_type_name,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
        tip_amount / fare_amount AS tip_rate,
        fare_amount / trip_distance AS fare_per_mile,
        fare_amount / minutes AS fare_per_minute,
        minutes AS trip_duration,
        trip_distance / (minutes / 60) AS avg_speed_mph,
        source_year::SMALLINT AS year, source_month::SMALLINT AS month
    FROM records)
