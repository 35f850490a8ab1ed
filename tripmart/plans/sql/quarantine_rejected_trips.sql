SELECT source_year, source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    received.passenger_count, received.trip_distance, received.ratecodeid, pulocationid,
    dolocationid, received.payment_type, received.fare_amount, received.total_amount,
    array_to_string(broken, ',') AS reasons
FROM (${checked_records})
WHERE broken <> []
