-- Every raw row with NaN as null, its id, and the list of the rules that it breaks.
WITH cleaned AS (
    SELECT * REPLACE (
        TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
        TRY_CAST(ratecodeid AS INTEGER) AS ratecodeid,
        TRY_CAST(payment_type AS INTEGER) AS payment_type,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount),
        received,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        epoch(date_trunc('second', dropoff) - date_trunc('second', pickup)) AS seconds
    FROM raw_trips AS received
)
SELECT *,
    sha256(concat_ws('||',
        coalesce(vendorid::VARCHAR, 'NULL'), pickup::VARCHAR, dropoff::VARCHAR,
        pulocationid, dolocationid,
        coalesce(ratecodeid::VARCHAR, 'NULL'), coalesce(payment_type::VARCHAR, 'NULL'))) AS trip_id,
    list_filter([
        if(pickup IS NOT NULL AND dropoff IS NOT NULL, NULL, 'timestamps'),
        if(pickup < dropoff, NULL, 'chronology'),
        if(passenger_count BETWEEN 1 AND 6, NULL, 'passengers'),
        if(trip_distance > 0, NULL, 'distance'),
        if(fare_amount > 0, NULL, 'fare'),
        if(total_amount > 0, NULL, 'total'),
        if(seconds BETWEEN 60 AND 7200, NULL, 'duration'),
        if(pulocationid BETWEEN 1 AND 265, NULL, 'pickup_zone'),
        if(dolocationid BETWEEN 1 AND 265, NULL, 'dropoff_zone'),
        if(year(pickup) = source_year AND month(pickup) = source_month, NULL, 'period')
    ], lambda rule: rule IS NOT NULL) AS broken
FROM cleaned
