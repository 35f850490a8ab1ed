WITH cells AS (
    SELECT source_year, source_month,
        unnest(['vendorid', 'passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid',
            'payment_type']) AS column_name,
        unnest([vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type])
            AS whole,
        NULL::DOUBLE AS fraction
    FROM raw_trips
    UNION ALL
    SELECT source_year, source_month,
        unnest(['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'total_amount']),
        NULL,
        unnest([trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount])
    FROM raw_trips
)
SELECT source_year, source_month, column_name, count(*) AS row_count,
    count(*) - count(value) AS missing,
    count(*) FILTER (value = 0) AS zeros,
    count(*) FILTER (value < 0) AS negatives,
    greatest(count(DISTINCT whole), count(DISTINCT value)) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, coalesce(whole, if(isnan(fraction), NULL, fraction)) AS value FROM cells)
GROUP BY ALL
