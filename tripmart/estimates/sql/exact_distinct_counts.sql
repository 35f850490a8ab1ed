-- The true figures that the sketches estimate.
SELECT period, count(*) AS raw_rows,
    count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        dolocationid, ratecodeid, payment_type)) AS distinct_trips,
    count(DISTINCT (pulocationid, dolocationid)) AS distinct_routes
FROM (
    SELECT *,
        unnest([printf('%d-%02d', source_year, source_month), source_year::VARCHAR, 'all'])
            AS period
    FROM raw_trips)
GROUP BY period
ORDER BY period
