WITH records AS (
    SELECT vendorid,
        (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            try_cast(ratecodeid AS INTEGER), try_cast(payment_type AS INTEGER)) AS trip,
        date_diff('month', tpep_pickup_datetime, make_date(source_year, source_month, 1))::INTEGER
            AS months_late,
        row_number() OVER (PARTITION BY trip ORDER BY months_late) AS arrival
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT vendorid, months_late, count(*) AS raw_rows,
    count(*) FILTER (arrival = 1) AS first_arrivals,
    sum(first_arrivals) OVER (PARTITION BY vendorid ORDER BY months_late)
        / sum(first_arrivals) OVER (PARTITION BY vendorid) AS arrived_share
FROM records
GROUP BY vendorid, months_late
