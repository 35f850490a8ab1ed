WITH raw AS (
    SELECT printf('%04d-%02d', source_year, source_month) AS period,
        if(isnan(payment_type), NULL, payment_type) AS payment,
        if(isnan(ratecodeid), NULL, ratecodeid) AS rate
    FROM (FROM raw_trips UNION ALL BY NAME FROM raw_trips_wide
        UNION ALL BY NAME FROM raw_trips_text UNION ALL BY NAME FROM raw_trips_renamed)
),
unlisted(column_name, code, period) AS (
    SELECT 'payment_type', payment, period FROM raw
    WHERE (trunc(payment) BETWEEN 0 AND 6) IS NOT TRUE
    UNION ALL
    SELECT 'ratecodeid', rate, period FROM raw
    WHERE (trunc(rate) IN (1, 2, 3, 4, 5, 6, 99)) IS NOT TRUE
)
SELECT column_name, code, count(*) AS raw_rows, count(DISTINCT period) AS months,
    min(period) AS first_period, max(period) AS last_period
FROM unlisted GROUP BY ALL
