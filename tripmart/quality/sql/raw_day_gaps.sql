WITH days AS (
    SELECT source_year, source_month,
        unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS full_date
    FROM (
        SELECT DISTINCT source_year, source_month,
            make_date(source_year, source_month, 1) AS first_day
        FROM raw_trips)
),
sizes AS (
    SELECT source_year, source_month, tpep_pickup_datetime::DATE AS full_date, count(*) AS size
    FROM raw_trips GROUP BY ALL
)
SELECT source_year, source_month, full_date, coalesce(size, 0) AS raw_rows,
    median(size) OVER (PARTITION BY source_year, source_month) AS typical_rows
FROM days LEFT JOIN sizes USING (source_year, source_month, full_date)
QUALIFY size IS NULL OR size * 4 < typical_rows
