WITH first_run AS (SELECT source_year, source_month, count(*) AS size FROM raw_trips GROUP BY ALL),
second_run AS (
    SELECT year AS source_year, month AS source_month, size FROM (${latest_delivery_sizes})
),
calendar AS (
    SELECT source_year, unnest(range(1, 13)) AS source_month
    FROM (SELECT source_year FROM first_run UNION SELECT source_year FROM second_run)
)
SELECT printf('%04d-%02d', source_year, source_month) AS period,
    CASE WHEN a.size > 0 THEN 1 WHEN b.size > 0 THEN 2 END AS landed_in_run,
    CASE WHEN a.size > 0 AND b.size > 0 THEN 'skipped' WHEN a.size > 0 THEN 'kept'
        WHEN b.size > 0 THEN 'landed' ELSE 'missing' END AS status,
    coalesce(a.size, b.size, 0) AS raw_rows
FROM calendar
LEFT JOIN first_run a USING (source_year, source_month)
LEFT JOIN second_run b USING (source_year, source_month)
