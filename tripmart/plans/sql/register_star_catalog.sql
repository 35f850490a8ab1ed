SELECT 'fact_trips' AS table_name, printf('%04d-%02d', year, month) AS period,
    count(*) AS row_count, 24 AS column_count
FROM stored_facts GROUP BY year, month
UNION ALL
SELECT 'dim_date', 'all', coalesce(sum(dayofyear(make_date(year, 12, 31))), 0)::BIGINT, 10
FROM (SELECT DISTINCT year FROM stored_facts)
UNION ALL SELECT 'dim_time', 'all', 168, 4
UNION ALL SELECT 'dim_location', 'all', count(*), 3 FROM zone_lookup
UNION ALL SELECT 'dim_payment', 'all', 7, 4
