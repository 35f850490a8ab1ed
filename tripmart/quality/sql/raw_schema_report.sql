WITH stored AS (
    SELECT 'raw_trips' AS source_table, * FROM (DESCRIBE raw_trips)
    UNION ALL SELECT 'raw_trips_wide', * FROM (DESCRIBE raw_trips_wide)
    UNION ALL SELECT 'raw_trips_text', * FROM (DESCRIBE raw_trips_text)
    UNION ALL SELECT 'raw_trips_renamed', * FROM (DESCRIBE raw_trips_renamed)
),
expected AS (
    SELECT source_table,
        unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid',
            'trip_distance', 'fare_amount', 'total_amount', 'passenger_count']) AS column_name,
        unnest(['timestamp_ntz', 'timestamp_ntz', 'int', 'int',
            'double', 'double', 'double', 'double']) AS expected_type
    FROM stored GROUP BY source_table
)
SELECT e.source_table, e.column_name, e.column_name <> 'passenger_count' AS required, expected_type,
    CASE column_type WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS actual_type,
    CASE WHEN actual_type IS NULL THEN 'missing'
        WHEN actual_type = expected_type OR (NOT required AND actual_type LIKE '%int') THEN 'ok'
        ELSE 'wrong_type' END AS status
FROM expected e
LEFT JOIN stored s ON s.source_table = e.source_table AND lower(s.column_name) = e.column_name
