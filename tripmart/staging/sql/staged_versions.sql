-- The original files (null delivered_at) and all deliveries, each staged on its own.
WITH all_files AS (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM reissued_trips),
survivors AS (
    WITH raw_trips AS (SELECT * FROM all_files)
    SELECT * FROM (${checked_records}) WHERE broken = []
    QUALIFY row_number() OVER (PARTITION BY trip_id, delivered_at ORDER BY ${survivor_order}) = 1
)
SELECT ${narrowed_columns} FROM (SELECT ${staged_columns}, delivered_at FROM survivors)
