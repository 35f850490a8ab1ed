-- New York is four or five hours behind UTC. A reading holds if it leads back to the same time.
WITH records AS (
    SELECT *, date_trunc('second', tpep_pickup_datetime) AS pickup,
        date_trunc('second', tpep_dropoff_datetime) AS dropoff,
        date_diff('second', pickup, dropoff) AS seconds,
        [h FOR h IN [4, 5] IF timezone('America/New_York', timezone('UTC', pickup + to_hours(h)))
            = pickup] AS starts,
        [h FOR h IN [4, 5] IF timezone('America/New_York', timezone('UTC', dropoff + to_hours(h)))
            = dropoff] AS ends
    FROM (SELECT 'raw_trips' AS source_table, * FROM raw_trips
        UNION ALL SELECT 'raw_trips_recent', * FROM raw_trips_recent)
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
),
read AS (
    SELECT *, flatten([[seconds + 3600 * (b - a) FOR b IN ends] FOR a IN starts]) AS readings
    FROM records
)
SELECT source_table, source_year, source_month, vendorid, tpep_pickup_datetime,
    tpep_dropoff_datetime, pulocationid, dolocationid,
    CASE WHEN len(readings) = 0 THEN 'skipped_time' WHEN len(readings) > 1 THEN 'ambiguous_time'
        ELSE 'crosses_change' END AS finding,
    seconds / 60 AS wall_minutes,
    coalesce(list_min([s FOR s IN readings IF s >= 0]), list_max(readings)) / 60 AS true_minutes,
    wall_minutes <> true_minutes AS distorted,
    CASE (true_minutes BETWEEN 1 AND 120)::INTEGER - (wall_minutes BETWEEN 1 AND 120)::INTEGER
        WHEN 1 THEN 'wrongly_rejected' WHEN -1 THEN 'wrongly_accepted' WHEN 0 THEN 'none'
    END AS effect
FROM read
WHERE readings <> [seconds]
