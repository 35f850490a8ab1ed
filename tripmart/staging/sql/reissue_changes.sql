WITH versions AS (${staged_versions}),
deliveries AS (
    SELECT source_year AS year, source_month AS month, delivered_at,
        lag(delivered_at) OVER (PARTITION BY source_year, source_month ORDER BY delivered_at)
            AS replaces
    FROM (SELECT DISTINCT source_year, source_month, delivered_at FROM reissued_trips)
),
earlier AS (
    SELECT v.* REPLACE (d.delivered_at AS delivered_at)
    FROM versions v JOIN deliveries d
        ON v.year = d.year AND v.month = d.month AND v.delivered_at IS NOT DISTINCT FROM d.replaces
),
compared AS (
    SELECT year, month, delivered_at, trip_id,
        o.total_amount AS old_total, n.total_amount AS new_total,
        concat_ws(',',
            if(o.passenger_count IS DISTINCT FROM n.passenger_count, 'passenger_count', NULL),
            if(o.trip_distance IS DISTINCT FROM n.trip_distance, 'trip_distance', NULL),
            if(o.fare_amount IS DISTINCT FROM n.fare_amount, 'fare_amount', NULL),
            if(o.extra IS DISTINCT FROM n.extra, 'extra', NULL),
            if(o.mta_tax IS DISTINCT FROM n.mta_tax, 'mta_tax', NULL),
            if(o.tip_amount IS DISTINCT FROM n.tip_amount, 'tip_amount', NULL),
            if(o.tolls_amount IS DISTINCT FROM n.tolls_amount, 'tolls_amount', NULL),
            if(o.total_amount IS DISTINCT FROM n.total_amount, 'total_amount', NULL)) AS differences
    FROM earlier o FULL JOIN (SELECT * FROM versions WHERE delivered_at IS NOT NULL) n
        USING (year, month, delivered_at, trip_id)
)
SELECT year, month, delivered_at, trip_id,
    CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
        ELSE 'amended' END AS change_type,
    if(change_type = 'amended', differences, NULL) AS changed_columns, old_total, new_total
FROM compared
WHERE differences <> ''
