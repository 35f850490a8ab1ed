WITH windowed AS (
    SELECT borough AS pickup_borough, total_amount,
        time_bucket(INTERVAL 15 MINUTES, pickup) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM (${checked_records}) LEFT JOIN zone_lookup ON locationid = pulocationid
    WHERE broken = []
)
SELECT pickup_borough, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS reports, sum(total_amount) AS takings
FROM windowed GROUP BY ALL
