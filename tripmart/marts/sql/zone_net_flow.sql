WITH staged AS (${staged_trips}),
movements AS (
    SELECT pulocationid AS location_id, pickup_hour AS hour, 'out' AS way FROM staged
    UNION ALL
    SELECT dolocationid, hour(tpep_dropoff_datetime)::INTEGER, 'in' FROM staged
)
SELECT location_id, hour, count(*) FILTER (way = 'out') AS pickups,
    count(*) FILTER (way = 'in') AS dropoffs, dropoffs - pickups AS net_inflow,
    sum(net_inflow) OVER (PARTITION BY location_id ORDER BY hour)::BIGINT AS running_inflow
FROM (SELECT location_id, unnest(range(24))::INTEGER AS hour FROM movements GROUP BY location_id)
LEFT JOIN movements USING (location_id, hour)
GROUP BY location_id, hour
