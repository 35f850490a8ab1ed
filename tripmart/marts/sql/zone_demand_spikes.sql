WITH hourly AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
    FROM (${staged_trips}) GROUP BY ALL
),
comparisons AS (SELECT *, hour_start - to_days(unnest([7, 14, 21, 28])) AS earlier FROM hourly)
SELECT c.pulocationid, c.hour_start, c.trips, count(*)::INTEGER AS baseline_days,
    avg(coalesce(h.trips, 0)) AS baseline, (c.trips - baseline) / sqrt(baseline + 1) AS score
FROM comparisons c
LEFT JOIN hourly h ON h.pulocationid = c.pulocationid AND h.hour_start = c.earlier
WHERE c.earlier::DATE IN (SELECT hour_start::DATE FROM hourly)
GROUP BY c.pulocationid, c.hour_start, c.trips
HAVING score >= 3
