WITH instants AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, count(*) AS trips,
        pickup - lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) AS gap
    FROM (${staged_trips}) GROUP BY pulocationid, pickup
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 600 SECONDS)
        OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell
    FROM instants
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
    sum(trips)::BIGINT AS trips
FROM numbered GROUP BY pulocationid, spell
