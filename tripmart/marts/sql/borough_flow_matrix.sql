WITH flows AS (
    SELECT pickup_weekend, pickup_borough, dropoff_borough,
        count(*) AS trips, sum(revenue) AS revenue, sum(tolls_amount) AS tolls
    FROM (${located_trips}) GROUP BY ALL
)
SELECT f.pickup_weekend, f.pickup_borough, f.dropoff_borough, f.trips,
    coalesce(back.trips, 0) AS reverse_trips,
    f.trips / sum(f.trips) OVER (PARTITION BY f.pickup_weekend, f.pickup_borough) AS origin_share,
    f.revenue, f.tolls
FROM flows f
LEFT JOIN flows back ON back.pickup_weekend = f.pickup_weekend
    AND back.pickup_borough IS NOT DISTINCT FROM f.dropoff_borough
    AND back.dropoff_borough IS NOT DISTINCT FROM f.pickup_borough
