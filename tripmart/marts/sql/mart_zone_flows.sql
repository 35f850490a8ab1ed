SELECT pickup_borough, row_number() OVER by_trips::INTEGER AS flow_rank,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    pickup_zone, dropoff_zone, count(*) AS trips
FROM (${located_trips})
GROUP BY pickup_borough, pulocationid, dolocationid, pickup_zone, dropoff_zone
WINDOW by_trips AS (PARTITION BY pickup_borough ORDER BY count(*) DESC, pulocationid, dolocationid)
QUALIFY flow_rank <= 10
