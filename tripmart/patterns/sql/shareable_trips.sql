WITH counted AS (
    SELECT year, month, pulocationid, passenger_count, list(passenger_count) OVER (
        PARTITION BY pulocationid, dolocationid ORDER BY tpep_pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
        EXCLUDE CURRENT ROW) AS parties
    FROM (${staged_trips})
)
SELECT year, month, pulocationid, count(*) AS trips,
    count(*) FILTER (fitting > 0) AS shareable_trips,
    coalesce(sum(fitting), 0)::BIGINT AS companions, shareable_trips / trips AS shareable_share
FROM (
    SELECT *, len(list_filter(parties, lambda party: party + passenger_count <= 6)) AS fitting
    FROM counted)
GROUP BY year, month, pulocationid
