WITH staged AS (${staged_trips}),
grid AS (SELECT *, unnest((SELECT list(DISTINCT year) FROM staged)) AS year FROM zone_lookup),
demand AS (
    SELECT g.year, locationid, borough, zone_name, count(trip_id) AS trips,
        count(DISTINCT tpep_pickup_datetime::DATE) AS active_days, sum(revenue) AS revenue
    FROM grid g LEFT JOIN staged s ON s.year = g.year AND pulocationid = locationid
    GROUP BY ALL
)
SELECT demand.*, row_number() OVER by_demand::INTEGER AS demand_rank,
    sum(trips) OVER by_demand / year_trips AS cumulative_share
FROM demand JOIN (SELECT year, count(*) AS year_trips FROM staged GROUP BY year) USING (year)
WINDOW by_demand AS (PARTITION BY year ORDER BY trips DESC, locationid)
