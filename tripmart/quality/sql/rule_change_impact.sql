-- The proposal admits 0 to 6 passengers and 2 to 180 minutes.
WITH records AS (
    SELECT *, fare_amount + extra + tip_amount AS revenue, broken = [] AS valid_now,
        list_has_all(['passengers', 'duration'], broken) AND passenger_count BETWEEN 0 AND 6
            AND seconds BETWEEN 120 AND 10800 AS valid_then
    FROM (${checked_records})
),
current_trips AS (
    SELECT * FROM records WHERE valid_now
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ${survivor_order}) = 1
),
proposed_trips AS (
    SELECT * FROM records WHERE valid_then
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ${survivor_order}) = 1
)
SELECT source_year AS year, source_month AS month,
    count(c.trip_id) AS current_trips, count(p.trip_id) AS proposed_trips,
    count(*) - count(c.trip_id) AS gained_trips, count(*) - count(p.trip_id) AS lost_trips,
    sum(c.revenue) AS current_revenue, sum(p.revenue) AS proposed_revenue
FROM current_trips c FULL JOIN proposed_trips p USING (source_year, source_month, trip_id)
GROUP BY source_year, source_month
