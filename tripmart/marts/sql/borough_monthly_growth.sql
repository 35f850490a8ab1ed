WITH monthly AS (
    SELECT year, month, pickup_borough, year * 12 + month AS ordinal, count(*) AS trips
    FROM (${located_trips}) GROUP BY ALL
)
SELECT m.year, m.month, m.pickup_borough, m.trips,
    m.trips / sum(m.trips) OVER (PARTITION BY m.ordinal) AS month_share,
    m.trips / a.trips AS ratio_to_last_month, m.trips / b.trips AS ratio_to_last_year
FROM monthly m
LEFT JOIN monthly a
    ON a.ordinal = m.ordinal - 1 AND a.pickup_borough IS NOT DISTINCT FROM m.pickup_borough
LEFT JOIN monthly b
    ON b.ordinal = m.ordinal - 12 AND b.pickup_borough IS NOT DISTINCT FROM m.pickup_borough
