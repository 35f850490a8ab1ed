WITH observations AS (
    SELECT make_date(year, month, 1) AS period,
        unnest(['trip_distance', 'fare_amount', 'trip_duration_minutes']) AS measure,
        unnest([trip_distance, fare_amount, trip_duration_minutes]) AS value
    FROM (${staged_trips})
),
comparisons AS (
    SELECT period AS later, lag(period) OVER (ORDER BY period) AS earlier
    FROM observations GROUP BY period QUALIFY earlier IS NOT NULL
),
cumulative AS (
    SELECT later, earlier, measure,
        count(*) FILTER (period = later) OVER up_to AS later_so_far,
        count(*) FILTER (period = earlier) OVER up_to AS earlier_so_far,
        count(*) FILTER (period = later) OVER whole AS trips,
        count(*) FILTER (period = earlier) OVER whole AS previous_trips
    FROM (SELECT *, unnest([later, earlier]) AS period FROM comparisons)
    JOIN observations USING (period)
    WINDOW whole AS (PARTITION BY later, measure),
        up_to AS (PARTITION BY later, measure ORDER BY value)
)
SELECT year(later)::INTEGER AS year, month(later)::INTEGER AS month, measure,
    strftime(earlier, '%Y-%m') AS previous_period, trips, previous_trips,
    max(abs(later_so_far / trips - earlier_so_far / previous_trips)) AS max_gap
FROM cumulative GROUP BY ALL
