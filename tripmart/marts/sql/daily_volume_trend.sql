WITH staged AS (${staged_trips}),
days AS (
    SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))
        ::DATE AS full_date
    FROM staged GROUP BY year
),
daily AS (
    SELECT full_date, count(trip_id) AS trips, coalesce(sum(revenue), 0) AS revenue
    FROM days LEFT JOIN staged ON tpep_pickup_datetime::DATE = full_date GROUP BY full_date
)
SELECT *,
    (SELECT avg(trips) FROM daily WHERE full_date BETWEEN d.full_date - 6 AND d.full_date)
        AS mean_trips_7d,
    (SELECT trips FROM daily WHERE full_date = d.full_date - 7) AS trips_week_before,
    sum(trips) OVER year_to_date::BIGINT AS trips_ytd,
    sum(revenue) OVER year_to_date AS revenue_ytd
FROM daily d
WINDOW year_to_date AS (PARTITION BY year(full_date) ORDER BY full_date)
