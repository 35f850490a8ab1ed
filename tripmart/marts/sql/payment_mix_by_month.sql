WITH staged AS (${staged_trips}),
grid AS (
    SELECT year, month, count(*) AS month_trips, unnest(range(7)) AS payment_key
    FROM staged GROUP BY year, month
)
SELECT g.year, g.month, payment_key, ${payment_labels}[payment_key] AS payment_type,
    (payment_key = 2)::BIGINT AS is_cash, count(trip_id) AS trips, sum(revenue) AS revenue,
    count(trip_id) / month_trips AS trip_share
FROM grid g
LEFT JOIN staged s ON s.year = g.year AND s.month = g.month AND s.payment_type = payment_key
GROUP BY g.year, g.month, payment_key, month_trips
