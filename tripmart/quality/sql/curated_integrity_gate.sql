WITH calendar AS (
    SELECT year, unnest(range(1, 13))::INTEGER AS month FROM stored_facts GROUP BY year
),
checks AS (
    SELECT *, unnest(['payment_type_id', 'pickup_location_id', 'dropoff_location_id',
        'pickup_time_id', 'pickup_date_id']) AS foreign_key
    FROM calendar
)
SELECT year, month, 'orphan_keys' AS check_name, foreign_key AS subject,
    count(fact_rows)::DOUBLE AS observed, 0::DOUBLE AS threshold, observed = 0 AS passed
FROM checks LEFT JOIN (${orphan_keys}) USING (year, month, foreign_key)
GROUP BY year, month, foreign_key
