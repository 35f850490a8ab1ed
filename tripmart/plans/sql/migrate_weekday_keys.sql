WITH days AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT make_date(year, month, 1) AS first_day FROM stored_facts)
),
keys AS (
    SELECT year(day) AS year, month(day) AS month, dayofyear(day) AS pickup_date_id,
        hour * 100 + (dayofweek(day) + 1) * 10 AS current_key,
        unnest(['current', 'legacy']) AS form,
        hour * 100 + unnest([dayofweek(day) + 1, isodow(day) - 1]) * 10 AS pickup_time_id
    FROM days, range(24) AS hours(hour)
)
SELECT trip_id, facts.year, facts.month, facts.pickup_date_id, facts.pickup_time_id AS old_time_id,
    coalesce(form, 'undecided') AS key_form,
    coalesce(current_key, facts.pickup_time_id)::INTEGER AS pickup_time_id
FROM stored_facts AS facts LEFT JOIN keys USING (year, month, pickup_date_id, pickup_time_id)
