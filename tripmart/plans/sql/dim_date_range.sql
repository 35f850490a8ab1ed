WITH days AS (
    SELECT unnest(generate_series(min(first_day), last_day(max(first_day)), INTERVAL 1 DAY))::DATE
        AS full_date
    FROM (SELECT make_date(source_year, source_month, 1) AS first_day FROM raw_trips)
)
SELECT row_number() OVER (ORDER BY full_date)::INTEGER AS date_id, full_date,
    year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
    month(full_date)::INTEGER AS month, monthname(full_date) AS month_name,
    day(full_date)::INTEGER AS day, dayname(full_date) AS day_name,
    (isodow(full_date) - 1)::INTEGER AS day_of_week, (isodow(full_date) >= 6)::INTEGER AS weekend
FROM days
