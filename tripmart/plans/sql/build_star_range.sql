WITH all_layouts AS (${union_drifted_months}),
trips AS (WITH raw_trips AS (SELECT * FROM all_layouts) SELECT * FROM (${staged_trips})),
days AS (
    SELECT unnest(generate_series(min(first_day), last_day(max(first_day)), INTERVAL 1 DAY))::DATE
        AS full_date
    FROM (SELECT make_date(source_year, source_month, 1) AS first_day FROM all_layouts)
)
SELECT full_date, year(full_date)::INTEGER AS year, dayofyear(full_date)::INTEGER AS date_key,
    count(trip_id) AS trips, sum(revenue) AS revenue
FROM days LEFT JOIN trips ON tpep_pickup_datetime::DATE = full_date
GROUP BY full_date
