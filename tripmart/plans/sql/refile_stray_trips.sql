WITH strays AS (
    SELECT trip_id, year(pickup)::INTEGER AS year, month(pickup)::INTEGER AS month, total_amount,
        min(date_diff('month', pickup, make_date(source_year, source_month, 1)))
            OVER (PARTITION BY trip_id)::INTEGER AS months_late
    FROM (${checked_records}) WHERE broken = ['period']
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ${survivor_order}) = 1
)
SELECT ${narrowed_columns},
    CASE WHEN trip_id IN (SELECT trip_id FROM (${staged_trips})) THEN 'already_staged'
        WHEN year NOT IN (SELECT source_year FROM raw_trips) THEN 'out_of_range'
        ELSE 'refiled' END AS outcome
FROM strays
