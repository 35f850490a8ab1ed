WITH calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT make_date(source_year, source_month, 1) AS first_day FROM raw_trips)
),
verdicts AS (
    SELECT first_day, coalesce(row_count, 0) AS raw_rows,
        CASE WHEN raw_rows = 0 THEN 'source_present' WHEN raw_rows < 100 THEN 'min_rows'
            ELSE coalesce(string_split(failures, ',')[1], 'staged') END AS status
    FROM calendar LEFT JOIN (${raw_content_failures}) ON first_day = make_date(year, month, 1)
)
SELECT strftime(first_day, '%Y-%m') AS period, status, raw_rows,
    count(total_amount) AS staged_rows, sum(total_amount) AS total_amount
FROM verdicts
LEFT JOIN (${compact_trips}) ON if(status = 'staged', first_day, NULL) = make_date(year, month, 1)
GROUP BY first_day, status, raw_rows
