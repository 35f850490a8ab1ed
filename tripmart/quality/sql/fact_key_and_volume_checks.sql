WITH monthly AS (
    SELECT *
    FROM (SELECT year, unnest(range(1, 13))::INTEGER AS month FROM stored_facts GROUP BY year)
    LEFT JOIN (SELECT year, month, trip_id, count(*) AS copies FROM stored_facts GROUP BY ALL)
        USING (year, month)
),
findings(year, month, check_name, subject, observed, threshold) AS (
    SELECT year, month, 'key_unique', 'trip_id',
        count(trip_id) FILTER (copies > 1)::DOUBLE, 0::DOUBLE
    FROM monthly GROUP BY year, month
    UNION ALL
    SELECT year, month, 'key_not_null', 'trip_id',
        coalesce(sum(copies) FILTER (trip_id IS NULL), 0), 0
    FROM monthly GROUP BY year, month
    UNION ALL
    SELECT year, month, 'min_rows', 'all', coalesce(sum(copies), 0), 100000
    FROM monthly GROUP BY year, month
    UNION ALL
    SELECT year, 0, 'cross_month_duplicates', 'trip_id', count(*) FILTER (copies > 1), 0
    FROM (SELECT year, trip_id, count(*) AS copies FROM stored_facts GROUP BY ALL) GROUP BY year
)
SELECT *, if(check_name = 'min_rows', observed >= threshold, observed = 0) AS passed FROM findings
