WITH offered AS (
    SELECT source_year AS year, source_month AS month, bool_or(delivered_at IS NOT NULL) AS reissued
    FROM (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM reissued_trips) GROUP BY ALL
),
earlier AS (SELECT year, month, count(*) AS size FROM (${staged_trips}) GROUP BY ALL),
later AS (
    SELECT year, month, delivered_at, count(*) AS size, sum(revenue) AS revenue_after
    FROM (${reloaded_trips}) GROUP BY ALL
)
SELECT year, month,
    CASE WHEN NOT reissued THEN 'untouched' WHEN delivered_at IS NULL THEN 'empty_delivery'
        WHEN earlier.size IS NULL THEN 'added' ELSE 'replaced' END AS action,
    coalesce(earlier.size, 0) AS rows_before, coalesce(later.size, 0) AS rows_after, revenue_after
FROM offered LEFT JOIN earlier USING (year, month) LEFT JOIN later USING (year, month)
