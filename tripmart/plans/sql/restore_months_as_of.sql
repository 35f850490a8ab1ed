WITH history AS (
    SELECT year, month, delivered_at, count(*) AS size, sum(revenue) AS revenue,
        coalesce(delivered_at, '-infinity') AS since
    FROM (${staged_versions}) GROUP BY year, month, delivered_at
),
restored AS (
    SELECT * FROM history WHERE since <= TIMESTAMP '2024-07-01'
    QUALIFY since = max(since) OVER (PARTITION BY year, month)
)
SELECT year, month, versions, rows_before, coalesce(size, 0) AS rows_after,
    delivered_at AS restored_delivery, revenue AS revenue_after
FROM (
    SELECT year, month, count(*) AS versions, arg_max(size, since) AS rows_before
    FROM history GROUP BY ALL)
LEFT JOIN restored USING (year, month)
