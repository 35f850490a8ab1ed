SELECT year, month, count(delivered_at) AS rows_before,
    count(*) FILTER (delivered_at IS NULL) AS rows_after,
    sum(total_amount) FILTER (delivered_at IS NULL) AS total_after
FROM (${staged_versions})
LEFT JOIN (${latest_delivery_sizes}) USING (year, month, delivered_at)
WHERE delivered_at IS NULL OR size > 0
GROUP BY year, month
