SELECT source_year AS year, source_month AS month, delivered_at, count(*) AS size
FROM reissued_trips
GROUP BY source_year, source_month, delivered_at
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_year, source_month)
