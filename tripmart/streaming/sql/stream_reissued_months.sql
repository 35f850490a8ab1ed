SELECT year, month, delivered_at, count(*) AS trips,
    sum(total_amount) AS total_amount, sum(revenue) AS revenue
FROM (${staged_versions})
GROUP BY year, month, delivered_at
QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY year, month)
