SELECT vendorid, pickup_borough, count(*) AS trips, avg((tip_amount > 0)::INTEGER) AS tipped_share,
    avg(tip_rate) AS mean_tip_rate,
    quantile_cont(tip_rate::DOUBLE, 0.25) AS p25, quantile_cont(tip_rate::DOUBLE, 0.5) AS p50,
    quantile_cont(tip_rate::DOUBLE, 0.75) AS p75, quantile_cont(tip_rate::DOUBLE, 0.95) AS p95
FROM (${located_trips})
WHERE payment_type = 1 AND tip_amount IS NOT NULL
GROUP BY ALL
