SELECT t.trip_id, t.year, t.month, t.total_amount, t.revenue,
    count(*) AS reversal_rows, max(abs(r.total_amount)) AS refund,
    refund >= t.total_amount::DOUBLE - 0.005 AS fully_reversed
FROM (${staged_trips}) t
JOIN raw_trips r USING (tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
WHERE r.total_amount < 0 AND r.vendorid IS NOT DISTINCT FROM t.vendorid
GROUP BY t.trip_id, t.year, t.month, t.total_amount, t.revenue
