WITH gaps AS (
    SELECT *, total_amount - list_reduce(
        list_transform(
            [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                congestion_surcharge, airport_fee],
            lambda charge: coalesce(if(isnan(charge), NULL, charge), 0)),
        lambda so_far, charge: so_far + charge) AS gap
    FROM raw_trips WHERE NOT isnan(total_amount)
)
SELECT source_year, source_month, vendorid, count(*) AS checked_rows,
    count(*) FILTER (isfinite(gap) AND gap > 0.005) AS over_rows,
    count(*) FILTER (isfinite(gap) AND gap < -0.005) AS under_rows,
    coalesce(sum(gap) FILTER (isfinite(gap) AND gap > 0.005), 0) AS over_amount,
    coalesce(sum(-gap) FILTER (isfinite(gap) AND gap < -0.005), 0) AS under_amount
FROM gaps GROUP BY ALL
