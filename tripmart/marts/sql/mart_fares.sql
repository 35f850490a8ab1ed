SELECT ${payment_labels}[t.payment_type] AS payment_type, pickup_borough,
    count(*) AS trips, sum(revenue) AS revenue, avg(fare_amount) AS mean_fare,
    sum(coalesce(tip_amount, 0)) / nullif(sum(fare_amount), 0) AS tip_share
FROM (${located_trips}) t GROUP BY 1, 2
