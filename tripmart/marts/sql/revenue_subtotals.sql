SELECT period, grouping(pickup_borough) = 0 AS by_borough,
    grouping(payment_type_name) = 0 AS by_payment, pickup_borough, payment_type_name,
    count(*) AS trips, count(DISTINCT (pulocationid, dolocationid)) AS routes,
    sum(revenue) AS revenue
FROM (
    SELECT *, unnest([
        strftime(pickup, '%Y-%m'), year || '-Q' || quarter(pickup), year::VARCHAR, 'all']) AS period
    FROM (${located_trips}))
GROUP BY period, CUBE (pickup_borough, payment_type_name)
