SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers, sum(revenue) AS revenue
FROM (${staged_trips}) GROUP BY ALL
