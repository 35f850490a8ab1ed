SELECT year, rate_code_name, floor(least(trip_distance, 30))::INTEGER AS mile_band,
    count(*) AS trips,
    quantile_cont(fare_amount::DOUBLE, 0.1) AS fare_p10,
    quantile_cont(fare_amount::DOUBLE, 0.5) AS fare_p50,
    quantile_cont(fare_amount::DOUBLE, 0.9) AS fare_p90,
    avg(fare_per_mile) AS mean_fare_per_mile, avg(fare_per_minute) AS mean_fare_per_minute
FROM (${staged_trips}) GROUP BY ALL
