SELECT pulocationid, dolocationid, part_of_day, count(*) AS trips,
    quantile_cont(trip_duration_minutes::DOUBLE, 0.5) AS minutes_p50,
    quantile_cont(trip_duration_minutes::DOUBLE, 0.95) AS minutes_p95,
    quantile_cont(avg_speed_mph::DOUBLE, 0.5) AS speed_p50,
    minutes_p95 / minutes_p50 AS delay_ratio
FROM (${located_trips})
GROUP BY pulocationid, dolocationid, part_of_day
