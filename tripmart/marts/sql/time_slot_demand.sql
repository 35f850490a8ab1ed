SELECT time_key, hour, day_of_week, part_of_day, count(trip_id) AS trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers, sum(revenue) AS revenue,
    avg(trip_duration_minutes) AS mean_minutes, median(avg_speed_mph::DOUBLE) AS median_speed_mph
FROM (${time_slots})
LEFT JOIN (${staged_trips}) ON hour = pickup_hour AND day_of_week = pickup_dayofweek
GROUP BY ALL
