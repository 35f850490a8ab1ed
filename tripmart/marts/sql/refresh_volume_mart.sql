SELECT year, month, part_of_day, count(*) AS trips, sum(revenue) AS revenue,
    delivered_at IS NOT NULL AS refreshed
FROM (${reloaded_trips})
JOIN (${time_slots}) ON hour = pickup_hour AND day_of_week = pickup_dayofweek
GROUP BY ALL
