-- All ids and sorted measures of each month and borough, which quantiles and samples come from.
SELECT year, month, pickup_borough, list(trip_id) AS ids,
    count(*) FILTER (day(pickup) <= 15) AS early,
    list_sort(list(fare_amount)) AS fare_amount,
    list_sort(list(trip_distance)) AS trip_distance,
    list_sort(list(trip_duration_minutes)) AS trip_duration_minutes,
    list_sort(list(avg_speed_mph)) AS avg_speed_mph
FROM (${located_trips})
GROUP BY ALL
