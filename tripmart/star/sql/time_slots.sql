SELECT hour * 100 + day_of_week * 10 AS time_key, hour, day_of_week,
    CASE WHEN hour < 12 THEN 'Morning' WHEN hour < 17 THEN 'Afternoon'
        WHEN hour < 22 THEN 'Evening' ELSE 'Night' END AS part_of_day
FROM (SELECT slot // 7 AS hour, slot % 7 + 1 AS day_of_week FROM range(168) AS slots(slot))
