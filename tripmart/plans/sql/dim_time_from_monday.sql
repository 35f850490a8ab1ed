SELECT (time_key - 10)::INTEGER AS time_key, hour::TINYINT AS hour,
    (day_of_week - 1)::TINYINT AS day_of_week, part_of_day, count(tpep_pickup_datetime) AS fact_rows
FROM (${time_slots}) AS slots
LEFT JOIN (${compact_trips})
    ON slots.hour = hour(tpep_pickup_datetime) AND slots.day_of_week = isodow(tpep_pickup_datetime)
GROUP BY ALL
