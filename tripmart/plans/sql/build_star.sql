SELECT trip_id, year, month, pickup::DATE AS full_date, quarter(pickup)::INTEGER AS quarter,
    monthname(pickup) AS month_name, day(pickup)::INTEGER AS day, dayname(pickup) AS day_name,
    pickup_dayofweek AS day_of_week, pickup_weekend AS weekend, pickup_hour::BIGINT AS hour,
    part_of_day, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
    ${payment_labels}[t.payment_type] AS payment_type,
    (${payment_labels}[t.payment_type] = 'Cash')::BIGINT AS is_cash, revenue
FROM (${located_trips}) t
