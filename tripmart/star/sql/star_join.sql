SELECT f.trip_id, f.year, f.month,
    CASE WHEN pickup_date_id BETWEEN 1 AND dayofyear(make_date(f.year, 12, 31))
        THEN make_date(f.year, 1, 1) + (pickup_date_id - 1) END AS full_date,
    quarter(full_date)::INTEGER AS quarter, monthname(full_date) AS month_name,
    dayname(full_date) AS day_name, (isodow(full_date) >= 6)::INTEGER AS weekend,
    s.hour, s.part_of_day,
    p.borough AS pickup_borough, p.zone_name AS pickup_zone,
    d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
    ${payment_labels}[payment_type_id] AS payment_type, (payment_type = 'Cash')::BIGINT AS is_cash,
    vendor_id, trip_distance, revenue, total_amount
FROM stored_facts f
LEFT JOIN (${time_slots}) s ON s.time_key = f.pickup_time_id
LEFT JOIN zone_lookup p ON p.locationid = f.pickup_location_id
LEFT JOIN zone_lookup d ON d.locationid = f.dropoff_location_id
