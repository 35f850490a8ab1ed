WITH outcomes AS (
    SELECT year, month,
        unnest(['passengers', 'distance', 'fare', 'total', 'duration', 'pickup_zone',
            'dropoff_zone', 'period']) AS rule,
        unnest([
            passenger_count BETWEEN 1 AND 6,
            if(isnan(trip_distance), NULL, trip_distance) > 0,
            if(isnan(fare_amount), NULL, fare_amount) > 0,
            if(isnan(total_amount), NULL, total_amount) > 0,
            trip_duration_minutes BETWEEN 1 AND 120,
            pickup_location_id BETWEEN 1 AND 265,
            dropoff_location_id BETWEEN 1 AND 265,
            pickup_date_id BETWEEN dayofyear(make_date(year, month, 1))
                AND dayofyear(last_day(make_date(year, month, 1)))]) AS met
    FROM stored_facts
)
SELECT year, month, rule, count(*) AS fact_rows,
    count(*) FILTER (met IS NOT TRUE) AS violations, violations = 0 AS passed
FROM outcomes GROUP BY year, month, rule
