-- Rows, negative durations and nulls in all twelve months of each source year.
SELECT source_year AS year, source_month AS month, count(present) AS row_count,
    count(present) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_rows,
    count(present) FILTER (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL)
        AS null_time_rows,
    MAP {
        'tpep_pickup_datetime': row_count - count(tpep_pickup_datetime),
        'tpep_dropoff_datetime': row_count - count(tpep_dropoff_datetime),
        'trip_distance': row_count - count(if(isnan(trip_distance), NULL, trip_distance)),
        'fare_amount': row_count - count(if(isnan(fare_amount), NULL, fare_amount)),
        'total_amount': row_count - count(if(isnan(total_amount), NULL, total_amount)),
        'pulocationid': row_count - count(pulocationid),
        'dolocationid': row_count - count(dolocationid)} AS nulls
FROM (SELECT source_year, unnest(range(1, 13))::INTEGER AS source_month FROM raw_trips GROUP BY 1)
LEFT JOIN (SELECT *, 1 AS present FROM raw_trips) USING (source_year, source_month)
GROUP BY source_year, source_month
