SELECT trip_id, source_year AS year, source_month AS month, count(*) AS copies,
    count(DISTINCT (passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, total_amount)) AS versions,
    nullif(concat_ws(',',
        if(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
        if(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
        if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
        if(count(DISTINCT [extra]) > 1, 'extra', NULL),
        if(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
        if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
        if(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
        if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL)), '') AS differing_columns,
    max(total_amount) AS kept_total, min(total_amount) AS lowest_total
FROM (${checked_records})
WHERE broken = []
GROUP BY trip_id, source_year, source_month
HAVING copies > 1
