WITH stacked AS (
    SELECT 'raw_trips' AS source_table, * FROM raw_trips
    UNION ALL BY NAME
    SELECT 'raw_trips_wide' AS source_table, * FROM raw_trips_wide
    UNION ALL BY NAME
    SELECT 'raw_trips_text' AS source_table,
        * REPLACE (times[1] AS tpep_pickup_datetime, times[2] AS tpep_dropoff_datetime)
    FROM (${parsed_text_rows})
    UNION ALL BY NAME
    SELECT 'raw_trips_renamed' AS source_table, *,
        pickup_zone_id AS pulocationid, dropoff_zone_id AS dolocationid
    FROM raw_trips_renamed
),
converted AS (
    SELECT source_table, source_year, source_month, tpep_pickup_datetime, tpep_dropoff_datetime,
        TRY_CAST(trunc(COLUMNS('^(vendor|ratecode|..location)id$|passenger_count|payment_type'))
            AS INTEGER),
        CASE WHEN NOT isnan(COLUMNS(${measure_names})) THEN COLUMNS(${measure_names}) END
    FROM stacked
)
SELECT source_table, source_year, source_month, vendorid, tpep_pickup_datetime,
    tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, pulocationid, dolocationid,
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount
FROM converted
