SELECT source_year, source_month,
    tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
    times[1] AS tpep_pickup_datetime, times[2] AS tpep_dropoff_datetime,
    times[1] IS NOT NULL AND times[2] IS NOT NULL AS usable
FROM (${parsed_text_rows})
