-- The text layout with the values of its two times.
SELECT *, list_transform(
    [trim(tpep_pickup_datetime, ' '), trim(tpep_dropoff_datetime, ' ')],
    lambda text: CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(
        text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
    THEN TRY_CAST(text AS TIMESTAMP) END) AS times
FROM raw_trips_text
